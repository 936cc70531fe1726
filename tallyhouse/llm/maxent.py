"""A maximum-entropy next-token model with feature hashing and a class-factored softmax.

A token's slot identifies one of ``WIDTH`` classes and one of ``WIDTH`` members of that class. Each
history feature is hashed to one weight row to predict the class, and hashed with the class to
another row to predict the member (Mikolov et al., "Strategies for Training Large Scale Neural
Network Language Models", 2011). Each token uses a few short rows, regardless of vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WIDTH = 32
SLOTS = WIDTH * WIDTH

# Feature templates as token lags: bigram, trigram, and skip-grams that skip one or two tokens.
TEMPLATES = ((1,), (1, 2), (2,), (3,))
_BATCH_TOKENS = 2048
_COLUMN_PAIRS = np.arange(_BATCH_TOKENS * WIDTH // 2).reshape(_BATCH_TOKENS, -1)
_ROW_DTYPE = np.dtype((np.void, WIDTH * np.dtype(np.float32).itemsize))


@dataclass(frozen=True)
class Tokens:
    """Encoded texts: each token's target slot and the symbol used as history for later tokens."""

    slots: np.ndarray
    symbols: np.ndarray
    offsets: np.ndarray

    def earlier(self, lag: int) -> np.ndarray:
        """Return the symbol ``lag`` positions before each token, or 0 before its text starts."""
        symbols = np.roll(self.symbols, lag)
        for position in range(lag):
            symbols[np.minimum(self.offsets[:-1] + position, self.offsets[1:] - 1)] = 0
        return symbols


@dataclass
class MaxEnt:
    """A model with fixed ``biases`` (one row for classes, one per class) and hashed ``weights``.

    ``weights`` is indexed by (level, template, hashed row, outcome).
    """

    biases: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, slot_masses: np.ndarray, hash_bits: int) -> "MaxEnt":
        """Create a unigram model with ``2 ** hash_bits`` zeroed rows per level and template."""
        masses = slot_masses.reshape(WIDTH, WIDTH)
        masses = np.vstack([masses.sum(axis=1), masses])
        biases = np.log(masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(
            biases, np.zeros((2, len(TEMPLATES), 1 << hash_bits, WIDTH), np.float32)
        )

    def log10_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 probability of each token's slot given the preceding tokens."""
        log_probs = np.zeros(len(tokens.slots))
        for batch, level, bias_rows, feature_rows, target_indices in self._choices(
            tokens
        ):
            exp_logits, normalizers = self._odds(level, bias_rows, feature_rows)
            log_probs[batch] += np.log10(exp_logits.take(target_indices) / normalizers)
        return log_probs

    def learn(self, tokens: Tokens, update_counts: np.ndarray) -> None:
        """Run minibatch gradient ascent on the log likelihood, incrementing ``update_counts``."""
        for _, level, bias_rows, feature_rows, target_indices in self._choices(tokens):
            exp_logits, normalizers = self._odds(level, bias_rows, feature_rows)
            gradient = np.multiply(
                exp_logits, -1 / normalizers[:, None], out=exp_logits
            )
            gradient.ravel()[target_indices] += 1
            for table, table_counts, rows in zip(
                self.weights[level], update_counts[level], feature_rows
            ):
                _apply_gradient(table, table_counts, rows, gradient)

    def _odds(
        self, level: int, bias_rows: np.ndarray, feature_rows: np.ndarray
    ) -> tuple:
        logits = self.biases.take(bias_rows, axis=0)
        for table, rows in zip(self.weights[level], feature_rows):
            logits += table.take(rows, axis=0)
        exp_logits = np.exp(logits.clip(-40, 40, out=logits), out=logits)
        return exp_logits, exp_logits @ np.ones(WIDTH, np.float32)

    def _choices(self, tokens: Tokens) -> Iterator[tuple]:
        """Yield bias rows, feature rows and flat target indices for each minibatch and level."""
        histories = np.zeros((len(TEMPLATES), len(tokens.slots)), np.uint32)
        for history, lags in zip(histories, TEMPLATES):
            for lag in lags:
                history[:] = _mix_hash(history + tokens.earlier(lag))
        for start in range(0, len(tokens.slots), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            classes, members = np.divmod(tokens.slots[batch].astype(np.uint32), WIDTH)
            levels = [(np.zeros_like(classes), classes), (classes + 1, members)]
            for level, (bias_rows, targets) in enumerate(levels):
                feature_rows = _mix_hash(histories[:, batch] + bias_rows) & (
                    self.weights.shape[2] - 1
                )
                target_indices = np.arange(len(targets)) * WIDTH + targets
                yield batch, level, bias_rows, feature_rows.astype(
                    np.intp
                ), target_indices


def _apply_gradient(
    table: np.ndarray, update_counts: np.ndarray, rows: np.ndarray, gradient: np.ndarray
) -> None:
    """Apply each token's gradient to its row of the weight table, in place.

    A row's learning rate decays with its update count, and drops if it is frequent in a minibatch.
    """
    batch_counts = np.bincount(rows)
    active_rows = np.flatnonzero(batch_counts > 0)
    update_counts[active_rows] += batch_counts[active_rows]
    inverse_lr = np.maximum(
        6 + update_counts[active_rows] / 12, batch_counts[active_rows] / 2
    ).astype(np.float32)

    # NumPy scatters one element at a time, so view column pairs, then whole rows, as one element.
    active_indices = np.empty_like(batch_counts)
    active_indices[active_rows] = np.arange(len(active_rows))
    sums = np.zeros((len(active_rows), WIDTH), np.float32)
    pair_indices = _COLUMN_PAIRS.take(active_indices.take(rows), axis=0).ravel()
    np.add.at(
        sums.view(np.complex64).ravel(),
        pair_indices,
        gradient.view(np.complex64).ravel(),
    )
    sums /= inverse_lr[:, None]
    sums += table.take(active_rows, axis=0)
    table.view(_ROW_DTYPE).put(active_rows, sums.view(_ROW_DTYPE))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(0x9E3779B1)
    return values ^ (values >> 16)
