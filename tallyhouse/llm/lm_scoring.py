"""Train a maximum-entropy language model on a corpus and score documents with it.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The most
frequent tokens each get a dedicated ``MaxEnt`` slot. The rest are bucketed into shared slots by
spelling and split a slot's probability in proportion to count + 0.5, with 0.5 reserved for an
out-of-vocabulary (OOV) token.

Token counts are exact and stay in a DataFrame that grows with the corpus. Tasks hold only a lexicon
of the frequent tokens; rare tokens are looked up with a join.
"""

import math
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    pmod,
    zeroifnull,
)

from tallyhouse.llm.arrays import Words, flatten_bytes, sizes_to_offsets, splitmix64
from tallyhouse.llm.frames import (
    Batches,
    annotate,
    prepare_texts,
    map_batches,
    materialize_and_clean_shuffle,
    sum_over_partitions,
    chunk_texts,
)
from tallyhouse.llm.maxent import SLOTS, WIDTH, MaxEnt, Tokens
from tallyhouse.operators.batches import split_into_batches

# Words are never empty, so the end token cannot collide with one.
END = b""
_DEDICATED_SLOTS = 9 * WIDTH
_DEDICATED_SYMBOLS = 1024
_MAX_LEXICON_TOKEN_LENGTH = 64
_COUNT_BANDS_PER_DOUBLING = 8
_SHARD_TOKENS = 1_500_000
_FEWEST_SHARDS, _MOST_SHARDS = 4, 16_384


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``tokens`` and their ``counts``, sorted by descending count."""

    tokens: pa.Array
    counts: np.ndarray

    def commonest(self, size: int) -> "Lexicon":
        """Copy the top ``size`` tokens; a slice would serialize the full array to every task."""
        counts = self.counts[:size]
        return Lexicon(self.tokens.take(np.arange(len(counts))), counts)

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in the lexicon, or -1 if it is missing."""
        return (
            pc.index_in(tokens.cast(pa.large_binary()), self.tokens)
            .fill_null(-1)
            .to_numpy()
        )

    def code(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each token as a slot and a history symbol.

        Without a dedicated slot or symbol, the class is derived from the token's first byte, and
        the class member and symbol from its last two bytes.
        """
        ranks, (data, offsets) = self.commonest(_DEDICATED_SYMBOLS).ranks(
            tokens
        ), flatten_bytes(tokens)
        data = np.append(data, np.zeros(2, np.uint8))
        sizes = np.diff(offsets)
        first_byte = data[offsets[:-1]] * (sizes > 0)
        last_byte = data[offsets[1:] - 1] * (sizes > 0)
        suffix = (data[offsets[1:] - 2] * (sizes > 1)).astype(
            np.uint64
        ) * 256 + last_byte
        fallback_class = first_byte.astype(np.int64) % (
            (SLOTS - _DEDICATED_SLOTS) // WIDTH
        )
        fallback_slots = (
            _DEDICATED_SLOTS
            + fallback_class * WIDTH
            + (splitmix64(suffix) % WIDTH).astype(np.int64)
        )
        slots = np.where(
            (ranks >= 0) & (ranks < _DEDICATED_SLOTS), ranks, fallback_slots
        )
        symbols = 1 + np.where(
            ranks >= 0, ranks, _DEDICATED_SYMBOLS + suffix.astype(np.int64)
        )
        return slots, symbols.astype(np.uint32)


@dataclass(frozen=True)
class CorpusModel:
    """A trained model. ``counts`` holds each training ``token`` and its ``count``."""

    counts: DataFrame
    total: int
    distinct: int
    lexicon: Lexicon
    slot_masses: np.ndarray
    maxent: MaxEnt


def train_model(
    docs: DataFrame, rounds: int = 3, hash_bits: int = 13, lexicon_size: int = 250_000
) -> CorpusModel:
    """Count the tokens in ``text`` and fit the model weights in a single epoch.

    Rows are hash-partitioned into ``rounds`` batches, and each batch into shards. Every shard runs
    gradient descent from the broadcast weights, and the deltas are averaged, weighted by how often
    each shard updated a weight row. Sharding depends only on the data, so the model is reproducible
    on any cluster.

    All rows are used, including duplicates and rows with a null id. Null text is treated as empty.
    Empty input produces an empty vocabulary. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    partial_counts = map_batches(
        docs.select("text"), _count_tokens, "token binary, count long"
    )
    counts = materialize_and_clean_shuffle(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    band = floor(log2("count") * _COUNT_BANDS_PER_DOUBLING)
    band_stats = sorted(
        counts.groupBy(band).agg(F.count("*"), F.sum("count")).collect(), reverse=True
    )
    cumulative_sizes = list(accumulate(n_distinct for _, n_distinct, _ in band_stats))
    lexicon_bands = [
        row[0]
        for row, size in zip(band_stats, cumulative_sizes)
        if size <= lexicon_size
    ]
    frequent_df = counts.filter(
        band.isin(lexicon_bands) & (length("token") <= _MAX_LEXICON_TOKEN_LENGTH)
    )
    lexicon_table = frequent_df.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens = lexicon_table["token"].cast(pa.large_binary()).combine_chunks()
    lexicon = Lexicon(tokens, lexicon_table["count"].to_numpy())

    encoder = lexicon.commonest(_DEDICATED_SYMBOLS)
    masses = _slot_masses(counts, encoder)
    maxent = MaxEnt.untrained(masses, hash_bits)
    update_counts = np.zeros(maxent.weights.shape[:-1], np.float32)
    total_tokens = sum(count for _, _, count in band_stats)
    n_shards = min(
        max(math.ceil(total_tokens / rounds / _SHARD_TOKENS), _FEWEST_SHARDS),
        _MOST_SHARDS,
    )
    row_hash = F.hash("doc_id", "text")
    for round_df in split_into_batches(docs, ["doc_id"], rounds):
        sharded_df = round_df.repartitionById(n_shards, pmod(row_hash, lit(n_shards)))
        texts = sharded_df.sortWithinPartitions(row_hash, "text").select("text")
        maxent, update_counts = _train_round(texts, encoder, maxent, update_counts)
    return CorpusModel(
        counts, total_tokens, max(cumulative_sizes, default=0), lexicon, masses, maxent
    )


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return each ``doc_id`` with the log10 probability of its full ``text`` as ``score``.

    ``n_tokens`` is the token count and ``n_known`` the number of those tokens seen in training.
    ``base_score`` is the log10 probability under a unigram baseline with add-0.5 smoothing and a
    single OOV token.

    Null text is treated as empty and contains only the end token. Rows with a null id are dropped,
    and rows sharing an id are deduplicated by keeping the maximum text. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.slot_masses, model.maxent)
    )
    schema = "n_tokens long, listed long, listed_gain double, as_unknown double, rare array<binary>"
    scored_df = annotate(
        prepare_texts(docs),
        lambda texts: _score(*broadcast_model.value, texts),
        schema,
        "text",
    )
    scored_df = materialize_and_clean_shuffle(scored_df.drop("text"))
    rare_stats_df = (
        scored_df.select("doc_id", explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("found"),
            F.sum(log10(2 * col("count") + 1)).alias("gain"),
        )
    )
    gain = col("listed_gain") + zeroifnull("gain")
    oov_log_prob = -np.log10(2 * model.total + model.distinct + 1).item()
    return scored_df.join(rare_stats_df, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (col("listed") + zeroifnull("found")).alias("n_known"),
        (col("n_tokens") * oov_log_prob + gain).alias("base_score"),
        (col("as_unknown") + gain).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of ``texts``, each token's index into it, and per-text offsets."""
    words = Words.of(texts)
    encoded = words.values.dictionary_encode()
    vocabulary = pa.concat_arrays(
        [encoded.dictionary, pa.array([END], pa.large_binary())]
    )
    indices = np.insert(
        encoded.indices.to_numpy(), words.offsets[1:], len(encoded.dictionary)
    )
    return vocabulary, indices, words.offsets + np.arange(len(words.offsets))


def _count_tokens(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        texts = batch["text"]
        words = [Words.of(texts[chunk]).values for chunk in chunk_texts(texts)]
        tokens, counts = pa.chunked_array(words).value_counts().flatten()
        yield pa.record_batch({"token": tokens.cast(pa.binary()), "count": counts})
        yield pa.record_batch({"token": [END], "count": [len(texts)]})


def _slot_masses(counts: DataFrame, encoder: Lexicon) -> np.ndarray:
    def sum_smoothed_counts(batches: Batches) -> np.ndarray:
        masses = np.zeros(SLOTS)
        for batch in batches:
            np.add.at(
                masses, encoder.code(batch["token"])[0], batch["count"].to_numpy() + 0.5
            )
        return masses

    return sum_over_partitions(counts, sum_smoothed_counts, SLOTS, np.float64) + 0.5


def _train_round(
    texts: DataFrame, encoder: Lexicon, maxent: MaxEnt, update_counts: np.ndarray
) -> tuple[MaxEnt, np.ndarray]:
    """Train one round; return the model and cumulative per-shard update counts by weight row."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast((maxent, update_counts))

    def train_shard(batches: Batches) -> np.ndarray:
        base_model, base_counts = broadcast_state.value
        local_model = replace(base_model, weights=base_model.weights.copy())
        local_counts = base_counts.astype(np.float64)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                vocabulary, indices, offsets = _tokenize(batch["text"][chunk])
                slots, symbols = encoder.code(vocabulary)
                local_model.learn(
                    Tokens(slots[indices], symbols[indices], offsets), local_counts
                )
        n_updates = (local_counts - base_counts).astype(np.float32)[..., None]
        return np.concatenate(
            [
                (local_model.weights - base_model.weights) * n_updates,
                n_updates,
                n_updates > 0,
            ],
            axis=-1,
        )

    sums = sum_over_partitions(
        texts, train_shard, update_counts.size * (WIDTH + 2), np.float32
    )
    broadcast_state.destroy()
    weighted_deltas, total_updates, shard_counts = np.split(
        sums.reshape(*update_counts.shape, -1), [WIDTH, WIDTH + 1], -1
    )
    trained_model = replace(
        maxent, weights=maxent.weights + weighted_deltas / np.maximum(total_updates, 1)
    )
    return (
        trained_model,
        update_counts + (total_updates / np.maximum(shard_counts, 1))[..., 0],
    )


def _score(
    lexicon: Lexicon, slot_masses: np.ndarray, maxent: MaxEnt, texts: pa.Array
) -> tuple:
    """Score each text as if all its tokens were OOV, and compute the gain from lexicon tokens.

    A token with count c is 2c + 1 times as likely as an OOV token in both the model and baseline.
    """
    vocabulary, indices, offsets = _tokenize(texts)
    slots, symbols = (codes[indices] for codes in lexicon.code(vocabulary))
    counts = np.append(lexicon.counts, 0)[lexicon.ranks(vocabulary)]
    is_rare = (counts == 0)[indices]
    n_tokens = np.diff(offsets)
    starts = offsets[:-1]
    oov_log_probs = maxent.log10_probabilities(Tokens(slots, symbols, offsets))
    oov_log_probs += np.log10(0.5 / slot_masses)[slots]
    n_rare = np.add.reduceat(is_rare, starts, dtype=np.int64)
    rare_tokens = vocabulary.take(indices[is_rare]).cast(pa.binary())
    return (
        n_tokens,
        n_tokens - n_rare,
        np.add.reduceat(np.log10(2 * counts + 1)[indices], starts),
        np.add.reduceat(oov_log_probs, starts),
        pa.ListArray.from_arrays(sizes_to_offsets(n_rare), rare_tokens),
    )
