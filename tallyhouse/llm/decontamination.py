"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton.

The automaton's alphabet is the benchmark vocabulary, with one code point per word. This makes it
six times smaller than a character-level automaton, and matches always align with word boundaries.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.arrays import Words, flatten_bytes, merge_spans
from tallyhouse.llm.frames import (
    Batches,
    annotate,
    map_batches,
    materialize_and_clean_shuffle,
    chunk_texts,
)
from tallyhouse.sources.folders import LoopState

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_BYTES_PER_STATE = 64
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 256 << 20,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and the benchmark items.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and an answer.
    Each field is matched using a sliding window of ``window`` words; shorter fields are matched
    in full. Matching ignores ASCII case, punctuation and whitespace. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words in matched windows;
    - ``item_ids``: the ids of the items with a matching window, as sorted strings;
    - ``spans``: the maximal runs of matched words, as word and code point offsets into the
      original text, with exclusive ends.

    Each text is scanned once, in full and without a shuffle. A benchmark whose automaton would
    exceed ``automaton_bytes`` is sharded and takes one scan per shard, with the same result.

    A null text or field has no words. Items with a null id produce matches but are not listed,
    and items that share an id count as one. Rows are processed independently, including
    duplicates. Existing output columns are overwritten. An empty benchmark matches nothing.
    """
    windows = materialize_and_clean_shuffle(
        _build_benchmark_windows(benchmark, fields, window)
    )
    window_bytes = aggregate("words", lit(0), lambda acc, word: acc + F.length(word))
    num_states, total_bytes = (
        windows.agg(F.sum(size("words")), F.sum(window_bytes)).fillna(0).first()
    )
    num_shards = max(
        1, math.ceil((num_states * _BYTES_PER_STATE + total_bytes) / automaton_bytes)
    )
    shard_col = pmod(xxhash64("item_id", "words"), lit(num_shards))

    empty_matches = {
        "item_ids": array().cast("array<string>"),
        "spans": array().cast(_SPANS_TYPE),
    }
    docs = docs.withColumns(empty_matches)
    state = LoopState()
    for shard in range(num_shards):
        docs = _scan(
            state.advance(docs) if shard else docs, windows.filter(shard_col == shard)
        )
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows where ``find_contamination`` finds a match, leaving the rest unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return (
        find_contamination(wrapped, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and sliding window of ``words``."""

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                words = Words.of(batch["text"][chunk], _WORD_BYTES)
                word_lists = pa.ListArray.from_arrays(
                    words.offsets, words.values.cast(pa.binary())
                )
                yield pa.record_batch(
                    {"item_id": batch["item_id"][chunk], "all_words": word_lists}
                )

    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    items = map_batches(texts, tokenize, "item_id string, all_words array<binary>")
    starts = sequence(lit(1), greatest(size("all_words") - window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("all_words", start, window))
    non_empty_items = items.filter(size("all_words") > 0)
    return non_empty_items.select("item_id", explode(windows).alias("words")).distinct()


def _scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    matcher = docs.sparkSession.sparkContext.broadcast(_Matcher(windows.toArrow()))
    return annotate(
        docs,
        lambda *columns: matcher.value.scan(*columns),
        _FINDINGS_SCHEMA,
        "text",
        "item_ids",
        "spans",
    )


@dataclass
class _Matcher:
    """Matches benchmark windows using an automaton built lazily on each worker."""

    windows: pa.Table

    @cached_property
    def _alphabet(self) -> pa.Array:
        alphabet = (
            pc.list_flatten(self.windows["words"]).unique().cast(pa.large_binary())
        )
        if len(alphabet) > sys.maxunicode:
            raise ValueError(
                "Too many different words for one automaton: lower automaton_bytes"
            )
        return alphabet

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        words = self.windows["words"]
        end = 0
        symbols = self._spell(pc.list_flatten(words).cast(pa.large_binary()))
        lengths = pc.list_value_length(words).to_pylist()
        for item_id, length in zip(self.windows["item_id"].to_pylist(), lengths):
            key = symbols[end : end + length]
            end = end + length
            if key not in automaton:
                automaton.add_word(key, (length, []))
            if item_id is not None:
                automaton.get(key)[1].append(item_id)
        automaton.make_automaton()
        return automaton

    def _spell(self, words: pa.Array) -> str:
        """Encode each word as one code point, using 0 for out-of-vocabulary words."""
        symbols = pc.index_in(words, self._alphabet).fill_null(-1).to_numpy() + 1
        return symbols.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")

    def scan(self, texts: pa.Array, item_ids: pa.Array, spans: pa.Array) -> tuple:
        """Search the texts for these windows and merge the matches with earlier scan results."""
        words = Words.of(texts, _WORD_BYTES)
        symbols = self._spell(words.values)
        offsets = words.offsets.tolist()
        item_ids, spans = item_ids.to_pylist(), spans.to_pylist()
        for row in range(len(texts) if len(self.windows) else 0):
            matches = list(
                self._automaton.iter(symbols[offsets[row] : offsets[row + 1]])
            )
            if matches:
                item_ids[row] = sorted(
                    set(item_ids[row]).union(*(ids for _, (_, ids) in matches))
                )
                hits = [(last + 1 - length, last + 1) for last, (length, _) in matches]
                hits += [(span["first_word"], span["end_word"]) for span in spans[row]]
                spans[row] = _to_char_spans(
                    texts[row : row + 1], *merge_spans(*np.array(hits).T)
                )
        n_hit = [
            sum(span["end_word"] - span["first_word"] for span in row_spans)
            for row_spans in spans
        ]
        return np.diff(words.offsets), n_hit, item_ids, spans


def _to_char_spans(
    text: pa.Array, first_words: np.ndarray, end_words: np.ndarray
) -> list[dict]:
    """Map the word spans of a single text to code point offsets in the original string."""
    words, (data, _) = Words.of(text, _WORD_BYTES), flatten_bytes(text)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    offsets = np.array([words.starts[first_words], words.ends[end_words - 1]])
    offsets -= np.searchsorted(continuation_bytes, offsets)
    spans = np.vstack([first_words, end_words, offsets]).T.tolist()
    return [
        dict(zip(("first_word", "end_word", "start", "end"), span)) for span in spans
    ]
