"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Examples are
clustered per language, so that different scripts, registers and text lengths each get a centroid.
A text is rejected if it is much further from the nearest centroid than is typical for the language.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    floor,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import run_offsets
from tallyhouse.llm.frames import (
    Batches,
    annotate,
    materialize_and_clean_shuffle,
    sum_over_partitions,
    chunk_texts,
)

UNDETERMINED = "und"
DIMENSIONS = 1 << 15
MAX_CENTROIDS = 2048
_MAX_NGRAM_LENGTH = 3
_CLUSTERING_PASSES = 10
_SPACE = ord(" ")
_HASH_FACTOR = np.uint32(0x9E3779B1)
_HASHES_PER_BUCKET = np.uint32(2**32 // DIMENSIONS)
_COUNT_AHEAD_BYTES = 1 << 17
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A model from ``fit_languages``, with up to ``MAX_CENTROIDS`` vectors of ``DIMENSIONS`` floats.

    ``centroids`` has one column per entry in ``languages``. ``usual_cosines`` maps each language
    to its calibration curve: the mean cosine similarity of its texts as a function of log2 length.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    usual_cosines: dict[str, tuple[list[float], list[float]]] = field(
        default_factory=dict
    )

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language, cosine similarity and log2 length (0 if no letters)."""
        languages = np.full(len(texts), UNDETERMINED, object)
        cosines = np.zeros(len(texts))
        lengths = np.ones(len(texts))
        for row, (buckets, counts) in enumerate(_iter_ngram_counts(texts)):
            if len(buckets) == 0:
                continue
            lengths[row] = counts.sum()
            if self.languages:
                weights = _normalised_tfidf(buckets, counts, self.idf)
                similarities = weights @ self.centroids.take(buckets, axis=0)
                best = similarities.argmax()
                languages[row], cosines[row] = self.languages[best], similarities[best]
        return languages, np.minimum(cosines, 1), np.log2(lengths)

    def closeness(
        self, languages: np.ndarray, cosines: np.ndarray, log_lengths: np.ndarray
    ) -> np.ndarray:
        """Divide each cosine from ``nearest`` by the expected value for its language and length."""
        if not self.languages:
            return np.where(log_lengths > 0, 1.0, 0.0)
        expected = np.ones(len(cosines))
        for language in self.usual_cosines.keys() & set(languages):
            mask = languages == language
            expected[mask] = np.interp(log_lengths[mask], *self.usual_cosines[language])
        return cosines / expected


def fit_languages(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 1000,
    calibrate: bool = True,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies and calibration curves use all of those rows. Centroids are fitted to at
    most ``examples_per_language`` distinct, untruncated texts, sampled by hash. If no rows
    qualify, the model has no languages.

    If ``calibrate`` is false, calibration is deferred to ``identify_languages``, whose
    ``calibrate_on`` argument must then select these training rows.
    """
    labelled = labelled.select("text", "lang").dropna().filter(_has_letter())
    text_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("text").alias("texts")
    )
    text_counts = text_counts.limit(MAX_CENTROIDS + 1).collect()
    if len(text_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(f"The languages need more than {MAX_CENTROIDS} centroids")

    frequencies = sum_over_partitions(
        labelled, _document_frequencies, DIMENSIONS + 1, np.int64
    )
    idf = (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )

    def fit_centroids(examples: pa.Table) -> pa.Table:
        centroids = _cluster(examples["text"], idf, centroids_per_language)
        return pa.table(
            {"lang": examples["lang"][:1], "centroids": [centroids.tobytes()]}
        )

    examples = _sample_examples(labelled, text_counts, examples_per_language)
    fitted = examples.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroids binary"
    )
    languages = []
    centroids = [np.zeros((0, DIMENSIONS), np.float32)]
    for language, centroid_bytes in sorted(fitted.collect()):
        centroids.append(
            np.frombuffer(centroid_bytes, np.float32).reshape(-1, DIMENSIONS)
        )
        languages += [language] * len(centroids[-1])
    model = LanguageModel(idf, languages, np.vstack(centroids).T.copy())
    if not calibrate:
        return model
    return replace(
        model,
        usual_cosines=_fit_calibration_curves(_with_nearest_centroid(labelled, model)),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_closeness: float = 0.45,
    calibrate_on: Column | None = None,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each row, based only on its full ``text``.

    ``score`` is the cosine similarity to the nearest centroid, with ties broken alphabetically by
    language. A text is rejected if its score is below ``min_closeness`` times the expected score
    for its language and length. Rejected texts keep their predicted language.

    Texts that are null or have no letters are labelled ``und``, scored 0 and rejected. A model
    with no languages also labels all other texts ``und``, but does not reject them. Rows are
    processed independently, including duplicates. Existing output columns are overwritten.

    If ``docs`` includes the training rows, pass a predicate selecting them as ``calibrate_on``.
    Their scores are then reused for calibration, so no text is scored twice. The intermediate
    scores are materialized without ``text``, so the result omits that column too.
    """
    if calibrate_on is not None:
        return _calibrate_and_identify(docs, model, min_closeness, calibrate_on)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> tuple:
        languages, cosines, log_lengths = broadcast_model.value.nearest(texts)
        closeness = broadcast_model.value.closeness(languages, cosines, log_lengths)
        return languages, cosines, closeness < min_closeness

    return annotate(docs, predict, _PREDICTION_SCHEMA, "text")


def remove_rejected(docs: DataFrame, model: LanguageModel, **options) -> DataFrame:
    """Drop rows rejected by ``identify_languages``, leaving the rest unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return (
        identify_languages(wrapped, model, **options)
        .filter("NOT rejected")
        .select("row.*")
    )


def _calibrate_and_identify(
    docs: DataFrame, model: LanguageModel, min_closeness: float, is_training_row: Column
) -> DataFrame:
    label = when(is_training_row & _has_letter(), col("lang")).alias("lang")
    output_cols = ["lang_pred", "score", "rejected"]
    wrapped = docs.select("text", label, struct("*").alias("row"))
    wrapped = wrapped.withColumn("row", col("row").dropFields("text", *output_cols))
    scored = materialize_and_clean_shuffle(
        _with_nearest_centroid(wrapped, model).drop("text")
    )
    calibrated = replace(model, usual_cosines=_fit_calibration_curves(scored))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(calibrated)

    def predict(*columns: pa.Array) -> tuple:
        languages, cosines, log_lengths = map(np.asarray, columns)
        closeness = broadcast_model.value.closeness(languages, cosines, log_lengths)
        return languages, cosines, closeness < min_closeness

    predictions = annotate(
        scored, predict, _PREDICTION_SCHEMA, "nearest", "cosine", "log_length"
    )
    return predictions.select("row.*", *output_cols)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_examples(labelled: DataFrame, text_counts: list, limit: int) -> DataFrame:
    """Downsample by hash on the map side, shuffling only about ``limit`` texts per language."""
    counts_df = labelled.sparkSession.createDataFrame(
        text_counts, "lang string, texts long"
    )
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    sampled = labelled.join(broadcast(counts_df), "lang").filter(
        sample_key * col("texts") <= 1.2 * limit
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    return (
        sampled.distinct().withColumn("place", row_number).filter(col("place") <= limit)
    )


def _with_nearest_centroid(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        lambda texts: broadcast_model.value.nearest(texts),
        "nearest string, cosine double, log_length double",
        "text",
    )


def _fit_calibration_curves(scored: DataFrame) -> dict:
    length_bins = (
        scored.filter("nearest = lang AND cosine > 0")
        .groupBy("lang", floor("log_length"))
        .agg(F.round(avg("log_length"), 9), F.round(avg("cosine"), 9))
    )
    curves: dict = {}
    for language, _, log_length, cosine in sorted(length_bins.collect()):
        log_lengths, cosines = curves.setdefault(language, ([], []))
        log_lengths.append(log_length)
        cosines.append(cosine)
    return curves


def _document_frequencies(batches: Batches) -> np.ndarray:
    """Return the document frequency of each n-gram bucket, followed by the document count."""
    frequencies = np.zeros(DIMENSIONS + 1, np.int64)
    for batch in batches:
        frequencies[-1] += len(batch)
        for buckets, _ in _iter_ngram_counts(batch["text"]):
            frequencies[buckets] += 1
    return frequencies


def _cluster(texts: pa.ChunkedArray, idf: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run spherical k-means, starting from equal-sized clusters of texts of similar length."""
    sorted_texts = sorted(texts.to_pylist(), key=lambda text: (len(text), text))
    features = [ngrams for ngrams in map(_ngram_counts, sorted_texts) if len(ngrams[0])]
    if not features:
        return np.zeros((0, DIMENSIONS), np.float32)
    active_buckets = np.unique(np.concatenate([buckets for buckets, _ in features]))
    vectors = np.zeros((len(features), len(active_buckets)), np.float32)
    for vector, (buckets, counts) in zip(vectors, features):
        vector[np.searchsorted(active_buckets, buckets)] = _normalised_tfidf(
            buckets, counts, idf
        )

    assignments = np.arange(len(vectors)) * num_clusters // len(vectors)
    for _ in range(_CLUSTERING_PASSES):
        sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        unit_centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = (vectors @ unit_centroids.T).argmax(axis=1)
    centroids = np.zeros((len(unit_centroids), DIMENSIONS), np.float32)
    centroids[:, active_buckets] = unit_centroids
    return centroids


def _normalised_tfidf(
    buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
    return weights / np.sqrt(weights @ weights)


def _iter_ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``_ngram_counts`` for each text, computing each chunk eagerly because it is faster."""
    for chunk in chunk_texts(texts, _COUNT_AHEAD_BYTES):
        yield from [_ngram_counts(text) for text in texts[chunk].to_pylist()]


def _ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-gram hash buckets and counts, or empty arrays if it has no letters."""
    if not text or not any(map(str.isalpha, text)):
        return np.zeros(0, np.intp), np.zeros(0, np.intp)
    code_points = _folded_code_points().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    # Collapse runs of spaces, keeping only the leading space and the one after each word.
    keep_mask = code_points != _SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[0] = True
    code_points = code_points[keep_mask]
    hashes = [code_points * _HASH_FACTOR]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * _HASH_FACTOR)
    buckets = np.concatenate(hashes)
    buckets //= _HASHES_PER_BUCKET
    # Avoid np.unique: for a single text, its copying and setup cost more than the sort itself.
    buckets.sort()
    offsets = run_offsets(buckets)
    return buckets[offsets[:-1]].astype(np.intp), offsets[1:] - offsets[:-1]


@cache
def _folded_code_points() -> np.ndarray:
    """Build a lookup table that lowercases letters and marks, and maps the rest to a space."""
    folded = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in map(chr, range(0x40000)):
        if unicodedata.category(character)[0] in "LM":
            folded[ord(character)] = ord(character.lower()[0])
    return folded
