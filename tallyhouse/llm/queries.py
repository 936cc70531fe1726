"""Queries that run the text operators with production settings on full tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.frames import repartition_if_small
from tallyhouse.llm.jaccard_join import find_similarity_classes
from tallyhouse.llm.language import fit_languages, identify_languages
from tallyhouse.llm.lm_scoring import score_documents, train_model
from tallyhouse.llm.neighbours import build_index, search
from tallyhouse.llm.packing import pack
from tallyhouse.llm.pii import DISCOVERED_KIND, SEED_RULES, find_personal_data
from tallyhouse.llm.suffix_dedup import remove_duplicate_substrings
from tallyhouse.llm.tokens import tokenize
from tallyhouse.llm.web_archives import archive_pages, read_page_inventory
from tallyhouse.sources.folders import Folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, from ``<data_dir>/<name>.parquet``."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its seed spans, and all its spans."""
    annotated = find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    seed_kinds = [rule.kind for rule in SEED_RULES]
    return annotated.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in seed_kinds
        ),
        sha2(serialize_spans(filter_spans(*seed_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size(filter_spans(DISCOVERED_KIND)).cast("long").alias("n_discovered"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    model = fit_languages(docs.filter("NOT held_out"), calibrate=False)
    predictions = identify_languages(docs, model, calibrate_on=~col("held_out"))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed 4,096-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, adding a checksum of each chunk's token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    chunks = pack(tokenize(docs.select("doc_id", "text"), tokenizer_file, END_ID))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return find_similarity_classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes; return each document's removal counts and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a fifth of them from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=5)
    model = train_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and the benchmark items it overlaps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch space and return the archives' inventory."""
    folder = Folder.scratch(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), folder.uri)
    return read_page_inventory(spark, folder.uri)


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
