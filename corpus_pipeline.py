"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the ``documents`` schema.

    spark-submit corpus_pipeline.py <input table directory> <new output directory>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.decontamination import remove_contaminated
from tallyhouse.llm.frames import materialize_and_clean_shuffle, repartition_if_small
from tallyhouse.llm.jaccard_join import remove_near_duplicates
from tallyhouse.llm.language import fit_languages, remove_rejected
from tallyhouse.llm.pii import redact_personal_data
from tallyhouse.llm.queries import pack_documents, read_table
from tallyhouse.session import build_session
from tallyhouse.sources.folders import LoopState, interim_results


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop texts that match none of them.

    Null texts and texts without letters are also dropped. A null ``lang`` alone does not exclude
    a row, and duplicate rows are either all kept or all dropped.
    """
    docs = repartition_if_small(docs)
    return remove_rejected(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group.

    Texts without words are all kept. Rows with a null id are dropped, and rows that share an id
    are deduplicated.
    """
    return remove_near_duplicates(repartition_if_small(docs))


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Null texts are kept. An empty benchmark removes nothing.
    """
    return remove_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``, keeping all rows."""
    return redact_personal_data(repartition_if_small(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. A null text yields only the end token."""
    return pack_documents(repartition_if_small(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_overlap),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to shared scratch space.

    After each write, the previous result and the stage's intermediate tables are released, so
    scratch space never holds more than two copies of the corpus.

    Empty input produces empty output. Extra columns pass through unchanged until the last stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    loop_state = LoopState()
    for _, stage in STAGES:
        with interim_results():
            docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir), loop_state)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
