"""Helpers for building small corpora to test the text operators."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return make_df(spark, DOCS_SCHEMA, enumerate(texts)).repartition(3)


def random_words(seed: int, count: int, alphabet: str = "abcdefghij") -> list[str]:
    """Generate random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def random_text(seed: int, count: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(random_words(seed, count, alphabet))


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
