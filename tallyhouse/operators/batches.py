"""Split long-running jobs into batches so that an interruption only loses the current batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.sources.folders import Folder


def split_into_batches(
    df: DataFrame, keys: Sequence[str], num_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into batches by key hash. Each row belongs to exactly one batch."""
    batch_number = _batch_number(keys, num_batches)
    return (
        [df.filter(batch_number == n) for n in range(num_batches)]
        if num_batches > 1
        else [df]
    )


def split_into_materialized_batches(
    df: DataFrame, keys: Sequence[str], num_batches: int
) -> list[DataFrame]:
    """Split an expensive DataFrame like ``split_into_batches``, computing it only once.

    Each batch reads only its own partition of the materialized data.
    """
    if num_batches == 1:
        return [df]
    batched_df = df.withColumn("batch_number", _batch_number(keys, num_batches))
    path = f"{Folder.scratch(df.sparkSession, 'batches').path}/rows"
    batched_df.hint("rebalance", "batch_number").write.partitionBy(
        "batch_number"
    ).parquet(path)
    stored_df = df.sparkSession.read.schema(batched_df.schema).parquet(path)
    return [
        stored_df.filter(col("batch_number") == n).drop("batch_number")
        for n in range(num_batches)
    ]


def _batch_number(keys: Sequence[str], num_batches: int) -> Column:
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    return pmod(xxhash64(*keys), lit(num_batches))
