"""Performance tuning helpers for work whose cost Spark cannot estimate from input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    With ``withColumn``, the optimizer inlines an expression into every filter that uses it, so a
    document may be parsed several times. Generator output is never inlined this way.
    """
    columns_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(columns_struct)))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin across all shuffle partitions before expensive per-row work.

    Adaptive query execution sizes tasks by input bytes, so small rows would get very few tasks.
    """
    return df.repartition(get_shuffle_partitions(df))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
