"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, last, lit, pmod, sequence, struct, when

from tallyhouse.operators.aggregates import union_all

_PARTITION_COUNT_UPPER_BOUND = 10_000_000
_GRID_BANDS = 8


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table aggregated by the join keys.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise
    splits the skewed partitions of ``rows``. Skew handling requires both sides to come directly
    from a shuffle, which a table just aggregated by the join keys does not. The coalesce moves no
    data but discards that output partitioning, forcing a separate shuffle of the table.
    """
    return rows.join(table.coalesce(_PARTITION_COUNT_UPPER_BOUND), list(keys), how)


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` to ``others``. Rows with a null in their key never match and are kept."""
    return lookup(rows, others.select(*keys).distinct(), keys, "left_anti").select(
        *rows.columns
    )


def as_of_join(
    events_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Return the latest value set on or before each distinct key and date in ``events_df``.

    Same-day changes resolve to the greatest value, with null ranked lowest. Both sides are first
    aggregated to one row per key and date, which bounds each window partition by the number of
    dates and avoids a range join between events and changes.
    """
    timeline_df = union_all(
        [
            events_df.select(*keys, date_col, lit(True).alias("is_event")),
            changes_df.select(*keys, date_col, value_col, lit(True).alias("is_change")),
        ]
    )
    daily_df = (
        timeline_df.dropna(subset=[*keys, date_col])
        .groupBy(*keys, date_col)
        .agg(
            *(F.max(name).alias(name) for name in ("is_event", "is_change", value_col))
        )
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = last(when(col("is_change"), struct(value_col)), ignorenulls=True).over(
        window
    )
    return (
        daily_df.withColumn(value_col, latest[value_col])
        .filter("is_event")
        .select(*keys, date_col, value_col)
    )


def build_dense_grid(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the Cartesian product of a report's row labels and column labels.

    The grid is split into tiles and built with an equi-join, so neither axis has to fit in one task
    and the cost is proportional to the number of output cells.
    """

    def salt_and_replicate(
        axis_df: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        return axis_df.select(
            "*",
            pmod(F.hash(*axis_df.columns), lit(_GRID_BANDS)).alias(salt_col),
            explode(sequence(lit(0), lit(_GRID_BANDS - 1))).alias(replica_col),
        )

    keys = ["row_band", "column_band"]
    return (
        salt_and_replicate(rows, *keys)
        .join(salt_and_replicate(columns, *reversed(keys)), keys)
        .drop(*keys)
    )
