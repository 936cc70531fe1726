"""Aggregations that select or count rows. All use map-side aggregation, so hot keys are cheap."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, max_by, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest version for each key."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), version).alias("latest")
    )
    return latest_df.select(*keys, "latest.*")


def nulls_last_key(*column_names: str) -> Column:
    """Build a struct sort key that orders by the given columns with nulls last."""
    fields = []
    for name in column_names:
        fields += [col(name).isNull().alias(f"no_{name}"), col(name)]
    return struct(*fields)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their mode, breaking ties by smallest value, nulls last."""
    return F.min(struct(-col(count_col), nulls_last_key(value_col).alias("best")))[
        "best"
    ][value_col]


def count_rows(
    tables: Mapping[str, Mapping[str, DataFrame | None]], label_col: str
) -> DataFrame:
    """Count multiple DataFrames in one job, with a row per outer key and a column per inner key.

    Empty or missing DataFrames have a count of 0.
    """
    tagged_dfs = [
        rows.select(lit(name).alias(label_col), lit(measure).alias("measure"))
        for name, dfs in tables.items()
        for measure, rows in dfs.items()
        if rows is not None
    ]
    labels_df = (
        tagged_dfs[0]
        .sparkSession.range(1)
        .select(explode(lit(list(tables))).alias(label_col))
    )
    measures = dict.fromkeys(measure for dfs in tables.values() for measure in dfs)
    count_exprs = [
        count_if(col("measure") == measure).alias(measure) for measure in measures
    ]
    return union_all([*tagged_dfs, labels_df]).groupBy(label_col).agg(*count_exprs)
