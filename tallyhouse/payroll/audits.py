"""Payroll data quality checks for stale versions and rows that the billing joins would drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.dimensions import LOAD_DATE
from tallyhouse.payroll.dimensions import PAYSLIP_KEY


def find_version_drift(extracts: DataFrame) -> DataFrame:
    """Find payslips recalculated or removed after being loaded into the insert-only dimension."""
    # Structs compare field by field, so max picks the earliest (negated) or latest load date,
    # then the highest version within that extract.
    load_date = col(LOAD_DATE).alias("date")
    version = col("seqcalculo").alias("version")
    earliest = F.max(struct(-unix_date(LOAD_DATE), load_date, version))
    latest = F.max(struct(load_date, version))
    version_history = (
        extracts.dropna(subset=list(PAYSLIP_KEY))
        .groupBy(*PAYSLIP_KEY)
        .agg(earliest.alias("earliest"), latest.alias("latest"))
        .withColumn(
            "removed", col("latest.date") < extracts.select(F.max(LOAD_DATE)).scalar()
        )
    )
    is_removed = col("removed")
    is_unchanged = col("earliest.version").eqNullSafe(col("latest.version"))
    return version_history.filter(is_removed | ~is_unchanged).select(
        *PAYSLIP_KEY,
        col("earliest.date").alias("primeira_carga"),
        col("earliest.version").alias("versao_guardada"),
        when(~is_removed, col("latest.version")).alias("versao_atual"),
        when(is_removed, "removed").otherwise("recalculated").alias("situacao"),
    )


def count_orphans(
    table_name: str, child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of a table's total, null-key and orphaned row counts."""
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    is_orphan = ~has_null_key & col("has_parent").isNull()
    child_count = col("children")
    all_keys = union_all(
        [child_df.select(*keys), parent_df.select(*keys, lit(True).alias("parent"))]
    )
    return (
        all_keys.groupBy(*keys)
        .agg(
            count_if(isnull("parent")).alias("children"),
            F.max("parent").alias("has_parent"),
        )
        .filter(child_count > 0)
        .agg(
            lit(table_name).alias("tabela"),
            sum_or_zero(child_count).alias("linhas"),
            sum_or_zero(when(has_null_key, child_count)).alias("chave_nula"),
            sum_or_zero(when(is_orphan, child_count)).alias("orfas"),
            count_if(is_orphan).alias("chaves_orfas"),
        )
    )
