"""Approximate headcounts using compact, mergeable HyperLogLog sketches.

Distinct counts are not additive across months or labor unions. Sketches can be merged, so any
rollup can be computed from the stored sketches without rescanning the payslips.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from tallyhouse.functions.dates import month_of
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators.aggregates import union_all
from tallyhouse.payroll.dimensions import EMPLOYEE_KEY
from tallyhouse.sources.warehouse import TableSpec

SKETCHES = TableSpec(
    "warehouse/headcount_sketches",
    "mes date, codigosind bigint, linhas bigint, sketch binary",
)

# 2^14 buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_LG_CONFIG_K = 14


def build_headcount_sketches(payslips: DataFrame) -> DataFrame:
    """Compute the payslip count and an HLL sketch of employees per pay month and labor union."""
    return (
        payslips.dropna(subset=[*EMPLOYEE_KEY, "codigosind", "datapgtofolha"])
        .groupBy(month_of("datapgtofolha").alias("mes"), "codigosind")
        .agg(
            count("*").alias("linhas"),
            hll_sketch_agg(xxhash64(*EMPLOYEE_KEY), _LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_headcounts(sketches: DataFrame) -> DataFrame:
    """Estimate ``empregados`` per month and labor union; a null key marks a total over that key."""
    measures = [
        sum_or_zero(col("linhas")).alias("linhas"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("empregados"),
    ]
    keys = ["mes", "codigosind"]
    grouped = sketches.groupingSets([keys, ["mes"], ["codigosind"]], *keys)
    return union_all([grouped.agg(*measures), sketches.agg(*measures)])
