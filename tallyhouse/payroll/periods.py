"""Map pay periods to months and resolve amendments to their original periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    dayofmonth,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.operators.dimensions import LOAD_DATE
from tallyhouse.operators.graphs import resolve_chains
from tallyhouse.operators.joins import lookup
from tallyhouse.payroll.dimensions import PAYSLIP_KEY, PERIOD_KEY


def get_period_months(
    periods: DataFrame, months: Sequence[date] | None = None
) -> DataFrame:
    """Return the month (``mes``) of each period that starts on the 1st in its earliest extract.

    ``periods`` may be the stored dimension or a union of extracts. A period with several start
    dates in its earliest extract gets one row for each. Passing ``months`` limits the result to
    those months and lets the single aggregation use fixed columns, which is faster than sets.
    """
    start_date = col("datainicialfolha")
    load_date = col(LOAD_DATE)

    def make_entry(month: Column, seen_date: Column) -> Column:
        return struct(month.alias("mes"), seen_date.alias("seen"))

    if months is None:
        month_entries = collect_set(
            when(dayofmonth(start_date) == 1, make_entry(start_date, load_date))
        )
    else:
        earliest_entries = (
            make_entry(lit(month), F.min(when(start_date == month, load_date)))
            for month in months
        )
        month_entries = array(*earliest_entries)
    return (
        periods.dropna(subset=list(PERIOD_KEY))
        .groupBy(*PERIOD_KEY)
        .agg(F.min(load_date).alias("first_seen"), month_entries.alias("sightings"))
        .select(*PERIOD_KEY, "first_seen", inline("sightings"))
        .filter(col("seen") == col("first_seen"))
        .select(*PERIOD_KEY, "mes")
    )


def get_employee_months(
    payslips: DataFrame, period_months: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the company, employee, ``mes`` and ``keep`` columns of payslips in the given periods.

    Forces a sort-merge join instead of a broadcast. Spark estimates table size from file size,
    and the keys compress so well that it would otherwise collect millions of them on the driver.
    """
    valid_payslips = payslips.select(*PAYSLIP_KEY, *keep).filter(
        col("codigofunccontr").isNotNull()
    )
    return lookup(
        valid_payslips, period_months.hint("merge"), PERIOD_KEY, "inner"
    ).drop("codigopercalculo")


def resolve_amendment_origins(periods: DataFrame) -> DataFrame:
    """Trace each period that amends another back to the original period.

    ``situacao`` is 'resolved', 'dangling' (a referenced period is missing from the extract) or
    'cycle'. The origin and hop count (``passos``) are null unless the chain is resolved.
    """

    def make_period_key(company_col: str, code_col: str) -> Column:
        return struct(col(company_col).alias("company"), col(code_col).alias("code"))

    amended_key = ("codigoempresacompl", "codigopercalccompl")
    valid_periods = periods.dropna(subset=list(PERIOD_KEY))
    edges = (
        valid_periods.dropna(subset=list(amended_key))
        .groupBy(make_period_key(*PERIOD_KEY).alias("node"))
        .agg(F.min(make_period_key(*amended_key)).alias("target"))
    )
    chains = resolve_chains(edges).select("node", "steps", "end.*")
    terminal_nodes = chains.select("company", "code").distinct()
    existing_keys = (
        valid_periods.select(*PERIOD_KEY).distinct().toDF(*terminal_nodes.columns)
    )
    origins = existing_keys.join(terminal_nodes, terminal_nodes.columns, "left_semi")
    is_resolved = col("resolved")
    has_cycle = col("steps").isNull()
    status = (
        when(is_resolved, "resolved").when(has_cycle, "cycle").otherwise("dangling")
    )
    return lookup(
        chains, origins.withColumn("resolved", lit(True)), origins.columns
    ).select(
        col("node.company").alias("codigoempresa"),
        col("node.code").alias("codigopercalculo"),
        status.alias("situacao"),
        when(is_resolved, col("company")).alias("empresa_origem"),
        when(is_resolved, col("code")).alias("periodo_origem"),
        when(is_resolved, col("steps")).cast("int").alias("passos"),
    )
