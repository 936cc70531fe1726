"""Data quality checks that locate raw ledger data that would be rejected, lost or left stale."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    explode_outer,
    get,
    inline,
    lead,
    lit,
    nullif,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.conversions import (
    matches,
    to_date,
    to_decimal,
    to_flag,
    to_integer,
)
from tallyhouse.functions.dates import DateSpan, month_of
from tallyhouse.functions.money import AMOUNT, sum_or_zero
from tallyhouse.functions.text import dotted_parent
from tallyhouse.ledger.accounts import EXPENSE, REVENUE, has_invalid_level
from tallyhouse.ledger.entries import entries
from tallyhouse.ledger.reports import REQUEST_KEY, is_usable, report_objects
from tallyhouse.operators.aggregates import union_all

_LINES_PER_TASK = 250_000
# By default, Spark writes shuffles with up to this many partitions without buffering in memory.
_UNBUFFERED_PARTITIONS = 200
_DAY_BUCKETS = 4096
_ACCOUNT_KEY = (*REQUEST_KEY, "conta")


def count_conversion_results(lines_df: DataFrame) -> DataFrame:
    """Count null, empty, valid and invalid values per property and typed column."""
    validity_checks = {
        "data": to_date(col("data")).isNotNull(),
        "idplanocontas": to_integer(col("idplanocontas")).isNotNull(),
        "conta": (col("conta") != "") & ~has_invalid_level(),
        "valor": to_decimal(col("valor"), AMOUNT).isNotNull(),
    }

    def build_counts(column: str) -> Column:
        null_count = count_if(col(column).isNull())
        empty_count = count_if(col(column) == "")
        valid_count = count(when(validity_checks[column], 1))
        return struct(
            lit(column).alias("coluna"),
            null_count.alias("nulos"),
            empty_count.alias("vazios"),
            valid_count.alias("validos"),
            (count("*") - null_count - empty_count - valid_count).alias("invalidos"),
        )

    column_counts = array(*map(build_counts, validity_checks)).alias("counts")
    property_counts_df = lines_df.groupBy("id_condominio").agg(column_counts)
    return property_counts_df.select("id_condominio", inline("counts"))


def summarise_unattributed_lines(reports_df: DataFrame) -> DataFrame:
    """Summarise the lines and amounts staged without a property ID, per property and month."""
    is_unattributed = col("posicao") > 0
    amount = when(is_unattributed, to_decimal(col("linha.valor"), AMOUNT))
    return (
        report_objects(reports_df)
        .groupBy("id_condominio", month_of("dia").alias("mes"))
        .agg(
            count("*").alias("linhas"),
            count_if(is_unattributed).alias("sem_carimbo"),
            count_if(is_unattributed & col("linha.data").isNull()).alias("sem_data"),
            sum_or_zero(amount).alias("valor_sem_carimbo"),
        )
    )


def find_late_changes(
    old_lines_df: DataFrame,
    new_reports_df: DataFrame,
    overlap: DateSpan,
    reload_window: DateSpan,
) -> DataFrame:
    """Find daily account totals that differ between an older extract and newer reports.

    Only days in ``overlap`` with a usable new report are compared: a failed request is ignored,
    whereas an empty report means the day's entries were removed. ``recarregada`` flags days within
    ``reload_window``; the fact table is never corrected for the others.
    """
    old_df = entries(
        old_lines_df.filter(col("data").between(str(overlap.first), str(overlap.last)))
    )
    attributed_lines = transform("itens", lambda inner_list: get(inner_list, 0))
    new_df = (
        new_reports_df.filter(is_usable() & overlap.covers(col("dia")))
        .select(*REQUEST_KEY, explode_outer(attributed_lines).alias("linha"))
        .select(
            *REQUEST_KEY,
            "linha.conta",
            to_decimal(col("linha.valor"), AMOUNT).alias("new_amount"),
            lit(True).alias("reported"),
        )
    )
    totals_df = (
        union_all([old_df.select(*REQUEST_KEY, "conta", "valor"), new_df])
        .groupBy(*REQUEST_KEY, "conta")
        .agg(
            F.sum("valor").alias("valor_antes"),
            F.sum("new_amount").alias("valor_depois"),
            F.max("reported").alias("reported"),
        )
        .withColumn(
            "reported", F.max("reported").over(Window.partitionBy(*REQUEST_KEY))
        )
    )
    before = col("valor_antes")
    after = col("valor_depois")
    has_changed = col("reported") & col("conta").isNotNull() & ~before.eqNullSafe(after)
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        totals_df.filter(has_changed)
        .drop("reported")
        .withColumns(
            {"mudanca": change_type, "recarregada": reload_window.covers(col("dia"))}
        )
    )


def find_days_lost_on_reload(
    fact_df: DataFrame,
    properties_df: DataFrame,
    reports_df: DataFrame,
    window: DateSpan,
) -> DataFrame:
    """Find days in the window that a reload would delete from the fact table without replacing.

    ``motivo`` is 'unlisted' for a property that is never requested, 'missing' for a day with no
    response in the latest reports (``reports_df``), and otherwise the response's failure reason.
    """

    def sum_class(account_class: int) -> Column:
        return sum_or_zero(when(col("id_conta") == str(account_class), col("valor")))

    measures = {
        "linhas": count("*"),
        "receita": sum_class(REVENUE),
        "despesa": sum_class(EXPENSE),
    }
    daily_totals_df = (
        fact_df.filter(col("id_condominio").isNotNull() & window.covers(col("data")))
        .groupBy("id_condominio", col("data").cast("date").alias("dia"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    listed_df = properties_df.select(
        "id_condominio", lit(True).alias("listed")
    ).distinct()
    outcome = when(col("listed"), coalesce("resultado", lit("missing")))
    return (
        daily_totals_df.join(
            reports_df.select(*REQUEST_KEY, "resultado"), REQUEST_KEY, "left"
        )
        .join(listed_df, "id_condominio", "left")
        .withColumn("resultado", outcome.otherwise("unlisted"))
        .filter(~is_usable())
        .select(*REQUEST_KEY, col("resultado").alias("motivo"), *measures)
    )


def find_subtotal_mismatches(lines_df: DataFrame) -> DataFrame:
    """Find daily subtotals that are missing or differ from the sum of their direct child accounts.

    Each amount is emitted under both its own account and its parent to avoid a self-join. Both
    rows share a property and day, so a single shuffle on that key is enough. Only skewed days are
    partitioned by account, which requires a second shuffle.

    Task memory grows with the number of input lines, so the partition count is derived from a row
    count. By default, Spark would size partitions by compressed bytes, at millions of lines each.
    """
    bucket = pmod(xxhash64("id_condominio", "data"), lit(_DAY_BUCKETS))
    bucket_sizes = dict(
        lines_df.dropna(subset=["id_condominio", "data"])
        .groupBy(bucket)
        .count()
        .collect()
    )
    # A day with a quarter of a task's target row count puts its bucket that far above the mean.
    skew_threshold = sum(bucket_sizes.values()) / _DAY_BUCKETS + _LINES_PER_TASK / 4
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    skewed_count = sum(size for size in bucket_sizes.values() if size > skew_threshold)

    amounts_df = entries(
        lines_df.filter(matches(col("conta"), r"[0-9]++(?:\.[0-9]++)*+"))
    )
    by_day_df = _subtotals_by_day(
        amounts_df.filter(~is_skewed), sum(bucket_sizes.values()) - skewed_count
    )
    by_account_df = _subtotals_by_account(amounts_df.filter(is_skewed), skewed_count)
    totals_match = col("informado").eqNullSafe(col("soma_filhas"))
    return union_all([by_day_df, by_account_df]).filter(
        (col("filhas") > 0) & ~totals_match
    )


def _subtotals_by_day(amounts_df: DataFrame, line_count: int) -> DataFrame:
    """Compute reported subtotals and child account sums with one shuffle and one sort."""
    # Each line adds up to two rows to the sort, so halve the partition size as long as the shuffle
    # stays unbuffered.
    doubled_partitions = min(
        _task_count(amounts_df, 2 * line_count), _UNBUFFERED_PARTITIONS
    )
    num_partitions = max(_task_count(amounts_df, line_count), doubled_partitions)
    exploded_df = _explode_to_account_and_parent(
        amounts_df.repartition(num_partitions, *REQUEST_KEY)
    )
    child_window = Window.partitionBy(*_ACCOUNT_KEY).orderBy("filha")
    full_window = child_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = exploded_df.select(
        *_ACCOUNT_KEY,
        *(
            agg.over(full_window).alias(name)
            for name, agg in _subtotal_aggregates().items()
        ),
        dense_rank().over(child_window).cast("long").alias("accounts"),
        lead("conta").over(child_window).isNull().alias("is_last"),
    )
    # The last dense rank is the distinct count of contributing accounts, which may include the parent.
    child_count = col("accounts") - to_flag(col("informado").isNotNull())
    return (
        subtotals_df.filter("is_last")
        .withColumn("filhas", child_count)
        .drop("accounts", "is_last")
    )


def _subtotals_by_account(amounts_df: DataFrame, line_count: int) -> DataFrame:
    """Compute reported subtotals and child sums for days skewed by many accounts or duplicates."""
    num_partitions = _task_count(amounts_df, line_count)
    by_account = amounts_df.repartition(num_partitions, *_ACCOUNT_KEY).groupBy(
        *_ACCOUNT_KEY
    )
    return (
        _explode_to_account_and_parent(by_account.agg(F.sum("valor").alias("valor")))
        .repartition(num_partitions, *_ACCOUNT_KEY)
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            *(agg.alias(name) for name, agg in _subtotal_aggregates().items()),
            count("filha").alias("filhas"),
        )
    )


def _explode_to_account_and_parent(amounts_df: DataFrame) -> DataFrame:
    """Emit each amount under its own account and under its parent, with the child as ``filha``."""
    accounts = explode(array("conta", dotted_parent(col("conta")))).alias("conta")
    return (
        amounts_df.select(*REQUEST_KEY, "valor", col("conta").alias("filha"), accounts)
        .filter(col("conta").isNotNull())
        .withColumn("filha", nullif("filha", "conta"))
    )


def _subtotal_aggregates() -> dict[str, Column]:
    is_own_account = col("filha").isNull()
    amount = col("valor")
    return {
        "informado": F.sum(when(is_own_account, amount)),
        "soma_filhas": F.sum(when(~is_own_account, amount)),
    }


def _task_count(df: DataFrame, row_count: int) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(row_count / _LINES_PER_TASK))
