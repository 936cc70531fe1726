"""Streaming jobs that update payroll tables as payslips arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.changelog import ChangeLog
from tallyhouse.operators.dimensions import LOAD_DATE, get_load_dates
from tallyhouse.payroll.dimensions import PAYSLIP, PAYSLIP_KEY
from tallyhouse.payroll.periods import get_employee_months, get_period_months
from tallyhouse.session import cached, configured
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.jobs import StreamJob

_LOG_KEY = (LOAD_DATE, "codigoempresa")
# Without this setting, a cached result's shuffle partitions are never coalesced, even if tiny.
_CACHE_REPARTITIONING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Each extract is logged once, in its load date's partition, so there is nothing to merge.
EXTRACT_LOG = ChangeLog(
    "warehouse/payslip_extract_log",
    "data_execucao date, codigoempresa bigint, recebidas bigint, inseridas bigint",
    lambda df: df,
)
# Each employee-month is inserted once. Sorting by month enables data skipping on reads.
BILLABLE_EMPLOYEES = ChangeLog(
    "state/billable_employees",
    "codigoempresa bigint, codigofunccontr bigint, mes date",
    lambda df: df.sortWithinPartitions("mes"),
)
BILLABLE_HEADCOUNT = ChangeLog(
    "warehouse/billable_headcount",
    "codigoempresa bigint, mes date, empregados bigint",
    lambda df: df.groupBy("codigoempresa", "mes").agg(
        F.sum("empregados").alias("empregados")
    ),
)


def accumulate_payslips(warehouse: Warehouse, extracts_df: DataFrame) -> StreamJob:
    """Insert each extract's new keys into the payslip dimension and log row counts per company.

    Extracts must arrive complete and in date order. The dimension tracks existing keys, so the
    stream is stateless. Redelivered extracts are identified by load date and skipped.

    Every scan of a micro-batch reads all its columns, with no column pruning. The batch is
    therefore counted once, and both the load dates and the log are derived from those counts.
    """
    dim_table = PAYSLIP.table(warehouse)
    log_table = EXTRACT_LOG.table(warehouse)

    def load_extract(
        batch_df: DataFrame, batch_counts_df: DataFrame, load_date: date
    ) -> None:
        partition_name = load_date.isoformat()
        if partition_name in log_table.slices():
            return
        existing_partitions = dim_table.slices()
        if partition_name not in existing_partitions:
            PAYSLIP.add_extract(dim_table, batch_df, load_date)
        received_counts_df = batch_counts_df.filter(col(LOAD_DATE) == load_date)
        if existing_partitions:
            counts_df = _add_inserted_counts(
                received_counts_df, dim_table.read([partition_name])
            )
        else:
            # The initial load inserts every row, so there is no need to read them back.
            counts_df = received_counts_df.withColumn("inseridas", col("recebidas"))
        log_table.replace_slice(partition_name, counts_df)

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        batch_counts_df = batch_df.groupBy(*_LOG_KEY).agg(count("*").alias("recebidas"))
        with configured(batch_df.sparkSession, _CACHE_REPARTITIONING_CONF), cached(
            batch_counts_df
        ):
            for load_date in get_load_dates(batch_counts_df):
                load_extract(batch_df, batch_counts_df, load_date)

    return StreamJob(warehouse, EXTRACT_LOG, extracts_df, apply_batch)


def maintain_billable_headcount(
    warehouse: Warehouse, payslips_df: DataFrame, periods_df: DataFrame
) -> StreamJob:
    """Maintain an exact count of billable employees per company and month.

    Previously seen employees are stored in a table rather than the state store, because stateful
    streams neither deduplicate before the shuffle nor split skewed join keys. Each micro-batch
    writes and counts only new employee-months. ``periods_df`` is a static table, resolved to months
    once. Existing employees are never broadcast, since even small files can hold millions of rows.
    """
    months_df = materialize(get_period_months(periods_df))
    state_table = BILLABLE_EMPLOYEES.table(warehouse)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = state_table.read(set(state_table.slices()) - {str(batch_id)})
        with cached(get_employee_months(batch_df, months_df).distinct()) as incoming_df:
            affected_months = [
                month for (month,) in incoming_df.select("mes").distinct().collect()
            ]
            existing_df = previous_df.filter(col("mes").isin(affected_months))
            new_df = incoming_df.join(
                existing_df.hint("merge"), incoming_df.columns, "left_anti"
            )
            inserted_df = BILLABLE_EMPLOYEES.add(warehouse, batch_id, new_df)
        delta_df = inserted_df.groupBy("codigoempresa", "mes").agg(
            count("*").alias("empregados")
        )
        BILLABLE_HEADCOUNT.add(warehouse, batch_id, delta_df)

    return StreamJob(
        warehouse, BILLABLE_HEADCOUNT, payslips_df.select(*PAYSLIP_KEY), apply_batch
    )


def _add_inserted_counts(counts_df: DataFrame, inserted_df: DataFrame) -> DataFrame:
    """Add the inserted row count to the received counts for each load date and company."""
    combined_df = union_all(
        [inserted_df.select(*_LOG_KEY, lit(True).alias("stored")), counts_df]
    )
    return combined_df.groupBy(*_LOG_KEY).agg(
        sum_or_zero(col("recebidas")).alias("recebidas"),
        count("stored").alias("inseridas"),
    )
