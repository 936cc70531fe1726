"""Queries that replay a folder of raw tables through the streaming jobs.

Each query feeds entire tables to a job in several batches, stopping and restarting the job after
each one, and returns the resulting table from a scratch warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.dimensions import LOAD_DATE, get_load_dates
from tallyhouse.payroll.dimensions import PAYSLIP_KEY
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import api_logs, ledger, payroll
from tallyhouse.streaming.replay import Feed, replay


def _make_feed(
    spark: SparkSession, data_dir: str, name: str, columns: tuple[str, ...] = ("*",)
) -> Feed:
    return Feed.scattered(name, read_raw(spark, data_dir, name).select(*columns))


def stream_ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the latest valid report for each property and day."""
    feed = _make_feed(spark, data_dir, "relatorio_respostas")
    job = ledger.refresh_days(Warehouse.scratch(spark), feed.stream)
    return ledger.explode_current_lines(replay(job, feed))


def stream_ledger_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly expense totals per property and account group, including late data."""
    feed = _make_feed(spark, data_dir, "st_relatorio_receita_despesa")
    return replay(
        ledger.keep_monthly_totals(Warehouse.scratch(spark), feed.stream), feed
    )


def stream_payslip_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the received and inserted payslip counts per extract and company."""
    raw_df = read_raw(spark, data_dir, "funcpercalculo")
    extracts = [
        raw_df.filter(col(LOAD_DATE) == load_date)
        for load_date in get_load_dates(raw_df)
    ]
    feed = Feed(spark, "funcpercalculo", extracts)
    return replay(
        payroll.accumulate_payslips(Warehouse.scratch(spark), feed.stream), feed
    )


def stream_billable_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable headcount per company and month."""
    feed = _make_feed(spark, data_dir, "funcpercalculo", PAYSLIP_KEY)
    periods_df = read_raw(spark, data_dir, "periodocalculo")
    job = payroll.maintain_billable_headcount(
        Warehouse.scratch(spark), feed.stream, periods_df
    )
    return replay(job, feed)


def stream_request_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response counts and failure rates for both APIs per five-minute window."""
    metadata_columns = ("id_resposta", "recebido_em", "status")
    reports = _make_feed(spark, data_dir, "relatorio_respostas", metadata_columns)
    contracts = _make_feed(spark, data_dir, "contratos_respostas", metadata_columns)
    logs = {"ledger": reports.stream, "billing": contracts.stream}
    return replay(
        api_logs.monitor_failure_rates(Warehouse.scratch(spark), logs),
        reports,
        contracts,
    )


def stream_contract_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of each contract in the billing API."""
    feed = _make_feed(spark, data_dir, "contratos_respostas")
    job = api_logs.keep_contract_state(Warehouse.scratch(spark), feed.stream)
    return replay(job, feed).drop("documento")
