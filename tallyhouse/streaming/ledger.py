"""Streaming jobs that update ledger tables from report responses and ledger lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, flatten, inline, transform

from tallyhouse.ledger.entries import expense_group_entries
from tallyhouse.ledger.reports import REQUEST_KEY, is_usable, parse_reports
from tallyhouse.operators.aggregates import latest_per_key
from tallyhouse.operators.changelog import ChangeLog
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.jobs import StreamJob

_TOTALS_KEY = ["id_condominio", "mes", "grupo"]

CURRENT_DAYS = ChangeLog(
    "warehouse/ledger_current_days",
    """id_condominio bigint, dia date, id_resposta bigint,
    linhas array<struct<conta string, descricao string, valor string>>""",
    partial(latest_per_key, keys=REQUEST_KEY, version="id_resposta"),
)
# The line count increases monotonically, so it serves as the version column.
MONTHLY_TOTALS = ChangeLog(
    "warehouse/ledger_monthly_totals",
    """id_condominio bigint, mes date, grupo int, linhas bigint, total decimal(38,10),
    ultimo_dia date""",
    partial(latest_per_key, keys=_TOTALS_KEY, version="linhas"),
)


def refresh_days(warehouse: Warehouse, answers: DataFrame) -> StreamJob:
    """Upsert valid reports by property and day, keeping the latest report for each key.

    Each report is one row with an array of lines. An empty report is kept as a tombstone so that a
    late-arriving older report cannot restore the lines. Invalid responses go to a rejects table.
    """
    lines = transform(
        flatten("itens"), lambda line: line.dropFields("data", "idplanocontas")
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_reports(batch_df)) as reports_df:
            valid_df = reports_df.filter(is_usable()).withColumn("linhas", lines)
            rejected_df = reports_df.filter(~is_usable()).drop("itens")
            run_concurrently(
                warehouse.spark,
                lambda: CURRENT_DAYS.add(warehouse, batch_id, valid_df),
                lambda: warehouse.rejects("report_answers").replace_slice(
                    str(batch_id), rejected_df
                ),
            )

    return StreamJob(warehouse, CURRENT_DAYS, answers, apply_batch)


def explode_current_lines(daily_reports_df: DataFrame) -> DataFrame:
    """Explode the stored daily reports into one row per ledger line."""
    return daily_reports_df.select(*REQUEST_KEY, "id_resposta", inline("linhas"))


def keep_monthly_totals(warehouse: Warehouse, lines: DataFrame) -> StreamJob:
    """Maintain the line count, total and latest date per property, month and expense group."""
    totals_df = (
        expense_group_entries(lines)
        .groupBy(*_TOTALS_KEY)
        .agg(
            count("*").alias("linhas"),
            F.sum("valor").alias("total"),
            F.max("dia").alias("ultimo_dia"),
        )
    )
    return StreamJob.upserting(warehouse, MONTHLY_TOTALS, totals_df)
