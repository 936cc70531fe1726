"""Ledger jobs and reports that run on a directory of raw tables.

Each query that stores data uses its own scratch warehouse. The staged lines come from the weekly
run on ``PREVIOUS_RUN``; the response log replaces the API for the run on ``RUN_DATE``.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import DateSpan, previous_month
from tallyhouse.ledger import audits, forecast, peer_groups, suggestions
from tallyhouse.ledger.accounts import EXPENSE_ACCOUNT
from tallyhouse.operators.loads import delete_matching
from tallyhouse.payroll.analysis import count_paid_employees
from tallyhouse.payroll.archive import read_latest_extract
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse

RUN_DATE = date(2023, 3, 19)
LOOKBACK_MONTHS = 2
PREVIOUS_RUN = date(2023, 3, 12)
HISTORY_WINDOW = DateSpan.trailing(PREVIOUS_RUN, months=12)
RELOAD_WINDOW = DateSpan.trailing(RUN_DATE, LOOKBACK_MONTHS)
FETCH_WINDOW = RELOAD_WINDOW.from_month_start()
HOLDOUT_START = date(2023, 1, 1)

log = logging.getLogger(__name__)


def _read_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "st_condominio")


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "st_relatorio_receita_despesa")


def _read_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "relatorio_respostas")


def _log_metrics(warehouse: Warehouse, name: str, score: DataFrame) -> None:
    metrics = warehouse.report(name).replace(score)
    log.info("%s: %s", name, metrics.first().asDict())


def dim_expense_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload and return the dimension table for the top two levels of expense accounts."""
    return EXPENSE_ACCOUNT.load(
        Warehouse.scratch(spark), _read_lines(spark, data_dir)
    ).rows


def ledger_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values that can and cannot be cast, per property and column."""
    return audits.count_conversion_results(_read_lines(spark, data_dir))


def ledger_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily subtotals that differ from the sum of their direct child accounts."""
    return audits.find_subtotal_mismatches(_read_lines(spark, data_dir))


def expense_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last complete month, returning forecasts and actuals."""
    warehouse = Warehouse.scratch(spark)
    forecasts = warehouse.report("expense_forecast").replace(
        forecast.forecast_expenses(
            _read_lines(spark, data_dir), previous_month(PREVIOUS_RUN)
        )
    )
    _log_metrics(
        warehouse,
        "expense_forecast_errors",
        forecast.compute_forecast_errors(forecasts),
    )
    return forecasts


def expense_account_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual expense group for each description in the holdout set."""
    warehouse = Warehouse.scratch(spark)
    labelled = suggestions.get_labelled_lines(_read_lines(spark, data_dir))
    training = suggestions.count_examples(labelled.filter(col("dia") < HOLDOUT_START))
    holdout = suggestions.count_examples(labelled.filter(col("dia") >= HOLDOUT_START))
    model = warehouse.table(suggestions.MODEL).replace(suggestions.fit(training))
    predictions = warehouse.report("expense_suggestions").replace(
        holdout.join(
            suggestions.predict_expense_groups(model, holdout), "descricao", "left"
        )
    )
    _log_metrics(
        warehouse,
        "expense_suggestion_accuracy",
        suggestions.compute_accuracy(predictions),
    )
    return predictions


def property_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties into up to four peer groups with similar spending profiles."""
    return peer_groups.assign_peer_groups(
        peer_groups.build_spending_profiles(_read_lines(spark, data_dir))
    )
