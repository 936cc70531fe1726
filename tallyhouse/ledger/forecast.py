"""Forecast next month's expenses per property and expense group, for budgeting.

The forecast is the series median, which is robust to one-off bills, multiplied by a seasonal
factor. The factor is estimated per expense group across all properties, from the typical ratio
of the latest month's expenses to the median.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    median,
    when,
)

from tallyhouse.functions.dates import add_months
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.ledger.entries import monthly_expenses
from tallyhouse.sources.folders import materialize

MIN_MONTHS = 6
_MAX_LOG_RATIO = 0.5
_PRIOR_SERIES_COUNT = 5


def forecast_expenses(lines: DataFrame, month: date) -> DataFrame:
    """Forecast expenses for ``month``, as ``previsto``, from earlier ledger lines.

    Each series with enough history also includes its month count (``meses``), the previous month's
    total (``anterior``) and the actual total (``realizado``), which is 0 for a future month.
    """
    is_past = col("mes") < month
    total = col("total")
    series = materialize(
        monthly_expenses(lines)
        .groupBy("id_condominio", "grupo")
        .agg(
            count_if(is_past).alias("meses"),
            sum_or_zero(when(col("mes") == add_months(month, -1), total)).alias(
                "anterior"
            ),
            sum_or_zero(when(col("mes") == month, total)).alias("realizado"),
            median(when(is_past & (total > 0), total.cast("double"))).alias("level"),
        )
        .filter(col("meses") >= MIN_MONTHS)
    )
    forecast = coalesce("level", lit(0.0)) * coalesce("season", lit(1.0))
    return series.join(_compute_seasonal_factors(series), "grupo", "left").select(
        "id_condominio",
        "grupo",
        "meses",
        "anterior",
        "realizado",
        forecast.alias("previsto"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean symmetric error of the forecast and a prior-month baseline."""
    actual = col("realizado").cast("double")

    def mean_error(col_name: str) -> Column:
        forecast = col(col_name).cast("double")
        return avg(F.abs(forecast - actual) / (forecast + actual)).alias(
            f"erro_{col_name}"
        )

    scorable = forecasts.filter((col("anterior") > 0) & (actual > 0))
    return scorable.agg(
        count("*").alias("series"), mean_error("previsto"), mean_error("anterior")
    )


def _compute_seasonal_factors(series: DataFrame) -> DataFrame:
    """Compute the geometric mean of latest-month-to-median ratios, shrunk to 1 for rare groups.

    Log ratios are clipped to limit the effect of outliers, and summed as decimals so that the
    result does not depend on row order.
    """
    log_ratio = log(col("anterior").cast("double") / col("level"))
    clipped = greatest(lit(-_MAX_LOG_RATIO), least(log_ratio, lit(_MAX_LOG_RATIO)))
    log_ratio_sum = F.sum(clipped.cast("decimal(8,6)")).cast("double")
    return (
        series.filter(col("anterior") > 0)
        .groupBy("grupo")
        .agg(exp(log_ratio_sum / (count("*") + _PRIOR_SERIES_COUNT)).alias("season"))
    )
