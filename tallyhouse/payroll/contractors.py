"""Contractor payment totals and the payment IDs used for billing counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit, struct

from tallyhouse.functions.dates import month_of
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.payroll.dimensions import PAYMENT_KEY

_TOTAL_TYPE = "decimal(24,2)"


def payment_id(separator: str = "") -> Column:
    """Build billing's within-month payment ID from the contractor code and sequence number.

    Invoice counts have always used no separator, so contractor 1 with sequence 11 and contractor
    11 with sequence 1 collide and count as one payment. The ID is null if either part is null.
    """
    contractor = col("codigoterc").cast("string")
    sequence = col("seq").cast("string")
    return concat(contractor, lit(separator), sequence)


def find_payment_id_collisions(payments: DataFrame) -> DataFrame:
    """Find the companies and months in which different payments share a ``payment_id``."""
    return (
        payments.select(*PAYMENT_KEY)
        .dropna()
        .distinct()
        .groupBy("codigoempresa", "compet")
        .agg(
            count("*").alias("pagamentos"),
            count_distinct(payment_id()).alias("contados"),
        )
        .withColumn("perdidos", col("pagamentos") - col("contados"))
        .filter(col("perdidos") > 0)
    )


def compute_monthly_totals(payments: DataFrame) -> DataFrame:
    """Aggregate contractors, payments, amounts and social contributions per company and month.

    ``payments`` must be dimension rows with typed amounts. Rows are deduplicated by payment key,
    keeping the highest amount and breaking ties by the highest rate.
    """
    amount = col("terms.valororigemgps")
    rate = col("terms.percgps")
    return (
        payments.dropna(subset=list(PAYMENT_KEY))
        .groupBy(*PAYMENT_KEY)
        .agg(F.max(struct("valororigemgps", "percgps")).alias("terms"))
        .groupBy("codigoempresa", month_of("compet").alias("mes"))
        .agg(
            count_distinct("codigoterc").alias("terceiros"),
            count("*").alias("pagamentos"),
            sum_or_zero(amount).cast(_TOTAL_TYPE).alias("valor"),
            sum_or_zero(F.round(amount * rate / 100, 2))
            .cast(_TOTAL_TYPE)
            .alias("contribuicao"),
        )
    )
