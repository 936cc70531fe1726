"""Headcount and workload reports computed from a single payslip extract.

Payslips can be heavily skewed by company, so every count is aggregated by employee first and
only partial counts are combined at the company level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    transform,
)

from tallyhouse.functions.dates import DateSpan, add_months, month_of
from tallyhouse.operators.joins import as_of_join, lookup
from tallyhouse.payroll.dimensions import EMPLOYEE_KEY, ESTABLISHMENT_KEY, PAYSLIP_KEY
from tallyhouse.payroll.periods import get_employee_months, get_period_months


def count_paid_employees(payslips: DataFrame) -> DataFrame:
    """Count distinct employees (``empregados``) per company and payment month (``mes``)."""
    by_company_month = payslips.groupBy(
        "codigoempresa", month_of("datapgtofolha").alias("mes")
    )
    return by_company_month.agg(count_distinct("codigofunccontr").alias("empregados"))


def compute_headcount_movement(
    periods: DataFrame, payslips: DataFrame, span: DateSpan
) -> DataFrame:
    """Count paid employees per company and month, with month-over-month joiners and leavers."""
    extended_span = DateSpan(add_months(span.first, -1), span.last)
    period_months = get_period_months(periods, extended_span.months())
    paid_this_month = array_contains("paid", col("mes"))
    paid_previous_month = array_contains("following", col("mes"))
    return (
        get_employee_months(payslips, period_months)
        .groupBy(*EMPLOYEE_KEY)
        # The size of this set is bounded by the number of months in the span.
        .agg(collect_set("mes").alias("paid"))
        .withColumn(
            "following", transform("paid", lambda month: F.add_months(month, 1))
        )
        .withColumn("mes", explode(array_union("paid", "following")))
        .filter(span.covers(col("mes")))
        .groupBy("codigoempresa", "mes")
        .agg(
            count_if(paid_this_month).alias("empregados"),
            count_if(~paid_previous_month).alias("entradas"),
            count_if(~paid_this_month).alias("saidas"),
        )
    )


def compute_headcount_by_establishment(
    payslips: DataFrame, employee_locations: DataFrame, establishments: DataFrame
) -> DataFrame:
    """Count paid employees per establishment and month, using their location as of the pay date."""
    payslips_with_location = as_of_join(
        payslips.withColumnRenamed("datapgtofolha", "day"),
        employee_locations.withColumnRenamed("datatransf", "day"),
        EMPLOYEE_KEY,
        "day",
        "codigoestab",
    )
    counts = payslips_with_location.groupBy(
        *ESTABLISHMENT_KEY, month_of("day").alias("mes")
    ).agg(count_distinct("codigofunccontr").alias("empregados"))
    tax_ids = establishments.groupBy(*ESTABLISHMENT_KEY).agg(
        F.min("inscrfederal").alias("inscrfederal")
    )
    return lookup(counts, tax_ids, ESTABLISHMENT_KEY).select(
        *ESTABLISHMENT_KEY, "mes", "inscrfederal", "empregados"
    )


def compute_user_workload(payslips: DataFrame, users: DataFrame) -> DataFrame:
    """Count the payslips, recalculations and companies that each user processed per month."""
    workload = (
        payslips.dropna(subset=[*PAYSLIP_KEY, "datahoralcto"])
        .groupBy("codigousuario", month_of("datahoralcto").alias("mes"), *PAYSLIP_KEY)
        .agg(F.max("seqcalculo").alias("calculation"))
        .groupBy("codigousuario", "mes")
        .agg(
            count("*").alias("folhas"),
            count_if(col("calculation") > 1).alias("recalculadas"),
            count_distinct("codigoempresa").alias("empresas"),
        )
    )
    user_names = users.groupBy("codigousuario").agg(
        F.min("nomeusuario").alias("nomeusuario")
    )
    return workload.join(user_names, "codigousuario", "left").select(
        "codigousuario", "mes", "nomeusuario", "folhas", "recalculadas", "empresas"
    )
