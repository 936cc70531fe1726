"""Revenue audits: uplift from billing minimums, unbilled work and unverified charges."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_compact,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    to_date,
    transform,
    when,
)

from tallyhouse.billing import answers
from tallyhouse.billing.facts import CONTRACT_KEY, Payroll, get_billable_work
from tallyhouse.billing.matching import aggregate_matches_by_contract
from tallyhouse.billing.memberships import is_open
from tallyhouse.billing.tenants import EXEMPT_SEGMENT, Tenant, get_tenants_by_segment
from tallyhouse.functions.dates import month_of, previous_month
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators.dimensions import LOAD_DATE
from tallyhouse.operators.joins import lookup
from tallyhouse.payroll.periods import get_employee_months, get_period_months

_EXACT_QUANTITY = "decimal(37,15)"


def compute_minimum_uplift(units: DataFrame) -> DataFrame:
    """Compute the quantity added by billing minimums, per tenant and segment."""
    uplift = col("folhas_apuradas") - col("empregados") - col("pagamentos")
    return units.groupBy("empresa", col("codigosegmento").alias("segmento")).agg(
        count("*").alias("unidades"),
        *(
            F.sum(name).alias(name)
            for name in ("empregados", "pagamentos", "folhas_apuradas")
        ),
        F.sum(uplift).alias("acrescimo"),
        count_if(uplift > 0).alias("unidades_no_minimo"),
    )


def find_unbilled_companies(
    payroll: Payroll, tenants: Sequence[Tenant], month: date
) -> DataFrame:
    """Find companies with work in the month but no open billable membership, with the reason."""
    count_cols = ["empregados", "pagamentos"]
    work_counts = (
        get_billable_work(payroll, [month], payment_separator="-")
        .distinct()
        .groupBy("codigoempresa")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    segment = col("codigosegmento")
    is_billable = segment.isin(*get_tenants_by_segment(tenants))
    billing_status = payroll.memberships.groupBy("codigoempresa").agg(
        when(bool_or(is_billable & is_open()), "billed")
        .when(bool_or((segment == EXEMPT_SEGMENT) & is_open()), "exempt")
        .when(bool_or(is_billable & (to_date("datafimsegmento") >= month)), "ending")
        .when(bool_or(is_billable), "closed")
        .alias("motivo")
    )
    return (
        payroll.companies.select("codigoempresa", "nomeempresa")
        .join(work_counts, "codigoempresa")
        .join(billing_status, "codigoempresa", "left")
        .fillna({"motivo": "never_enrolled"})
        .filter(col("motivo") != "billed")
    )


def find_late_payslips(payroll: Payroll) -> DataFrame:
    """Count employees first loaded after the month was billed, per company and month.

    Each month is billed from the following month's extract and never reprocessed, so these late
    arrivals (``atrasados``) go unbilled. Months billed before the first extract cannot be checked.
    """
    billing_month = add_months("mes", 1)
    first_extract_month = payroll.payslips.select(month_of(F.min(LOAD_DATE))).scalar()
    months = get_period_months(payroll.periods).filter(
        billing_month >= first_extract_month
    )
    is_late = month_of("first_seen") > billing_month
    return (
        get_employee_months(payroll.payslips, months, keep=[LOAD_DATE])
        .groupBy("codigoempresa", "mes", "codigofunccontr")
        .agg(F.min(LOAD_DATE).alias("first_seen"))
        .groupBy("codigoempresa", "mes")
        .agg(
            count_if(~is_late).alias("faturados"), count_if(is_late).alias("atrasados")
        )
        .filter(col("atrasados") > 0)
    )


def find_quantity_anomalies(
    units: DataFrame, month: date, factor: int = 2
) -> DataFrame:
    """Find contracts whose quantity rose or fell by at least ``factor`` times month over month.

    Review these before invoicing. ``units`` must cover both ``month`` and the previous month.
    """

    def sum_billed_quantity(target_month: date) -> Column:
        return sum_or_zero(when(col("mes") == target_month, col("folhas_apuradas")))

    quantity_cols = ["folhas_antes", "folhas_depois"]
    min_quantity = least(*quantity_cols)
    max_quantity = greatest(*quantity_cols)
    return (
        units.groupBy("empresa", *CONTRACT_KEY)
        .agg(
            sum_billed_quantity(previous_month(month)).alias("folhas_antes"),
            sum_billed_quantity(month).alias("folhas_depois"),
        )
        .filter((max_quantity > 0) & (max_quantity >= min_quantity * factor))
    )


def find_unmatched_contracts(
    details: DataFrame, matches: DataFrame, services: DataFrame
) -> DataFrame:
    """Find contracts with payslip items but no matching fact, which keep a stale quantity.

    ``details`` holds the latest response for each contract, keyed by ``empresa`` and ``chave``.
    """
    matched_keys = aggregate_matches_by_contract(matches).select(
        "empresa", col("id_contrato").cast("string").alias("chave")
    )
    unmatched = details.join(matched_keys, ["empresa", "chave"], "left_anti")
    contract = col("contract")
    quantities = transform(
        "items", lambda item: answers.extract_item_field(item, "quant", _EXACT_QUANTITY)
    )
    total_quantity = aggregate(
        array_compact(quantities),
        lit(0).cast(_EXACT_QUANTITY),
        lambda acc, x: (acc + x).cast(_EXACT_QUANTITY),
    )
    return (
        answers.with_contract(lookup(unmatched, services, ["empresa"], "inner"))
        .withColumn(
            "items",
            F.filter(answers.extract_contract_items(contract), answers.bills_service),
        )
        .filter(array_size("items") > 0)
        .select(
            "empresa",
            "chave",
            answers.extract_contract_number(contract).alias("contrato"),
            array_size("items").cast("long").alias("itens"),
            total_quantity.cast("decimal(24,2)").alias("quantidade"),
        )
    )
