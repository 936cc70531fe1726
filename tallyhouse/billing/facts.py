"""Billable payslips per contract and month.

A billing *unit* is keyed by client name, contract number, tax id and segment. It is billed for the
employees and contractor payments of all companies with that key, subject to the segment's minimum.
A *fact* aggregates a contract's units.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.billing.memberships import get_open_memberships
from tallyhouse.billing.tenants import Tenant, get_tenants_by_segment
from tallyhouse.functions.dates import explode_dates
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.pooling import sum_distinct_items
from tallyhouse.operators.screening import ValidationResult
from tallyhouse.payroll.contractors import payment_id
from tallyhouse.payroll.dimensions import (
    COMPANY,
    COMPANY_SEGMENT,
    CONTRACTOR_PAYMENT,
    PAY_PERIOD,
    PAYSLIP,
)
from tallyhouse.payroll.periods import get_employee_months, get_period_months
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import interim_results
from tallyhouse.sources.warehouse import Table, TableSpec, Warehouse

FACT = TableSpec(
    "warehouse/fact_billing",
    """empresa string, data_processamento date, data_inicial_folha date, cliente string,
    contrato string, cnpj string, folhas_apuradas bigint""",
    slice_by="concat(empresa, '@', data_inicial_folha)",
)
REJECTED_MEMBERSHIPS = TableSpec("rejects/fact_billing_rows", slice_by="codigosegmento")

CONTRACT_KEY = ["cliente", "contrato", "cnpj"]

# Source dimension for each ``Payroll`` field, in field order.
DIMENSIONS = (COMPANY, COMPANY_SEGMENT, PAY_PERIOD, PAYSLIP, CONTRACTOR_PAYMENT)


@dataclass(frozen=True)
class Payroll:
    """The five billing input tables, as dimensions or raw extracts."""

    companies: DataFrame
    memberships: DataFrame
    periods: DataFrame
    payslips: DataFrame
    payments: DataFrame

    def of_companies(self, companies: DataFrame) -> "Payroll":
        """Filter periods and payments to the given companies.

        Payslips need no filter because they are only counted when joined to a period.
        """
        periods, payments = (
            df.join(companies.select("codigoempresa"), "codigoempresa", "left_semi")
            for df in (self.periods, self.payments)
        )
        return replace(self, periods=periods, payments=payments)


def get_billable_work(
    payroll: Payroll, months: Sequence[date], payment_separator: str = ""
) -> DataFrame:
    """Return each company's employees and contractor payments for the given months.

    ``work_id`` identifies the employee or payment, and either ``empregados`` or ``pagamentos`` is
    set to 1. The result may contain duplicates.
    """

    def select_work_items(
        df: DataFrame, work_id: Column, employees: int, payments: int
    ) -> DataFrame:
        return df.select(
            "codigoempresa",
            "mes",
            work_id.cast("string").alias("work_id"),
            lit(employees).alias("empregados"),
            lit(payments).alias("pagamentos"),
        )

    employees = get_employee_months(
        payroll.payslips, get_period_months(payroll.periods, months)
    )
    payments = payroll.payments.withColumnRenamed("compet", "mes").filter(
        col("mes").isin(*months)
    )
    return union_all(
        [
            select_work_items(
                employees, col("codigofunccontr"), employees=1, payments=0
            ),
            select_work_items(
                payments, payment_id(payment_separator), employees=0, payments=1
            ),
        ]
    ).dropna()


def get_billable_memberships(
    payroll: Payroll, tenants: Sequence[Tenant]
) -> ValidationResult:
    """Validate known companies' open memberships in the tenants' segments, adding ``cliente``."""
    clients = payroll.companies.select(
        "codigoempresa", col("nomeempresa").alias("cliente")
    )
    open_memberships = get_open_memberships(
        payroll.memberships, get_tenants_by_segment(tenants)
    )
    enriched = open_memberships.join(clients, "codigoempresa")
    is_rejected = col("problema") == "rejected"
    reason = lit("no_comma_after_contract")
    return ValidationResult(
        enriched.filter(~is_rejected),
        enriched.filter(is_rejected).select(
            *payroll.memberships.columns, reason.alias("motivo")
        ),
    )


def build_billing_units(
    payroll: Payroll,
    tenants: Sequence[Tenant],
    months: Sequence[date],
    payment_separator: str = "",
) -> DataFrame:
    """Compute ``empregados``, ``pagamentos`` and ``folhas_apuradas`` for every unit and month.

    Employee and payment codes are scoped to a company, but a code shared by two companies in the
    same unit is billed only once, consistent with historical billing.
    """
    count_cols = ["empregados", "pagamentos"]
    tenants_by_segment = get_tenants_by_segment(tenants)
    billed_payroll = payroll.of_companies(
        get_open_memberships(payroll.memberships, tenants_by_segment)
    )
    units = sum_distinct_items(
        get_billable_memberships(payroll, tenants).rows.withColumn(
            "mes", explode_dates(months)
        ),
        get_billable_work(billed_payroll, months, payment_separator),
        group=[*CONTRACT_KEY, "codigosegmento", "mes"],
        member=["codigoempresa", "mes"],
        measures=count_cols,
    )

    tenant_name = _by_segment(
        {segment: lit(tenant.name) for segment, tenant in tenants_by_segment.items()}
    )
    minimums = {
        segment: tenant.segments[segment]
        for segment, tenant in tenants_by_segment.items()
    }
    billed_quantity = _by_segment(
        {
            segment: minimum.billed(*map(col, count_cols))
            for segment, minimum in minimums.items()
        }
    )
    return units.withColumns(
        {"empresa": tenant_name, "folhas_apuradas": billed_quantity}
    )


def build_billing_facts(units: DataFrame, processing_date: date) -> DataFrame:
    """Aggregate units with a positive quantity to one row per tenant, month and contract."""
    return (
        units.filter(col("folhas_apuradas") > 0)
        .groupBy("empresa", col("mes").alias("data_inicial_folha"), *CONTRACT_KEY)
        .agg(F.sum("folhas_apuradas").alias("folhas_apuradas"))
        .withColumn("data_processamento", lit(processing_date))
    )


def overwrite_months(
    fact_table: Table, df: DataFrame, tenants: Sequence[Tenant], months: Sequence[date]
) -> DataFrame:
    """Overwrite only these tenant-month slices, even if ``df`` is empty; return the stored rows."""
    slices = [f"{tenant.name}@{month}" for tenant in tenants for month in months]
    return fact_table.replace_slices(slices, df)


def load_facts(
    warehouse: Warehouse,
    payroll: Payroll,
    tenants: Sequence[Tenant],
    months: Sequence[date],
    processing_date: date,
) -> DataFrame:
    """Compute, write and return the facts for all given tenants and months in a single pass.

    Memberships with a rejected note are quarantined because they go unbilled.
    """

    def write_facts() -> DataFrame:
        facts = build_billing_facts(
            build_billing_units(payroll, tenants, months), processing_date
        )
        return overwrite_months(warehouse.table(FACT), facts, tenants, months)

    def quarantine_rejected() -> None:
        segments = [str(segment) for segment in get_tenants_by_segment(tenants)]
        rejected = get_billable_memberships(payroll, tenants).rejected
        warehouse.table(REJECTED_MEMBERSHIPS).replace_slices(segments, rejected)

    with interim_results():
        stored_facts, _ = run_concurrently(
            warehouse.spark, write_facts, quarantine_rejected
        )
    return stored_facts


def _by_segment(values: Mapping[int, Column]) -> Column:
    cases = (
        when(col("codigosegmento") == segment, value)
        for segment, value in values.items()
    )
    return coalesce(*cases)
