"""The monthly billing job."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.billing.api import BillingApi
from tallyhouse.billing.exports import export_reports
from tallyhouse.billing.facts import DIMENSIONS, Payroll, load_facts
from tallyhouse.billing.matching import (
    look_up_contracts,
    look_up_services,
    match_contracts,
)
from tallyhouse.billing.outbox import OUTBOX, send_outbox
from tallyhouse.billing.outcomes import classify_outcomes
from tallyhouse.billing.patching import get_contracts_to_update, patch_contracts
from tallyhouse.billing.tenants import Tenant
from tallyhouse.functions.dates import previous_month
from tallyhouse.plans.payroll_warehouse import load_payroll
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse


class EmptyMonthError(RuntimeError):
    """Raised when a month has no billing facts, which indicates a bad payroll extract."""


def get_run_folder(warehouse: Warehouse, run_date: date) -> Warehouse:
    """Return the storage location for a run's API responses, outbox, receipts and reports."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/billing_runs/{run_date}")


def run_billing_month(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    api: BillingApi,
    tenants: Sequence[Tenant],
    run_date: date,
    batches: int = 16,
    processing_date: date | None = None,
    keep_user_secrets: bool = True,
) -> DataFrame:
    """Run billing for the month before ``run_date``, from payroll ``sources`` to audit reports.

    Returns the audit table, with one row per fact, whether updated or failed. A rerun with the
    same run date sends only the contracts that have no receipt yet; a later date sends them all.
    ``processing_date`` sets the date recorded on extracts and facts when running after
    ``run_date``. See ``load_payroll`` for ``keep_user_secrets``.
    """
    month = previous_month(run_date)
    processing_date = processing_date or run_date
    load_payroll(warehouse, sources, processing_date, keep_user_secrets)
    payroll = Payroll(*(dimension.table(warehouse).read() for dimension in DIMENSIONS))
    facts = load_facts(warehouse, payroll, tenants, [month], processing_date)
    if facts.isEmpty():
        raise EmptyMonthError(f"No tenant has anything to bill for {month:%Y-%m}")
    return update_contracts(
        get_run_folder(warehouse, run_date), facts, api, tenants, batches
    )


def update_contracts(
    run_folder: Warehouse,
    facts: DataFrame,
    api: BillingApi,
    tenants: Sequence[Tenant],
    batches: int,
) -> DataFrame:
    """Sync one month's facts to the billing API, export the reports and return the audit table."""
    services, lookups = run_concurrently(
        run_folder.spark,
        lambda: look_up_services(run_folder, api, tenants),
        lambda: look_up_contracts(run_folder, api, facts),
    )
    matches = run_folder.staging("contract_matches").replace(
        match_contracts(facts, lookups.candidates)
    )
    contracts = get_contracts_to_update(matches, lookups.details, services)
    run_folder.table(OUTBOX).replace(patch_contracts(contracts))
    receipts = send_outbox(run_folder, api, batches)
    outcomes = classify_outcomes(matches, lookups.candidates, services, receipts)
    audit = run_folder.report("audit").replace(outcomes)
    export_reports(run_folder, audit)
    return audit
