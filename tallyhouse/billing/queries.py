"""Billing jobs and reports that run against a directory of raw tables.

Each query writes to its own scratch warehouse. Billing API calls are replayed from the recorded
response log, so no network access is needed.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.billing import answers, api, audits, facts, matching, outcomes, patching
from tallyhouse.billing.exports import read_reports
from tallyhouse.billing.identity import build_identity_groups
from tallyhouse.billing.memberships import (
    get_open_memberships,
    compare_validity_by_month,
)
from tallyhouse.billing.outbox import OUTBOX, send_outbox
from tallyhouse.billing.tenants import (
    PAYSLIP_SERVICE,
    POOLED,
    SEGMENTED,
    TENANTS,
    Tenant,
    get_tenants_by_segment,
)
from tallyhouse.functions.dates import previous_month
from tallyhouse.operators.dimensions import LOAD_DATE
from tallyhouse.operators.field_inventory import profile_json_fields
from tallyhouse.payroll.archive import (
    PAST_YEAR,
    RUN_DATE,
    create_warehouse_with_history,
)
from tallyhouse.payroll.dimensions import ACCUMULATING_DIMENSIONS
from tallyhouse.plans.billing_month import run_billing_month, update_contracts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.api import DryRunConnection, RecordedConnection, is_successful
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse

MONTH = previous_month(RUN_DATE)
CORRECTION_DATE = date(2023, 3, 20)


class _MatchResult(NamedTuple):
    matches: DataFrame
    details: DataFrame
    services: DataFrame


def _read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dim.source: read_raw(spark, data_dir, dim.source) for dim in facts.DIMENSIONS
    }


def _read_payroll(spark: SparkSession, data_dir: str) -> facts.Payroll:
    return facts.Payroll(*_read_sources(spark, data_dir).values())


def _read_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "contratos_respostas")


def _build_recorded_connection(
    spark: SparkSession, data_dir: str
) -> RecordedConnection:
    return RecordedConnection(_read_response_log(spark, data_dir), api.REQUEST_KEY)


def _build_recorded_api(spark: SparkSession, data_dir: str) -> api.BillingApi:
    return api.BillingApi.offline(_build_recorded_connection(spark, data_dir), TENANTS)


def _load_month(run: Warehouse, data_dir: str, *tenants: Tenant) -> DataFrame:
    return facts.load_facts(
        run, _read_payroll(run.spark, data_dir), tenants, [MONTH], RUN_DATE
    )


def _match(run: Warehouse, data_dir: str) -> _MatchResult:
    recorded_api = _build_recorded_api(run.spark, data_dir)
    facts_df, services_df = run_concurrently(
        run.spark,
        lambda: _load_month(run, data_dir, *TENANTS),
        lambda: matching.look_up_services(run, recorded_api, TENANTS),
    )
    lookups = matching.look_up_contracts(run, recorded_api, facts_df)
    return _MatchResult(
        matching.match_contracts(facts_df, lookups.candidates),
        lookups.details,
        services_df,
    )


def _populate_outbox(run: Warehouse, data_dir: str) -> DataFrame:
    contracts_df = patching.get_contracts_to_update(*_match(run, data_dir))
    return run.table(OUTBOX).replace(patching.patch_contracts(contracts_df))


def billing_monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly job for both tenants and return the audit outcome of each fact."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    sources = _read_sources(spark, data_dir)
    for dimension in ACCUMULATING_DIMENSIONS:
        sources[dimension.source] = sources[dimension.source].filter(
            col(LOAD_DATE) >= RUN_DATE
        )
    recorded_api = _build_recorded_api(spark, data_dir)
    return run_billing_month(
        warehouse, sources, recorded_api, TENANTS, RUN_DATE, batches=1
    )


def audit_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the exported report files for each tenant's cover message."""
    warehouse = Warehouse.scratch(spark)
    facts_df = _load_month(warehouse, data_dir, *TENANTS)
    update_contracts(
        warehouse, facts_df, _build_recorded_api(spark, data_dir), TENANTS, batches=1
    )
    return outcomes.summarise_outcomes(read_reports(warehouse))


def billing_send_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the month's updates, stop halfway, restart and return the send receipts."""
    warehouse = Warehouse.scratch(spark)
    _populate_outbox(warehouse, data_dir)
    dry_run_api = api.BillingApi.offline(
        DryRunConnection(_build_recorded_connection(spark, data_dir)), TENANTS
    )
    send_outbox(warehouse, dry_run_api, batches=2, stop_after=1)
    return send_outbox(warehouse, dry_run_api, batches=1).drop("erro")


def billing_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after backfilling a year, reloading one month and deleting another."""
    warehouse = Warehouse.scratch(spark)
    payroll = _read_payroll(spark, data_dir)
    fact_table = warehouse.table(facts.FACT)
    facts.load_facts(warehouse, payroll, TENANTS, PAST_YEAR.months(), RUN_DATE)
    facts.load_facts(
        warehouse, payroll, [POOLED], [previous_month(MONTH)], CORRECTION_DATE
    )
    facts.overwrite_months(
        fact_table, fact_table.read(slices=()), [SEGMENTED], [PAST_YEAR.first]
    )
    return fact_table.read()


def fact_billing_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled tenant's billable payslips per contract, with a minimum on the total."""
    return _load_month(Warehouse.scratch(spark), data_dir, POOLED)


def fact_billing_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segmented tenant's billable payslips per contract, with per-segment minimums."""
    return _load_month(Warehouse.scratch(spark), data_dir, SEGMENTED)


def service_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest catalogue ID for each tenant and service code."""
    latest_df = api.get_latest_responses(
        _read_response_log(spark, data_dir), api.LIST_SERVICES
    )
    service_id = answers.extract_service_id(latest_df).alias("id_servico")
    return latest_df.select("empresa", col("chave").alias("codigo"), service_id)


def contract_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each billing fact to its billing API contract, or report which lookup step failed."""
    return _match(Warehouse.scratch(spark), data_dir).matches


def contract_patch_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's outbox of contract documents with updated quantities."""
    return _populate_outbox(Warehouse.scratch(spark), data_dir)


def contract_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the month's updates per contract item, including the change in billed value."""
    match_result = _match(Warehouse.scratch(spark), data_dir)
    return patching.compute_item_changes(
        patching.get_contracts_to_update(*match_result)
    )


def contracts_without_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts that still bill payslips but have no matching fact for the month."""
    services_df = service_code_lookup(spark, data_dir).filter(
        col("codigo") == PAYSLIP_SERVICE
    )
    details_df = api.get_latest_responses(
        _read_response_log(spark, data_dir), api.GET_CONTRACT
    )
    return audits.find_unmatched_contracts(
        details_df, contract_match(spark, data_dir), services_df
    )


def contract_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in contract documents, which updates must preserve."""
    details_df = _read_response_log(spark, data_dir).filter(
        col("chamada") == api.GET_CONTRACT
    )
    return profile_json_fields(details_df.filter(is_successful()), "corpo")


def contract_note_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values parsed from each open membership's note and any validation error."""
    memberships_df = read_raw(spark, data_dir, "empresasegmento")
    notes_df = get_open_memberships(memberships_df, get_tenants_by_segment(TENANTS))
    return notes_df.select(
        "codigoempresa", "seq", "codigosegmento", "contrato", "cnpj", "problema"
    )


def segment_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare members by validity dates with those billing uses, per segment and month."""
    return compare_validity_by_month(
        read_raw(spark, data_dir, "empresasegmento"), PAST_YEAR.months()
    )


def billing_minimum_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra payslips billed because of minimums, per tenant and segment."""
    return audits.compute_minimum_uplift(
        facts.build_billing_units(_read_payroll(spark, data_dir), TENANTS, [MONTH])
    )


def unbilled_payroll_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose payroll was processed in the month but not billed."""
    return audits.find_unbilled_companies(
        _read_payroll(spark, data_dir), TENANTS, MONTH
    )


def billing_late_payslips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose payslips went unbilled because they arrived after the billing run."""
    return audits.find_late_payslips(_read_payroll(spark, data_dir))


def billing_quantity_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose quantity at least doubled or halved month over month."""
    months = [previous_month(MONTH), MONTH]
    units_df = facts.build_billing_units(
        _read_payroll(spark, data_dir), TENANTS, months
    )
    return audits.find_quantity_anomalies(units_df, MONTH)


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payroll companies into clients, linking them transitively by shared tax IDs."""
    table_names = ("empresa", "empresasegmento", "view_empresas")
    return build_identity_groups(
        *(read_raw(spark, data_dir, name) for name in table_names)
    )
