"""Match billing facts to contracts in the billing API."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    when,
)

from tallyhouse.billing import answers
from tallyhouse.billing.api import BillingApi
from tallyhouse.billing.facts import CONTRACT_KEY
from tallyhouse.billing.tenants import Tenant
from tallyhouse.functions.documents import json_value
from tallyhouse.functions.text import literal_map
from tallyhouse.operators.joins import lookup
from tallyhouse.session import cached
from tallyhouse.sources.api import is_successful
from tallyhouse.sources.warehouse import Warehouse

MATCHED = "matched"
CONTRACT_ID = ["empresa", "id_contrato"]


@dataclass(frozen=True)
class ContractLookups:
    """Contract lookup results for a set of tax ids.

    ``details`` holds the stored responses with full contract documents. ``candidates`` has one
    narrow row per listed contract, with the status of its list and detail requests.
    """

    details: DataFrame
    candidates: DataFrame


def look_up_services(
    warehouse: Warehouse, api: BillingApi, tenants: Sequence[Tenant]
) -> DataFrame:
    """Resolve each tenant's service code to an ``id_servico``, or null if it is not found."""
    codes_by_tenant = literal_map(
        {tenant.name: tenant.service_code for tenant in tenants}
    )
    service_codes = warehouse.spark.range(1).select(
        explode(codes_by_tenant).alias("empresa", "codigo")
    )
    responses = warehouse.staging("service_answers").replace(
        api.list_services(service_codes)
    )
    return responses.select(
        "empresa", answers.extract_service_id(responses).alias("id_servico")
    )


def look_up_contracts(
    warehouse: Warehouse, api: BillingApi, facts: DataFrame
) -> ContractLookups:
    """List and fetch the contracts for the facts' tax ids, without duplicate requests."""
    list_responses = warehouse.staging("contract_list_answers").replace(
        api.list_contracts(facts)
    )
    listed = answers.explode_listed_contracts(
        list_responses.withColumn("list_failure", answers.error_message())
    )
    entry_cols = ["cnpj", "list_failure", "readable", "posicao", "listed_number"]
    entries = listed.select(*CONTRACT_ID, *entry_cols)
    with cached(entries):
        details = warehouse.staging("contract_detail_answers").replace(
            api.get_contracts(entries)
        )
        candidates = entries.join(_parse_details(details), CONTRACT_ID, "left").fillna(
            {"fetched": False}
        )
        return ContractLookups(
            details, warehouse.staging("contract_candidates").replace(candidates)
        )


def _parse_details(details: DataFrame) -> DataFrame:
    contract = col("contract")
    has_items = answers.extract_contract_items(contract).isNotNull()
    is_complete = has_items & json_value(contract, "$.infAdic").isNotNull()
    return answers.with_contract(details).select(
        *CONTRACT_ID,
        is_successful().alias("fetched"),
        answers.error_message().alias("detail_failure"),
        answers.extract_contract_number(contract).alias("contrato"),
        is_complete.alias("complete"),
    )


def get_failed_details(candidates: DataFrame) -> DataFrame:
    """Return the listed contracts whose detail request failed."""
    return candidates.filter(col("posicao").isNotNull() & ~col("fetched"))


def match_contracts(facts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each fact to the first listed contract with its number, or report the failed ``etapa``.

    Candidates are pre-aggregated by tax id, and by tax id and contract number, before the joins.
    This avoids a many-to-many join for tax ids with many facts and many contracts.
    """
    is_fetched = col("fetched")
    status_by_tax_id = candidates.groupBy("empresa", "cnpj").agg(
        bool_and(col("list_failure").isNull()).alias("listed"),
        bool_and(col("readable") & ~(is_fetched & col("contrato").isNull())).alias(
            "readable"
        ),
        count_if(col("posicao").isNotNull() & ~is_fetched).alias("failures"),
    )
    contracts_by_number = candidates.groupBy("empresa", "cnpj", "contrato").agg(
        min_by("id_contrato", "posicao").alias("id_contrato"),
        min_by("complete", "posicao").alias("complete"),
    )
    stage = (
        when(~col("listed").eqNullSafe(True), "list_contracts")
        .when(~col("readable") | ~col("complete"), "parse")
        .when(col("id_contrato").isNull(), "match_contract")
        .otherwise(MATCHED)
    )
    facts_with_status = lookup(facts, status_by_tax_id, ["empresa", "cnpj"])
    return lookup(
        facts_with_status, contracts_by_number, ["empresa", "cnpj", "contrato"]
    ).select(
        "empresa",
        *CONTRACT_KEY,
        "folhas_apuradas",
        stage.alias("etapa"),
        when(stage == MATCHED, col("id_contrato")).alias("id_contrato"),
        coalesce("failures", lit(0)).alias("detalhes_falhos"),
    )


def aggregate_matches_by_contract(matches: DataFrame) -> DataFrame:
    """Return ``folhas`` per matched contract, flagged ``contested`` if multiple facts match it."""
    return (
        matches.filter(col("etapa") == MATCHED)
        .groupBy(*CONTRACT_ID)
        .agg(
            F.max("folhas_apuradas").alias("folhas"),
            (count("*") > 1).alias("contested"),
        )
    )


def with_service_id(df: DataFrame, services: DataFrame) -> DataFrame:
    """Add ``id_servico`` with a broadcast join; ``services`` has one row per configured tenant."""
    return df.join(broadcast(services), "empresa", "left")
