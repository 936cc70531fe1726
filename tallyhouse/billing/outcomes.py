"""Audit trail for a billing run, recording the outcome of each fact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from tallyhouse.billing.matching import (
    CONTRACT_ID,
    MATCHED,
    aggregate_matches_by_contract,
    get_failed_details,
    with_service_id,
)
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.text import literal_map
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.joins import lookup

UPDATED = "updated"
FAILED = "failed"

_FAILURE_MESSAGES = {
    "lookup_service": "The tenant's service code is not in the catalogue",
    "list_contracts": "The note has no tax id to look up",
    "get_contract": "The contract is listed without an id",
    "parse": "The API's answer is not a readable list or a complete contract",
    "match_contract": "No contract of this tax id has this number",
    "conflict": "Several clients claim this contract",
    "match_item": "The contract has no item for the service",
    "upsert": "This run has already sent the contract with another quantity",
}


def classify_outcomes(
    matches: DataFrame, candidates: DataFrame, services: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Classify each fact as 'updated', or 'failed' at an ``etapa``, after the outbox is sent.

    Each failed detail request adds a row for every fact with the same tax id, because the contract
    that could not be fetched may have been the correct match.
    """
    deliveries = aggregate_matches_by_contract(matches).join(
        receipts.withColumnRenamed("folhas", "folhas_enviadas"), CONTRACT_ID, "left"
    )
    list_failures = candidates.select("empresa", "cnpj", "list_failure").dropna()
    facts = lookup(
        lookup(matches, deliveries, CONTRACT_ID), list_failures, ["empresa", "cnpj"]
    )
    failed_stage = (
        when(col("id_servico").isNull(), "lookup_service")
        .when(col("etapa") != MATCHED, col("etapa"))
        .when(col("contested"), "conflict")
        .when(col("aceito").isNull(), "match_item")
        .when(~col("aceito") | (col("folhas_enviadas") != col("folhas")), "upsert")
    )
    api_error = when(col("id_servico").isNotNull(), coalesce("list_failure", "erro"))
    fact_outcomes = with_service_id(facts, services).select(
        "empresa",
        "cnpj",
        "contrato",
        "folhas_apuradas",
        failed_stage.alias("etapa"),
        api_error.alias("said"),
    )
    detail_failures = (
        matches.filter(col("detalhes_falhos") > 0)
        .select("empresa", "cnpj")
        .join(get_failed_details(candidates), ["empresa", "cnpj"])
        .select(
            "empresa",
            "cnpj",
            col("listed_number").alias("contrato"),
            lit("get_contract").alias("etapa"),
            col("detail_failure").alias("said"),
        )
    )
    return union_all([fact_outcomes, detail_failures]).select(
        "empresa",
        col("cnpj").alias("cnpj_cpf"),
        "contrato",
        col("folhas_apuradas").alias("folhas"),
        when(col("etapa").isNull(), UPDATED).otherwise(FAILED).alias("status"),
        "etapa",
        coalesce("said", literal_map(_FAILURE_MESSAGES)[col("etapa")]).alias("detalhe"),
    )


def summarise_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate the totals for each tenant's summary message."""
    is_updated = col("status") == UPDATED
    return outcomes.groupBy("empresa").agg(
        count_if(is_updated).alias("atualizados"),
        sum_or_zero(when(is_updated, col("folhas"))).alias("folhas"),
        count_if(~is_updated).alias("falhas"),
        bool_or(~is_updated).alias("houve_falha"),
    )
