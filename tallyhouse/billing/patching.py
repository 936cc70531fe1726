"""Patch contract documents with the month's quantities.

An upsert replaces the whole contract, so any omitted field would be deleted in the billing system.
Documents are therefore edited as variants, which preserve unknown fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from tallyhouse.billing.answers import (
    bills_service,
    extract_contract_items,
    extract_item_field,
    with_contract,
)
from tallyhouse.billing.matching import (
    CONTRACT_ID,
    aggregate_matches_by_contract,
    with_service_id,
)
from tallyhouse.functions.documents import (
    count_scalars,
    json_value,
    with_field,
    without_field,
)
from tallyhouse.operators.tuning import compute_once, get_shuffle_partitions

_QUANTITY = "decimal(14,2)"


def get_contracts_to_update(
    matches: DataFrame, details: DataFrame, services: DataFrame
) -> DataFrame:
    """Return contracts that match exactly one fact and have an item for the tenant's service.

    Contracts that match multiple facts are skipped, as their quantity must be resolved manually.
    """
    unique_matches = aggregate_matches_by_contract(matches).filter(~col("contested"))
    # Repartition by the join key so that one shuffle serves the join and parallelises the parsing.
    repartitioned = details.repartition(get_shuffle_partitions(details), *CONTRACT_ID)
    matched_details = repartitioned.join(unique_matches, CONTRACT_ID)
    contracts = with_service_id(with_contract(matched_details), services)
    service_item_count = array_size(F.filter("items", bills_service)).cast("long")
    with_items = compute_once(contracts, items=extract_contract_items(col("contract")))
    return with_items.withColumn("itens_alterados", service_item_count).filter(
        col("itens_alterados") > 0
    )


def patch_contracts(contracts: DataFrame) -> DataFrame:
    """Build each contract's upsert payload (``documento``), with counts for validation."""
    contract = col("contract")
    document = struct(
        json_value(contract, "$.cabecalho").alias("cabecalho"),
        transform("items", _patch_item).alias("itensContrato"),
        json_value(contract, "$.infAdic").alias("infAdic"),
    )
    return contracts.withColumn("documento", to_json(document)).select(
        *CONTRACT_ID,
        "folhas",
        array_size("items").cast("long").alias("itens"),
        "itens_alterados",
        count_scalars(col("documento")).alias("valores"),
        "documento",
    )


def compute_item_changes(contracts: DataFrame) -> DataFrame:
    """Return one row per contract item, with its old and new quantity and the change in value."""
    item = col("item")
    old_quantity = extract_item_field(item, "quant", _QUANTITY)
    new_quantity = when(bills_service(item), col("folhas").cast(_QUANTITY)).otherwise(
        old_quantity
    )
    value_change = (col("quant_depois") - col("quant_antes")) * col("valor_unitario")
    return (
        contracts.select("*", posexplode("items").alias("posicao", "item"))
        .select(
            *CONTRACT_ID,
            "posicao",
            extract_item_field(item, "codServico", "long").alias("cod_servico"),
            old_quantity.alias("quant_antes"),
            new_quantity.alias("quant_depois"),
            extract_item_field(item, "valorUnit", _QUANTITY).alias("valor_unitario"),
        )
        .withColumn("diferenca", value_change)
    )


def _patch_item(item: Column) -> Column:
    base_item = without_field(item, "itemOutrasInf")
    header = with_field(json_value(item, "$.itemCabecalho"), "quant", col("folhas"))
    patched_item = with_field(base_item, "itemCabecalho", header)
    return when(bills_service(item), patched_item).otherwise(base_item)
