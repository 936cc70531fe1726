"""Streaming jobs that track failure rates and contract state from API response logs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    window,
)

from tallyhouse.billing.answers import (
    extract_contract_items,
    extract_contract_number,
    with_contract,
)
from tallyhouse.billing.api import GET_CONTRACT
from tallyhouse.functions.documents import json_fields
from tallyhouse.operators.aggregates import latest_per_key, union_all
from tallyhouse.operators.changelog import ChangeLog
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources.api import is_successful
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.jobs import StreamJob

_CONTRACT_KEY = ["empresa", "chave"]
_RESPONSE_KEY = [*_CONTRACT_KEY, "id_resposta"]


def _merge_contract_versions(versions: DataFrame) -> DataFrame:
    latest = max_by(
        struct("id_resposta", "contrato", "itens", "documento"), "id_resposta"
    )
    return (
        versions.groupBy(*_CONTRACT_KEY)
        .agg(latest.alias("newest"), F.sum("versoes").alias("versoes"))
        .select("*", "newest.*")
    )


CONTRACT_STATE = ChangeLog(
    "warehouse/contract_state",
    """empresa string, chave string, id_resposta bigint, contrato string, itens int,
    versoes bigint, documento string""",
    _merge_contract_versions,
)
FAILURE_RATES = ChangeLog(
    "warehouse/api_failure_rates",
    """origem string, inicio timestamp_ntz, respostas bigint, falhas bigint, sem_status bigint,
    taxa_falhas double""",
    partial(latest_per_key, keys=["origem", "inicio"], version="respostas"),
)


def monitor_failure_rates(
    warehouse: Warehouse,
    logs: Mapping[str, DataFrame],
    window_duration: str = "5 minutes",
) -> StreamJob:
    """Maintain response counts and failure rates per named log and tumbling window."""
    responses_df = union_all(
        log.select(lit(name).alias("origem"), "recebido_em", "status")
        for name, log in logs.items()
    )
    rates_df = (
        responses_df.groupBy("origem", window("recebido_em", window_duration))
        .agg(
            count("*").alias("respostas"),
            count_if(~is_successful()).alias("falhas"),
            count_if(col("status").isNull()).alias("sem_status"),
        )
        .withColumn("inicio", col("window.start"))
        .withColumn("taxa_falhas", col("falhas") / col("respostas"))
    )
    return StreamJob.upserting(warehouse, FAILURE_RATES, rates_df)


def keep_contract_state(warehouse: Warehouse, log: DataFrame) -> StreamJob:
    """Maintain each contract's latest document and version count (``versoes``).

    The target table is the only state, so documents aren't stored twice, and processing a
    micro-batch doesn't require reading it. Responses without a contract go to a rejects table.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        contract = col("contract")
        parsed_df = with_contract(batch_df).select(
            *_RESPONSE_KEY,
            extract_contract_number(contract).alias("contrato"),
            array_size(extract_contract_items(contract)).alias("itens"),
            col("corpo").alias("documento"),
            lit(1).alias("versoes"),
            json_fields(contract).isNotNull().alias("readable"),
        )
        with cached(parsed_df):
            valid_df = parsed_df.filter("readable")
            rejected_df = parsed_df.filter("NOT readable").select(
                *_RESPONSE_KEY, "documento"
            )
            run_concurrently(
                warehouse.spark,
                lambda: CONTRACT_STATE.add(
                    warehouse, batch_id, _merge_contract_versions(valid_df)
                ),
                lambda: warehouse.rejects("contract_answers").replace_slice(
                    str(batch_id), rejected_df
                ),
            )

    responses_df = log.filter((col("chamada") == GET_CONTRACT) & is_successful())
    return StreamJob(warehouse, CONTRACT_STATE, responses_df, apply_batch)
