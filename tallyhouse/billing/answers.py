"""Parse billing API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, posexplode_outer, when

from tallyhouse.functions.conversions import to_integer
from tallyhouse.functions.documents import (
    json_array,
    json_number,
    json_text,
    json_value,
    parse_document,
)
from tallyhouse.operators.tuning import compute_once
from tallyhouse.sources.api import is_successful


def extract_service_id(responses: DataFrame) -> Column:
    """Extract the id of the first catalogue entry, or null if it is missing or not an integer."""
    return json_number(
        _parse_response_body(responses), "$.cadastros[0].intListar.nCodServ", "long"
    )


def with_contract(responses: DataFrame) -> DataFrame:
    """Add a ``contract`` variant column to detail responses; null if missing or unparseable."""
    return compute_once(
        responses,
        contract=json_value(_parse_response_body(responses), "$.contratoCadastro"),
    )


def explode_listed_contracts(responses: DataFrame) -> DataFrame:
    """Explode list responses into one row per entry, with ``posicao``, ``id_contrato`` and number.

    A response without entries yields one row with nulls. ``readable`` indicates whether the body
    contained a list.
    """
    parsed = compute_once(
        responses,
        entries=json_array(_parse_response_body(responses), "$.contratoCadastro"),
    )
    entries = parsed.withColumn("readable", col("entries").isNotNull()).select(
        *responses.columns,
        "readable",
        posexplode_outer("entries").alias("posicao", "entry"),
    )
    listed_id = to_integer(json_text(col("entry"), "$.cabecalho.nCodCtr"), "long")
    return entries.withColumns(
        {
            "id_contrato": listed_id,
            "listed_number": extract_contract_number(col("entry")),
        }
    ).drop("entry")


def extract_contract_number(contract: Column) -> Column:
    """Extract the user-facing contract number, which payroll notes also reference."""
    return json_text(contract, "$.cabecalho.cNumCtr")


def extract_contract_items(contract: Column) -> Column:
    """Extract a contract's item array, or null if it has no such array."""
    return json_array(contract, "$.itensContrato")


def extract_item_field(item: Column, field_name: str, data_type: str) -> Column:
    """Extract a numeric field from an item's header."""
    return json_number(item, f"$.itemCabecalho.{field_name}", data_type)


def bills_service(item: Column) -> Column:
    """Check whether an item's service matches the row's ``id_servico``."""
    return extract_item_field(item, "codServico", "long") == col("id_servico")


def error_message() -> Column:
    """Return the error message for a failed request, or null for a successful one."""
    message = concat_ws(": ", concat(lit("HTTP "), col("status")), "corpo")
    return when(col("status").isNull(), "No answer").when(~is_successful(), message)


def _parse_response_body(responses: DataFrame) -> Column:
    return when(is_successful(), parse_document(responses.sparkSession, col("corpo")))
