"""Mock ledger API responses."""

import json
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_raw_df


def make_ledger_line(account: str, amount: str = "1.00", **overrides: str) -> dict:
    defaults = {
        "idplanocontas": "7",
        "conta": account,
        "descricao": " Staff ",
        "valor": amount,
    }
    return defaults | overrides


def report(*line_groups: list[dict]) -> str:
    return json.dumps([{"nome": "Movimento", "itens": line_groups}])


def make_response_log(
    spark: SparkSession, responses: list[tuple[int, date, int | None, str]]
) -> DataFrame:
    """Build a response log from (property, day, status, body) tuples, assigning increasing ids."""
    received_at = datetime(2023, 3, 19, 2, 30)
    rows = [
        (index, *response[:2], received_at, *response[2:])
        for index, response in enumerate(responses)
    ]
    return make_raw_df(spark, "relatorio_respostas", rows)
