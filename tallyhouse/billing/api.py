"""Client for the four billing API operations.

Each method takes a DataFrame with the tenant in ``empresa`` and returns one response per distinct
request, keyed by ``empresa``, ``chamada`` (the operation) and ``chave`` (its parameter as a
string). Responses must be written to storage before use.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_json

from tallyhouse.billing.tenants import Tenant
from tallyhouse.operators.aggregates import latest_per_key
from tallyhouse.sources.api import Connection, Credentials

# Operation names defined by the API.
LIST_SERVICES = "ListarCadastroServico"
LIST_CONTRACTS = "ListarContratos"
GET_CONTRACT = "ConsultarContrato"
UPSERT_CONTRACT = "UpsertContrato"

REQUEST_KEY = ["empresa", "chamada", "chave"]


@dataclass(frozen=True)
class BillingApi:
    """Billing API client. ``credentials`` holds each tenant's ``app_key`` and ``app_secret``."""

    connection: Connection
    credentials: Credentials
    contracts_url: str
    services_url: str

    @classmethod
    def offline(cls, connection: Connection, tenants: Sequence[Tenant]) -> "BillingApi":
        """Create a client with placeholder credentials for an offline connection."""
        placeholders = {"app_key": "placeholder", "app_secret": "placeholder"}
        credentials = Credentials(
            body_fields={tenant.name: placeholders for tenant in tenants}
        )
        base_url = "https://billing.invalid"
        return cls(
            connection, credentials, f"{base_url}/contratos", f"{base_url}/servicos"
        )

    def list_services(self, service_codes: DataFrame) -> DataFrame:
        """List the catalogue entries for each service ``codigo``."""
        parameter = struct(col("codigo").alias("cCodigo"))
        return self._look_up(
            service_codes, "codigo", LIST_SERVICES, parameter, self.services_url
        )

    def list_contracts(self, tax_ids: DataFrame) -> DataFrame:
        """List the contracts for each tax id in ``cnpj``."""
        parameter = struct(col("cnpj").alias("filtrar_cnpj_cpf"))
        return self._look_up(
            tax_ids, "cnpj", LIST_CONTRACTS, parameter, self.contracts_url
        )

    def get_contracts(self, contract_ids: DataFrame) -> DataFrame:
        """Fetch the full contract document for each ``id_contrato``."""
        parameter = struct(
            struct(col("id_contrato").alias("nCodCtr")).alias("contratoChave")
        )
        return self._look_up(
            contract_ids, "id_contrato", GET_CONTRACT, parameter, self.contracts_url
        )

    def upsert_contracts(self, outbox: DataFrame) -> DataFrame:
        """Upsert each ``documento``. Other columns pass through alongside the response."""
        document = col("documento")
        requests = _build_requests(
            outbox, "id_contrato", UPSERT_CONTRACT, document, self.contracts_url
        )
        return self.connection.send(requests.drop("documento"), self.credentials)

    def _look_up(
        self, df: DataFrame, key_col: str, operation: str, parameter: Column, url: str
    ) -> DataFrame:
        keys = df.select("empresa", key_col).dropna().distinct()
        requests = _build_requests(keys, key_col, operation, to_json(parameter), url)
        return self.connection.send(requests, self.credentials)


def get_latest_responses(response_log: DataFrame, operation: str) -> DataFrame:
    """Return the latest logged response per request for an operation, regardless of success."""
    responses = response_log.filter(col("chamada") == operation).drop(
        "chamada", "recebido_em"
    )
    return latest_per_key(responses, ["empresa", "chave"], "id_resposta")


def _build_requests(
    df: DataFrame, key_col: str, operation: str, parameter_json: Column, url: str
) -> DataFrame:
    return df.withColumns(
        {
            "chamada": lit(operation),
            "chave": col(key_col).cast("string"),
            "url": lit(url),
            "payload": concat(
                lit(f'{{"call":"{operation}","param":['), parameter_json, lit("]}")
            ),
            "account": col("empresa"),
        }
    )
