"""Load source and warehouse configuration from a TOML file."""

import os
import re
import tomllib
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tallyhouse.billing.api import BillingApi
from tallyhouse.billing.tenants import Minimum, Tenant
from tallyhouse.ledger.properties import fetch_property_list
from tallyhouse.ledger.reports import ReportApi
from tallyhouse.operators.ordering import Paging
from tallyhouse.sources.api import (
    Credentials,
    HttpConnection,
    Transport,
    http_transport,
)
from tallyhouse.sources.database import Database
from tallyhouse.sources.warehouse import Warehouse


class Settings:
    """Builds the jobs' arguments from a settings file; ``settings.example.toml`` shows one.

    Secrets stay out of the file: ``${NAME}`` stands for an environment variable, which has to be
    set only for the jobs that use its section.
    """

    def __init__(
        self, spark: SparkSession, path: str, transport: Transport = http_transport
    ):
        self._spark = spark
        self._transport = transport
        with open(path, "rb") as file:
            self._values = tomllib.load(file)

    def get(self, *keys: str) -> Any:
        """Return the value or section at a nested key path, with environment variables expanded."""
        value = self._values
        for key in keys:
            if key not in value:
                raise KeyError(f"The settings have no {'.'.join(keys)}")
            value = value[key]
        return _expand_env_vars(value)

    def optional(self, section: str, *names: str) -> dict[str, Any]:
        """Return the named options from a section, omitting unset ones so job defaults apply."""
        values = self._values.get(section, {})
        return {
            name: _expand_env_vars(value)
            for name, value in values.items()
            if name in names
        }

    def warehouse(self) -> Warehouse:
        """Return the warehouse that jobs write to."""
        return Warehouse(self._spark, self.get("warehouse"))

    def database(self, name: str) -> Database:
        """Return the configured database with the given name."""
        section = self.get("databases", name)
        section.pop("tables", None)
        return Database(
            self._spark, paging=Paging(**section.pop("paging", {})), **section
        )

    def tables(self, database: str) -> dict[str, str]:
        """Return the source-to-staging name mapping for the tables to copy from a database."""
        return self.get("databases", database, "tables")

    def report_api(self) -> ReportApi:
        """Build a client for the ledger API's daily reports endpoint."""
        section = self.get("ledger")
        credentials = Credentials(headers=section["headers"])
        return ReportApi(self._connection(section), section["reports_url"], credentials)

    def property_list(self) -> DataFrame:
        """Return the ledger API's property list, fetched lazily when it is first written."""
        api = self.report_api()
        urls = self.get("ledger", "property_urls")
        urls_df = self._spark.range(1).select(explode(lit(urls)).alias("url"))
        return fetch_property_list(api.connection, api.credentials, urls_df)

    def billing_api(self) -> BillingApi:
        """Build a billing API client with credentials for every tenant."""
        section = self.get("billing")
        secrets = {
            name: tenant["credentials"] for name, tenant in section["tenants"].items()
        }
        urls = section["contracts_url"], section["services_url"]
        return BillingApi(
            self._connection(section), Credentials(body_fields=secrets), *urls
        )

    def tenants(self) -> list[Tenant]:
        """Return the billing tenants with their segments and minimums."""
        return [
            Tenant(
                name,
                {
                    int(code): Minimum(**minimum)
                    for code, minimum in tenant["segments"].items()
                },
                tenant["service_code"],
            )
            for name, tenant in self.get("billing", "tenants").items()
        ]

    def _connection(self, section: dict) -> HttpConnection:
        return HttpConnection(transport=self._transport, **section.get("http", {}))


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    return value
