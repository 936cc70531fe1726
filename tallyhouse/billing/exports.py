"""User-facing CSV reports for a billing run, stored under ``exports/<empresa>/<status>/``."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.billing.outcomes import FAILED, UPDATED
from tallyhouse.operators.aggregates import union_all
from tallyhouse.session import map_concurrently
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.warehouse import Warehouse

EXPORTS = "exports"

_COLUMNS = {
    UPDATED: {"cnpj_cpf": "string", "contrato": "string", "folhas": "bigint"},
    FAILED: {
        "cnpj_cpf": "string",
        "contrato": "string",
        "detalhe": "string",
        "etapa": "string",
    },
}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_reports(warehouse: Warehouse, outcomes: DataFrame) -> None:
    """Overwrite the run's reports, writing one for each tenant and status that has rows.

    Reports are written to a staging directory, which replaces the entire exports directory once
    complete. Previous reports are archived under ``earlier_exports``.
    """
    folder = Folder(warehouse.spark, warehouse.root)
    staging_dir = f"_draft-{uuid4().hex}"

    def write_reports(status: str) -> None:
        report = outcomes.filter(col("status") == status).select(
            "empresa", *_COLUMNS[status]
        )
        writer = report.hint("rebalance", "empresa").write.options(**_CSV_DIALECT)
        writer.partitionBy("empresa").csv(f"{folder.path}/{staging_dir}/{status}")

    map_concurrently(warehouse.spark, write_reports, _COLUMNS)
    for status in _COLUMNS:
        for partition in folder.names(f"{staging_dir}/{status}"):
            tenant = partition.removeprefix("empresa=")
            folder.move(
                f"{staging_dir}/{status}/{partition}",
                f"{staging_dir}/{EXPORTS}/{tenant}/{status}",
            )
    if EXPORTS in folder.names():
        folder.move(EXPORTS, f"earlier_exports/{uuid4().hex}")
    if EXPORTS in folder.names(staging_dir):
        folder.move(f"{staging_dir}/{EXPORTS}", EXPORTS)


def read_reports(warehouse: Warehouse) -> DataFrame:
    """Read all reports, deriving ``empresa`` and ``status`` from each file's path."""
    folder = Folder(warehouse.spark, f"{warehouse.root}/{EXPORTS}")

    def read_report(tenant: str, status: str) -> DataFrame:
        # Nulls are written as empty fields and empty strings as "". The reader only distinguishes
        # them if nullValue is set to a sentinel that appears in no report.
        reader = warehouse.spark.read.options(**_CSV_DIALECT, nullValue=uuid4().hex)
        report = reader.csv(f"{folder.path}/{tenant}/{status}", _ddl(_COLUMNS[status]))
        return report.withColumns(
            {"empresa": lit(unquote(tenant)), "status": lit(status)}
        )

    columns = (
        {"empresa": "string", "status": "string"} | _COLUMNS[UPDATED] | _COLUMNS[FAILED]
    )
    reports = [
        read_report(tenant, status)
        for tenant in folder.names()
        for status in folder.names(tenant)
    ]
    return union_all(
        [warehouse.spark.createDataFrame([], _ddl(columns)).limit(0), *reports]
    )


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
