"""Helpers for building small inputs, comparing results and injecting failures."""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.api import Connection, Credentials
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.raw import SCHEMAS

# The columns that are never null, and the tables whose first column is unique.
_NON_NULL_COLUMNS = {
    "st_condominio": {"id_condominio_cond"},
    "relatorio_respostas": {"id_resposta", "id_condominio", "dia", "recebido_em"},
    "view_empresas": {"idempresa"},
    "view_empresas_vinculos": {"visao"},
    "empresa": {"codigoempresa"},
    "periodocalculo": {"data_execucao"},
    "funcpercalculo": {"data_execucao"},
    "folha_cadastros": {"tabela", "campos"},
    "contratos_respostas": {
        "id_resposta",
        "empresa",
        "chamada",
        "chave",
        "recebido_em",
    },
}
_UNIQUE_KEY_TABLES = {"relatorio_respostas", "empresa", "contratos_respostas"}

_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def connect_raw_database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def write_dirty_copy(data_dir: str, output_dir: Path) -> None:
    """Copy the raw tables, injecting nulls, duplicate rows and skewed values throughout."""
    connection = connect_raw_database(data_dir)
    for table_name in SCHEMAS:
        select_exprs = []
        for index, column in enumerate(connection.table(table_name).columns):
            hash_bucket = f"hash(place, '{table_name}.{column}') % 100"
            null_clause = (
                ""
                if column in _NON_NULL_COLUMNS.get(table_name, ())
                else f"WHEN {hash_bucket} < 3 THEN NULL"
            )
            skew_percent = 0 if index == 0 and table_name in _UNIQUE_KEY_TABLES else 10
            skew_clause = f"WHEN {hash_bucket} >= {100 - skew_percent} THEN arg_min({column}, place) OVER ()"
            select_exprs.append(
                f"CASE {null_clause} {skew_clause} ELSE {column} END AS {column}"
            )
        copies = (
            1
            if table_name in _UNIQUE_KEY_TABLES
            else "CASE WHEN hash(place) % 20 = 0 THEN 2 ELSE 1 END"
        )
        connection.execute(f"""
            COPY (
                SELECT {", ".join(select_exprs)}
                FROM (SELECT *, row_number() OVER () AS place FROM {table_name}), range({copies})
            ) TO '{output_dir}/{table_name}.parquet'
        """)


def make_df(
    spark: SparkSession, columns: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or mappings, filling omitted columns with null."""
    schema = StructType.fromDDL(columns)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame with the schema of the given raw table."""
    return make_df(spark, SCHEMAS[table_name], rows)


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression over the ``text`` column and map each input to its result."""
    input_df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(input_df.select("text", expression).collect())


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail on execution."""
    return df.repartition(2).where(
        assert_true(spark_partition_id() < 0, "broken").isNull()
    )


@dataclass
class SpyConnection:
    """Connection wrapper that records request batches and fails after ``lifetime`` batches."""

    inner: Connection
    lifetime: int | None = None
    batches: list[list] = field(default_factory=list)

    def send(self, requests: DataFrame, credentials: Credentials) -> DataFrame:
        if len(self.batches) == self.lifetime:
            raise ConnectionError("The API is down")
        self.batches.append(requests.collect())
        return self.inner.send(requests, credentials)

    def requests(self) -> list:
        return [request for batch in self.batches for request in batch]


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples, preserving duplicates and ignoring order."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    relation = connect_raw_database(data_dir).sql(query)
    duckdb_types = [str(dtype).lower() for dtype in relation.types]
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(relation.columns, duckdb_types)
    ]

    def separate_doubles(rows: list) -> tuple[Counter, list[float]]:
        masked_rows, doubles = [], []
        for row in rows:
            masked_rows.append(
                tuple(
                    "a double" if isinstance(value, float) else value for value in row
                )
            )
            doubles.append(
                (
                    repr(masked_rows[-1]),
                    [value for value in row if isinstance(value, float)],
                )
            )
        return Counter(masked_rows), [
            value for _, values in sorted(doubles) for value in values
        ]

    actual, actual_doubles = separate_doubles(actual_df.collect())
    expected, expected_doubles = separate_doubles(relation.fetchall())
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    assert actual_doubles == pytest.approx(expected_doubles, rel=1e-9)
    return actual.total()


def list_materialized_steps(spark: SparkSession) -> set[str]:
    """Return the names of the intermediate results in the session's scratch directory."""
    root = Folder(spark, Folder.scratch(spark, "probe").path.rpartition("/")[0])
    return {name for name in root.names() if name.startswith("step-")}
