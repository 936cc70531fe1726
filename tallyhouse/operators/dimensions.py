"""Dimension table definitions with full-refresh and insert-only load strategies."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.loads import insert_if_absent
from tallyhouse.operators.screening import ValidationResult
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Table, TableSpec, Warehouse

LOAD_DATE = "data_execucao"


@dataclass(frozen=True)
class Dimension:
    """A dimension that is truncated and reloaded from the staging table named ``source``."""

    name: str
    source: str
    columns: str
    build: Callable[[DataFrame], ValidationResult]

    def table(self, warehouse: Warehouse) -> Table:
        """Return the warehouse table for this dimension."""
        return warehouse.table(TableSpec(f"warehouse/{self.name}", self.columns))

    def load(self, warehouse: Warehouse, source_df: DataFrame) -> ValidationResult:
        """Load the dimension and return the data written by this load.

        Rejected rows are written to ``rejects/<name>_rows`` and failed conversions to
        ``rejects/<name>_values``.
        """

        def write_rejects(suffix: str, df: DataFrame | None) -> DataFrame | None:
            return (
                None
                if df is None
                else warehouse.rejects(f"{self.name}_{suffix}").replace(df)
            )

        validated = self.build(source_df)
        written_dfs = run_concurrently(
            warehouse.spark,
            lambda: self._store(self.table(warehouse), validated.rows),
            lambda: write_rejects("rows", validated.rejected),
            lambda: write_rejects("values", validated.unconverted),
        )
        return ValidationResult(*written_dfs)

    def _store(self, table: Table, df: DataFrame) -> DataFrame:
        return table.replace(df)


@dataclass(frozen=True)
class AccumulatingDimension(Dimension):
    """An insert-only dimension that keeps each key's rows from the first extract containing it.

    The source may contain several full extracts, identified by load date. They are loaded in date
    order, and the new rows from each are stored in a slice named after its date.
    """

    keys: tuple[str, ...]

    def add_extract(self, table: Table, df: DataFrame, load_date: date) -> DataFrame:
        """Insert rows with new keys from the ``load_date`` extract and return the inserted rows."""
        extract_df = df.filter(col(LOAD_DATE) == load_date)
        return insert_if_absent(table, extract_df, self.keys, load_date.isoformat())

    def _store(self, table: Table, df: DataFrame) -> DataFrame:
        inserted_dfs = [
            self.add_extract(table, df, load_date) for load_date in get_load_dates(df)
        ]
        return union_all([table.read(slices=()), *inserted_dfs])


def add_load_date(df: DataFrame, load_date: date) -> DataFrame:
    """Add the load date as the last column of a full extract."""
    return df.drop(LOAD_DATE).withColumn(LOAD_DATE, lit(load_date))


def get_load_dates(extracts_df: DataFrame) -> list[date]:
    """Return the distinct load dates in ascending order. There is at most one extract per day."""
    return sorted(
        load_date for (load_date,) in extracts_df.select(LOAD_DATE).distinct().collect()
    )
