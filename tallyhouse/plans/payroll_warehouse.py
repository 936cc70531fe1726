"""The payroll warehouse load job."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import count_rows
from tallyhouse.operators.dimensions import LOAD_DATE, add_load_date
from tallyhouse.operators.screening import ValidationResult
from tallyhouse.payroll import dimensions
from tallyhouse.session import map_concurrently
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DimensionLoad:
    """Result of a dimension load: ``staged`` input, ``added`` rows and full ``stored`` table."""

    name: str
    staged: DataFrame
    added: ValidationResult
    stored: DataFrame


def stage_snapshot(
    warehouse: Warehouse, table_name: str, source_df: DataFrame, load_date: date
) -> DataFrame:
    """Overwrite a staging table with a full snapshot, adding the load date as the last column.

    Archived extracts already have a load date, which is preserved.
    """
    snapshot = (
        source_df
        if LOAD_DATE in source_df.columns
        else add_load_date(source_df, load_date)
    )
    return warehouse.staging(table_name).replace(snapshot)


def load_payroll(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    load_date: date,
    keep_user_secrets: bool = True,
) -> list[DimensionLoad]:
    """Stage each source and load its dimension.

    Sources without a dimension are only staged. Tables are loaded concurrently. If
    ``keep_user_secrets`` is false, user secrets are redacted before anything is written.
    """
    dimensions_by_source = {dimension.source: dimension for dimension in dimensions.ALL}
    if not keep_user_secrets:
        dimensions_by_source[dimensions.USER.source] = (
            dimensions.get_user_dimension_without_secrets()
        )

    def load_source(source_name: str) -> DimensionLoad | None:
        source_df = sources[source_name]
        if source_name == dimensions.USER.source and not keep_user_secrets:
            source_df = dimensions.redact_user_secrets(source_df)
        staged = stage_snapshot(warehouse, source_name, source_df, load_date)
        if (dimension := dimensions_by_source.get(source_name)) is None:
            return None
        added = dimension.load(warehouse, staged)
        return DimensionLoad(
            dimension.name, staged, added, dimension.table(warehouse).read()
        )

    return [
        result
        for result in map_concurrently(warehouse.spark, load_source, sources)
        if result
    ]


def run_payroll_warehouse(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    load_date: date,
    keep_user_secrets: bool = True,
) -> DataFrame:
    """Load the payroll tables and count rows read, rejected, inserted and stored per dimension."""
    load_results = load_payroll(warehouse, sources, load_date, keep_user_secrets)
    dfs_to_count = {
        result.name: {
            "lidas": result.staged,
            "rejeitadas": result.added.rejected,
            "inseridas": result.added.rows,
            "linhas": result.stored,
        }
        for result in load_results
    }
    return count_rows(dfs_to_count, "tabela")
