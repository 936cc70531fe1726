"""The client master data refresh job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.operators.aggregates import count_rows
from tallyhouse.plans.replication import TableReader, replicate
from tallyhouse.practice import dimensions
from tallyhouse.session import map_concurrently
from tallyhouse.sources.warehouse import Warehouse


def run_practice_refresh(
    warehouse: Warehouse, read_table: TableReader, tables: Mapping[str, str]
) -> DataFrame:
    """Copy source views to staging and reload the dependent dimension and bridge tables.

    ``read_table`` and ``tables`` are passed to ``replicate``. Returns the name (``tabela``),
    layer (``camada``) and post-write row count (``linhas``) of each table written.
    """
    staged_tables = replicate(warehouse, read_table, tables)
    dimensions_to_load = [
        dimension for dimension in dimensions.ALL if dimension.source in staged_tables
    ]
    load_results = map_concurrently(
        warehouse.spark,
        lambda dim: dim.load(warehouse, staged_tables[dim.source]),
        dimensions_to_load,
    )
    written_tables = staged_tables | {
        dimension.name: result.rows
        for dimension, result in zip(dimensions_to_load, load_results)
    }
    layer = when(col("tabela").isin(*staged_tables), "staging").otherwise("warehouse")
    counts = count_rows(
        {name: {"linhas": df} for name, df in written_tables.items()}, "tabela"
    )
    return counts.select("tabela", layer.alias("camada"), "linhas")
