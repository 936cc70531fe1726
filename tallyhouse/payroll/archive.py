"""Readers for the payroll sources archived in a directory of raw tables.

Pay periods and payslips are stored as appended monthly extracts; the one dated ``RUN_DATE`` is the
latest. The three headerless master data sources share one table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import DateSpan, previous_month
from tallyhouse.operators.dimensions import LOAD_DATE, Dimension
from tallyhouse.payroll import dimensions
from tallyhouse.session import map_concurrently
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse

RUN_DATE = date(2023, 3, 18)
PAST_YEAR = DateSpan.trailing(previous_month(RUN_DATE), months=11)
MASTER_DATA_TABLES = ("estab", "funclocal", "usuario")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all extracts of the named payroll source."""
    if name in MASTER_DATA_TABLES:
        return read_raw(spark, data_dir, "folha_cadastros").filter(
            col("tabela") == name
        )
    return read_raw(spark, data_dir, name)


def read_latest_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the pay period or payslip extract for the run date."""
    return read_raw(spark, data_dir, name).filter(col(LOAD_DATE) == RUN_DATE)


def create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse backfilled with the extracts that precede the run date."""
    warehouse = Warehouse.scratch(spark)

    def backfill_dimension(dimension: Dimension) -> None:
        extracts = read_raw(spark, data_dir, dimension.source)
        dimension.load(warehouse, extracts.filter(col(LOAD_DATE) < RUN_DATE))

    map_concurrently(spark, backfill_dimension, dimensions.ACCUMULATING_DIMENSIONS)
    return warehouse
