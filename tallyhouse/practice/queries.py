"""Entry points for running the client master data jobs and reports on a directory of raw tables.

Each query that writes data uses its own scratch warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import previous_month
from tallyhouse.operators.dimensions import Dimension
from tallyhouse.payroll.analysis import count_paid_employees
from tallyhouse.payroll.archive import RUN_DATE, read_latest_extract
from tallyhouse.plans.practice_refresh import run_practice_refresh
from tallyhouse.practice import analysis
from tallyhouse.sources.warehouse import Warehouse
