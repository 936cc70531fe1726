"""Entry points for running the payroll jobs and reports on a directory of raw tables.

Each query that writes data uses its own scratch warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DateSpan, add_months
from tallyhouse.operators.aggregates import union_all
from tallyhouse.operators.dimensions import LOAD_DATE, Dimension
from tallyhouse.payroll import (
    analysis,
    audits,
    contractors,
    dimensions,
    periods,
    sketches,
)
from tallyhouse.payroll.archive import (
    PAST_YEAR,
    RUN_DATE,
    read_latest_extract,
    read_source,
    create_warehouse_with_history,
)
from tallyhouse.plans.payroll_warehouse import run_payroll_warehouse, stage_snapshot
from tallyhouse.session import map_concurrently
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.warehouse import Warehouse


def _read_typed_source(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return dimension.build(read_source(spark, data_dir, dimension.source)).rows


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    dimension.load(warehouse, read_source(spark, data_dir, dimension.source))
    return dimension.table(warehouse).read()


def payroll_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the run date's extracts into a backfilled warehouse and return the row counts."""
    sources = {}
    for dimension in dimensions.FULL_RELOAD_DIMENSIONS:
        sources[dimension.source] = read_source(spark, data_dir, dimension.source)
    for dimension in dimensions.ACCUMULATING_DIMENSIONS:
        sources[dimension.source] = read_latest_extract(
            spark, data_dir, dimension.source
        )
    return run_payroll_warehouse(
        create_warehouse_with_history(spark, data_dir), sources, RUN_DATE
    )


def payroll_stamped_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged segment memberships after this month's snapshot overwrites last month's."""
    warehouse = Warehouse.scratch(spark)
    name = "empresasegmento"
    for load_date in (add_months(RUN_DATE, -1), RUN_DATE):
        stage_snapshot(warehouse, name, read_raw(spark, data_dir, name), load_date)
    return warehouse.staging(name).read()


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the company dimension, with images as binary columns."""
    return _load_dimension(spark, data_dir, dimensions.COMPANY)


def dim_company_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the segment memberships, with validity dates and the contract note."""
    return _load_dimension(spark, data_dir, dimensions.COMPANY_SEGMENT)


def dim_establishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the establishment dimension, applying the schema to headerless rows."""
    return _load_dimension(spark, data_dir, dimensions.ESTABLISHMENT)


def dim_employee_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload employee locations and transfers, applying the schema to headerless rows."""
    return _load_dimension(spark, data_dir, dimensions.EMPLOYEE_LOCATION)


def dim_user(
    spark: SparkSession, data_dir: str, keep_secrets: bool = True
) -> DataFrame:
    """Reload the payroll users, with or without their password and authorization columns."""
    dimension = (
        dimensions.USER
        if keep_secrets
        else dimensions.get_user_dimension_without_secrets()
    )
    return _load_dimension(spark, data_dir, dimension)


def dim_contractor_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the contractor payments, with amounts and rates as exact decimals."""
    return _load_dimension(spark, data_dir, dimensions.CONTRACTOR_PAYMENT)


def dim_pay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pay periods from all extracts, keeping the first version of each."""
    return _load_dimension(spark, data_dir, dimensions.PAY_PERIOD)


def dim_payslip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payslips from all extracts, keeping the first calculation of each."""
    return _load_dimension(spark, data_dir, dimensions.PAYSLIP)


def contractor_unconverted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contractor payment amounts and rates that fail conversion and need correction."""
    payments = read_raw(spark, data_dir, "terceiropgto")
    return dimensions.CONTRACTOR_PAYMENT.build(payments).unconverted


def payslip_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payslips in the dimension that have since been changed or removed at the source."""
    return audits.find_version_drift(read_raw(spark, data_dir, "funcpercalculo"))


def payment_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies and months in which billing counts different contractor payments as one."""
    return contractors.find_payment_id_collisions(
        read_raw(spark, data_dir, "terceiropgto")
    )


def payroll_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table whose company or pay period key is null or unmatched."""
    read_table = partial(read_raw, spark, data_dir)
    child_tables = {
        name: read_table(name)
        for name in ("empresasegmento", "periodocalculo", "terceiropgto")
    }
    clients = read_table("view_empresas")
    child_tables["view_empresas"] = clients.withColumnRenamed(
        "codigofolha", "codigoempresa"
    )
    company_audits = [
        audits.count_orphans(name, child_df, read_table("empresa"), ["codigoempresa"])
        for name, child_df in child_tables.items()
    ]
    period_audit = audits.count_orphans(
        "funcpercalculo",
        read_table("funcpercalculo"),
        read_table("periodocalculo"),
        [*dimensions.PERIOD_KEY, LOAD_DATE],
    )
    return union_all([*company_audits, period_audit])


def payroll_headcount_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid employees, joiners and leavers per company and month."""
    return analysis.compute_headcount_movement(
        read_latest_extract(spark, data_dir, "periodocalculo"),
        read_latest_extract(spark, data_dir, "funcpercalculo"),
        DateSpan(add_months(PAST_YEAR.first, 1), PAST_YEAR.last),
    )


def establishment_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid employees per establishment and month, using their location as of the pay date."""
    return analysis.compute_headcount_by_establishment(
        read_latest_extract(spark, data_dir, "funcpercalculo"),
        _read_typed_source(spark, data_dir, dimensions.EMPLOYEE_LOCATION),
        _read_typed_source(spark, data_dir, dimensions.ESTABLISHMENT),
    )


def contractor_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contractors, payments, amounts and social contributions per company and month."""
    return contractors.compute_monthly_totals(
        _read_typed_source(spark, data_dir, dimensions.CONTRACTOR_PAYMENT)
    )


def payroll_user_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payslips, recalculations and companies that each user processed per month."""
    payslips = read_latest_extract(spark, data_dir, "funcpercalculo")
    return analysis.compute_user_workload(
        payslips, _read_typed_source(spark, data_dir, dimensions.USER)
    )


def pay_period_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each amending period to its original period, or report why it can't be resolved."""
    return periods.resolve_amendment_origins(
        read_latest_extract(spark, data_dir, "periodocalculo")
    )


def approx_monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paid headcount per month, per labor union and overall from stored sketches."""
    headcount_sketches = sketches.build_headcount_sketches(
        read_raw(spark, data_dir, "funcpercalculo")
    )
    stored_sketches = (
        Warehouse.scratch(spark).table(sketches.SKETCHES).replace(headcount_sketches)
    )
    return sketches.estimate_headcounts(stored_sketches)
