"""The eight payroll dimensions: six full-reload and two insert-only."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, transform, when
from pyspark.sql.types import StructType

from tallyhouse.operators.dimensions import AccumulatingDimension, Dimension
from tallyhouse.operators.screening import (
    ValidationResult,
    conform_to_schema,
    conform_by_position,
)
from tallyhouse.payroll import layouts

PERIOD_KEY = ("codigoempresa", "codigopercalculo")
PAYSLIP_KEY = (*PERIOD_KEY, "codigofunccontr")
PAYMENT_KEY = ("codigoempresa", "codigoterc", "compet", "seq")
EMPLOYEE_KEY = ("codigoempresa", "codigofunccontr")
ESTABLISHMENT_KEY = ("codigoempresa", "codigoestab")


def _conform_source(
    source: DataFrame, columns: str, keys: tuple[str, ...]
) -> ValidationResult:
    """Conform a source to the schema by column name, or by position in ``campos`` if headerless."""
    if "campos" in source.columns:
        return conform_by_position(source, "campos", columns, keys)
    return conform_to_schema(source, columns, keys)


def _make_full_reload_dimension(
    name: str, source: str, columns: str, keys: tuple[str, ...]
) -> Dimension:
    return Dimension(
        name, source, columns, partial(_conform_source, columns=columns, keys=keys)
    )


def _make_accumulating_dimension(
    name: str, source: str, columns: str, keys: tuple[str, ...]
) -> AccumulatingDimension:
    build = partial(_conform_source, columns=columns, keys=keys)
    return AccumulatingDimension(name, source, columns, build, keys)


COMPANY = _make_full_reload_dimension(
    "dim_company", "empresa", layouts.COMPANY, ("codigoempresa",)
)
COMPANY_SEGMENT = _make_full_reload_dimension(
    "dim_company_segment",
    "empresasegmento",
    layouts.COMPANY_SEGMENT,
    ("codigoempresa", "seq"),
)
CONTRACTOR_PAYMENT = _make_full_reload_dimension(
    "dim_contractor_payment", "terceiropgto", layouts.CONTRACTOR_PAYMENT, PAYMENT_KEY
)
ESTABLISHMENT = _make_full_reload_dimension(
    "dim_establishment", "estab", layouts.ESTABLISHMENT, ESTABLISHMENT_KEY
)
EMPLOYEE_LOCATION = _make_full_reload_dimension(
    "dim_employee_location", "funclocal", layouts.EMPLOYEE_LOCATION, EMPLOYEE_KEY
)
USER = _make_full_reload_dimension(
    "dim_user", "usuario", layouts.USER, ("codigousuario",)
)
PAY_PERIOD = _make_accumulating_dimension(
    "dim_pay_period", "periodocalculo", layouts.PAY_PERIOD, PERIOD_KEY
)
PAYSLIP = _make_accumulating_dimension(
    "dim_payslip", "funcpercalculo", layouts.PAYSLIP, PAYSLIP_KEY
)

FULL_RELOAD_DIMENSIONS = (
    COMPANY,
    COMPANY_SEGMENT,
    CONTRACTOR_PAYMENT,
    ESTABLISHMENT,
    EMPLOYEE_LOCATION,
    USER,
)
ACCUMULATING_DIMENSIONS = (PAY_PERIOD, PAYSLIP)
ALL = FULL_RELOAD_DIMENSIONS + ACCUMULATING_DIMENSIONS


def get_user_dimension_without_secrets() -> Dimension:
    """Return the user dimension without its password and authorization columns."""
    schema = StructType.fromDDL(layouts.USER)
    sanitized_schema = StructType(
        [field for field in schema if field.name not in layouts.USER_SECRET_COLUMNS]
    )
    return replace(USER, columns=sanitized_schema.toDDL())


def redact_user_secrets(users: DataFrame) -> DataFrame:
    """Null out passwords and authorizations in the user source, with or without headers."""
    if "campos" not in users.columns:
        return users.withColumns(
            dict.fromkeys(layouts.USER_SECRET_COLUMNS, lit(None).cast("string"))
        )
    secret_indices = [
        StructType.fromDDL(layouts.USER).names.index(name)
        for name in layouts.USER_SECRET_COLUMNS
    ]
    redacted = transform(
        "campos", lambda value, index: when(~index.isin(secret_indices), value)
    )
    return users.withColumn("campos", redacted)
