"""Conform source rows to a declared schema, tracking rejected rows and failed conversions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, size, struct, when
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from tallyhouse.functions.conversions import convert

_SAFE_CAST_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class ValidationResult:
    """Rows that are ready to load, along with any validation failures.

    ``rejected`` holds excluded source rows, with the reason in ``motivo``. ``unconverted`` lists
    values in retained rows that failed conversion and became null. Each is None when that kind of
    failure cannot occur.
    """

    rows: DataFrame
    rejected: DataFrame | None = None
    unconverted: DataFrame | None = None


def conform_to_schema(
    source_df: DataFrame,
    columns: str,
    keys: Sequence[str],
    conversions: Mapping[str, Column] | None = None,
) -> ValidationResult:
    """Select the declared columns by name and strictly convert any with a different type.

    Values that fail conversion become null and are reported as ``coluna`` and ``valor``, with the
    ``keys`` that identify their row. ``conversions`` overrides the default conversion per column.
    """
    source_types = {field.name.lower(): field.dataType for field in source_df.schema}
    schema = StructType.fromDDL(columns)
    if missing := [name for name in schema.names if name not in source_types]:
        raise ValueError(f"The source lacks the columns {missing}")

    casts = {
        field.name: convert(col(field.name), source_types[field.name], field.dataType)
        for field in schema
        if source_types[field.name] != field.dataType
    } | dict(conversions or {})
    conformed_df = source_df.toDF(*source_types).select(
        *(casts[name].alias(name) if name in casts else name for name in schema.names)
    )
    unsafe_casts = {
        name: expr
        for name, expr in casts.items()
        if not isinstance(source_types[name], _SAFE_CAST_TYPES)
    }
    return ValidationResult(
        conformed_df,
        unconverted=(
            _find_failed_conversions(source_df, unsafe_casts, keys)
            if unsafe_casts
            else None
        ),
    )


def conform_by_position(
    source_df: DataFrame, values_col: str, columns: str, keys: Sequence[str]
) -> ValidationResult:
    """Map headerless rows, held as string arrays in ``values_col``, to the schema by position.

    Rows with too few values are rejected, and values past the last declared column are dropped.
    """
    column_names = StructType.fromDDL(columns).names
    is_complete = coalesce(size(values_col) >= len(column_names), lit(False))
    named_df = source_df.filter(is_complete).selectExpr(
        *(
            f"get({values_col}, {position}) AS {name}"
            for position, name in enumerate(column_names)
        )
    )
    validated = conform_to_schema(named_df, columns, keys)
    rejected_df = source_df.filter(~is_complete).withColumn("motivo", lit("too_short"))
    return ValidationResult(validated.rows, rejected_df, validated.unconverted)


def _find_failed_conversions(
    source_df: DataFrame, casts: Mapping[str, Column], keys: Sequence[str]
) -> DataFrame:
    failure_exprs = [
        when(
            col(name).isNotNull() & expr.isNull(),
            struct(lit(name).alias("coluna"), col(name).cast("string").alias("valor")),
        )
        for name, expr in casts.items()
    ]
    exploded_df = source_df.select(*keys, explode(array(*failure_exprs)).alias("loss"))
    return exploded_df.filter(col("loss").isNotNull()).select(*keys, "loss.*")
