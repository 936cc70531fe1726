"""Strict casts from strings. Input that isn't a well-formed value of the target type becomes null.

Spark's built-in casts are lenient: they accept '1e3' as a decimal and '2023' as a date, and ignore
tabs and newlines. In accounting data, such values are data entry errors that should be reported.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    get,
    lit,
    octet_length,
    size,
    sort_array,
    substr,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_INTEGER = r" *[+-]?[0-9]+ *"
_DECIMAL = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIME_OF_DAY = (
    r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-][0-9:]+)?"
)
_HEX_PREFIX = "\\x"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces; null on overflow."""
    return when(matches(text, _INTEGER), text.try_cast(data_type))


def all_integers(values: Column) -> Column:
    """Return whether ``to_integer`` accepts every string in an array.

    ``forall`` would be simpler, but it disables whole-stage code generation.
    """
    is_well_formed = matches(array_join(values, ","), f"{_INTEGER}(?:,{_INTEGER})*+")
    nulls_first = sort_array(values.try_cast("array<int>"))
    return (size(values) == 0) | (is_well_formed & get(nulls_first, 0).isNotNull())


def to_decimal(text: Column, data_type: DataType | str) -> Column:
    """Parse like ``to_integer``, allowing a decimal point and rounding half away from zero."""
    return when(matches(text, _DECIMAL), text.try_cast(data_type))


def to_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return when(matches(text, _DATE), text.try_cast("date"))


def to_date_without_time(text: Column) -> Column:
    """Parse a date, discarding an optional time component after a space or 'T'."""
    is_well_formed = matches(text, f"{_DATE}(?:[ T]{_TIME_OF_DAY})?")
    return when(is_well_formed, substring(text, 1, len("yyyy-MM-dd")).try_cast("date"))


def to_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format as ``timestamp_ntz``."""
    return when(matches(text, _TIMESTAMP), text.try_cast("timestamp_ntz"))


def to_bytes(text: Column) -> Column:
    """Decode hex digit pairs after a backslash-x prefix, or encode unprefixed text as UTF-8."""
    digits = substr(text, lit(len(_HEX_PREFIX) + 1))
    is_valid_hex = matches(digits, "[0-9a-fA-F]*") & (octet_length(digits) % 2 == 0)
    return when(~text.startswith(_HEX_PREFIX), text.cast("binary")).when(
        is_valid_hex, unhex(digits)
    )


def to_flag(condition: Column) -> Column:
    """Return 1 for true and 0 for false or null."""
    return when(condition, 1).otherwise(0)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast using the rule for the source and target types; null on invalid input or overflow."""
    match source_type, target_type:
        case StringType(), IntegralType():
            return to_integer(value, target_type)
        case StringType(), DecimalType():
            return to_decimal(value, target_type)
        case StringType(), DateType():
            return to_date(value)
        case StringType(), TimestampNTZType():
            return to_timestamp(value)
        case StringType(), BinaryType():
            return to_bytes(value)
        case DoubleType() | FloatType(), IntegralType():
            return bround(value).try_cast(target_type)
        case DecimalType(), IntegralType():
            return F.round(value).try_cast(target_type)
        case _:
            return value.try_cast(target_type)
