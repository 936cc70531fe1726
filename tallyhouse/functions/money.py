"""Exact arithmetic on ledger amounts.

Amounts can use the full 38-digit decimal precision, so ``+`` and ``-`` would lose one digit of
scale to the carry. A *wide* amount is a struct of integer ``units`` and a non-negative
``fraction``. It has ten extra digits of headroom and sorts and compares like the original amount.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    floor,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(38, 10)
_UNITS_TYPE = DecimalType(38, 0)
_SCALE_FACTOR = 10**AMOUNT.scale


def widen(amount: Column) -> Column:
    """Convert a decimal amount to a wide amount."""
    return _make_wide_amount(floor(amount), pmod(amount, lit(1)) * _SCALE_FACTOR)


def weighted_sum(*terms: tuple[int | Column, Column]) -> Column:
    """Sum ``(weight, wide_amount)`` terms into a wide amount. Weights must be small integers."""
    units, fraction = (
        sum(weight * amount[field] for weight, amount in terms)
        for field in ("units", "fraction")
    )
    return _make_wide_amount(
        units + floor(fraction / _SCALE_FACTOR), pmod(fraction, lit(_SCALE_FACTOR))
    )


def abs_difference(left: Column, right: Column) -> Column:
    """Return the absolute difference of two wide amounts as a wide amount."""
    return weighted_sum((1, greatest(left, right)), (-1, least(left, right)))


def to_double(wide_amount: Column) -> Column:
    """Convert a wide amount to the nearest double."""
    return _format_wide_amount(wide_amount).cast("double")


def add_amounts(left: Column, right: Column) -> Column:
    """Add two amounts without precision loss. Fails only if the sum overflows."""
    return _format_wide_amount(weighted_sum((1, widen(left)), (1, widen(right)))).cast(
        AMOUNT
    )


def subtract_amounts(left: Column, right: Column) -> Column:
    """Subtract two amounts without precision loss. Fails only if the result overflows."""
    return _format_wide_amount(weighted_sum((1, widen(left)), (-1, widen(right)))).cast(
        AMOUNT
    )


def negate_amount(amount: Column) -> Column:
    """Negate an amount without precision loss. Spark's unary minus rounds to 34 digits."""
    return replace(concat(lit("-"), amount.cast("string")), lit("--")).cast(AMOUNT)


def sum_or_zero(value: Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def _make_wide_amount(units: Column, fraction: Column) -> Column:
    return struct(
        units.cast(_UNITS_TYPE).alias("units"), fraction.cast("long").alias("fraction")
    )


def _format_wide_amount(wide_amount: Column) -> Column:
    def format_amount(amount: Column) -> Column:
        units = amount["units"]
        fraction = amount["fraction"]
        template = f"%s.%0{AMOUNT.scale}d"
        negative_text = format_string(
            f"-{template}", -1 - units, _SCALE_FACTOR - fraction
        )
        return when((units < 0) & (fraction > 0), negative_text).when(
            units.isNotNull(), format_string(template, units, fraction)
        )

    # Bind the amount to a lambda variable so it is evaluated once rather than per reference.
    return transform(array(wide_amount), format_amount)[0]
