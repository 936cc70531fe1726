"""The chart of accounts: dotted paths such as '2.1.3', and the expense account dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, count, get, lit, trim

from tallyhouse.functions.conversions import all_integers, matches
from tallyhouse.functions.text import dotted_pieces
from tallyhouse.operators.dimensions import Dimension
from tallyhouse.operators.screening import ValidationResult

REVENUE = 1
EXPENSE = 2
LEVELS = 6

EXPENSE_ACCOUNT_COLUMNS = (
    "conta string, descricao string, conta_nivel_1 int, conta_nivel_2 int"
)

# Nearly all account paths match this pattern and can skip per-segment validation.
_PLAIN_PATH = r"[0-9]{0,9}+(?:\.[0-9]{0,9}+)*+"
_NO_THIRD_LEVEL = r"(?s)[^.]*+(?:\.[^.]*+(?:\.(?:\..*+)?)?)?"


def account_levels(depth: int = LEVELS) -> Column:
    """Parse the first ``depth`` levels of ``conta`` into an int array. Empty levels become null."""
    return dotted_pieces(col("conta"), depth).try_cast("array<int>")


def level_columns(levels: Column, depth: int = LEVELS) -> list[Column]:
    """Expand an array of levels into ``conta_nivel_N`` columns, with null for missing levels."""
    return [
        get(levels, index).alias(f"conta_nivel_{index + 1}") for index in range(depth)
    ]


def has_invalid_level(depth: int = LEVELS) -> Column:
    """Return whether any non-empty level of ``conta``, up to ``depth``, isn't a 32-bit integer."""
    path = col("conta")
    non_empty_levels = array_remove(dotted_pieces(path, depth), "")
    return (
        path.isNotNull() & ~matches(path, _PLAIN_PATH) & ~all_integers(non_empty_levels)
    )


def build_expense_account(lines: DataFrame) -> ValidationResult:
    """Build one row per account and description for the expense class and its direct children."""
    accounts_df = (
        lines.filter(matches(col("conta"), _NO_THIRD_LEVEL) & ~has_invalid_level(2))
        .select("conta", trim("descricao").alias("descricao"))
        .distinct()
        .select("*", *level_columns(account_levels(2), 2))
        .filter(col("conta_nivel_1") == EXPENSE)
    )
    cast_failures_df = (
        lines.filter(has_invalid_level(3))
        .groupBy(lit("conta").alias("coluna"), col("conta").alias("valor"))
        .agg(count("*").alias("linhas"))
    )
    return ValidationResult(accounts_df, unconverted=cast_failures_df)


EXPENSE_ACCOUNT = Dimension(
    "dim_expense_account",
    "st_relatorio_receita_despesa",
    EXPENSE_ACCOUNT_COLUMNS,
    build_expense_account,
)
