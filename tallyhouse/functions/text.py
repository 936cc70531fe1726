"""String helpers for identifiers, dotted paths and coded labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    instr,
    left,
    length,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    split,
    substr,
    substring_index,
    translate,
    trim,
    when,
)


def strip_chars(text: Column, chars: str) -> Column:
    """Remove every occurrence of the given characters."""
    return translate(text, chars, "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def literal_map(mapping: Mapping[str, str]) -> Column:
    """Build a literal map column from a small mapping defined in code or settings."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))


def significant_digits(text: Column) -> Column:
    """Normalise a tax ID for comparison: ASCII digits without leading zeros, or null if empty."""
    return empty_to_null(regexp_replace(text, r"\A[^1-9]+|[^0-9]+", ""))


def dotted_pieces(path: Column, count: int) -> Column:
    """Return the first ``count`` segments of a path such as '2.1.3', including empty ones."""
    return F.slice(split(path, r"\.", count + 1), 1, count)


def dotted_parent(path: Column) -> Column:
    """Return the text before the last dot, or null for a single-segment path."""
    last_segment = substring_index(path, ".", -1)
    return when(path.contains("."), left(path, length(path) - length(last_segment) - 1))


def text_after(text: Column, marker: str) -> Column:
    """Return the text after the first occurrence of the marker, or null if it is absent."""
    return when(text.contains(marker), substr(text, instr(text, marker) + len(marker)))


def label_code(coded_label: Column) -> Column:
    """'3' from '3. Trib. Federal'. A label without a dot is its own code."""
    return substring_index(coded_label, ".", 1)


def label_text(coded_label: Column) -> Column:
    """'Trib. Federal' from '3. Trib. Federal'. A label without a dot is its own text."""
    return trim(coalesce(text_after(coded_label, "."), coded_label))
