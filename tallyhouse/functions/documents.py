"""Read and edit JSON as variants, preserving unknown fields and explicit nulls."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    create_map,
    get,
    greatest,
    lit,
    map_concat,
    map_filter,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    to_json,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

_END_SENTINEL = "end of document"
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR_END = r"[^\[\]{},:][,\]}]"

# Spark parser limits: nesting depth (minus one for the wrapper array), digits per number, bytes.
_MAX_DEPTH = 999
_MAX_DIGITS = 1000
_SAFE_BYTES = 16 << 20


def parse_document(spark: SparkSession, text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one well-formed JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with a sentinel that must still be the second element after parsing.

    For duplicate keys, the last value is kept. This requires a session config, which is set here
    as a side effect.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    validated = F.filter(
        array(wrapped), lambda x: json_text(x, "$[1]") == _END_SENTINEL
    )
    return json_value(get(validated, 0), "$[0]")


def exceeds_parser_limits(text: Column) -> Column:
    """Return whether unparseable text may be valid JSON that is too deep or large for Spark."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    masked_json = regexp_replace(text, _STRING_TOKEN, "s")
    brackets = regexp_extract_all(masked_json, lit(r"[\[\]{}]"), 0)
    long_number_pattern = f"(?<![0-9.])[0-9.]{{{_MAX_DIGITS + 1}}}"
    is_oversized = (octet_length(text) > _SAFE_BYTES) | masked_json.rlike(
        long_number_pattern
    )
    return aggregate(
        brackets,
        lit([0, 0]),
        track_depth,
        lambda acc: (acc[0] == 0) & ((acc[1] > _MAX_DEPTH) | is_oversized),
    )


def json_value(document: Column, path: str) -> Column:
    """Return the variant at a path. A missing field is SQL null; a JSON null is preserved."""
    return try_variant_get(document, path, "variant")


def json_text(document: Column, path: str) -> Column:
    """Return the value at a path as a string, or null if it is missing or a JSON null."""
    return try_variant_get(document, path, "string")


def json_number(document: Column, path: str, data_type: DataType | str) -> Column:
    """Return the JSON number at a path; null for quoted digits or a fraction read as an integer."""
    return to_json(json_value(document, path)).try_cast(data_type)


def json_array(document: Column, path: str = "$") -> Column:
    """Return the array at a path, or null if the value is not an array."""
    return try_variant_get(document, path, "array<variant>")


def json_fields(document: Column, path: str = "$") -> Column:
    """Return the object at a path as a map, or null if the value is not an object."""
    return try_variant_get(document, path, "map<string,variant>")


def without_field(document: Column, name: str) -> Column:
    """Drop a field from an object. Non-object values are returned unchanged."""
    return coalesce(to_variant_object(_other_fields(document, name)), document)


def with_field(document: Column, name: str, value: Column) -> Column:
    """Add or replace a field in an object. Non-object values are returned unchanged."""
    field = create_map(lit(name), value.cast("variant"))
    fields = map_concat(_other_fields(document, name), field)
    return coalesce(to_variant_object(fields), document)


def count_scalars(compact_json: Column) -> Column:
    """Count the strings, numbers, booleans and nulls in an object or array from ``to_json``.

    After masking string literals, a scalar is any token directly followed by ',', ']' or '}'.
    Keys are followed by ':', so they aren't counted.
    """
    masked_json = regexp_replace(compact_json, _STRING_TOKEN, "s")
    return regexp_count(masked_json, lit(_SCALAR_END)).cast("long")


def _other_fields(document: Column, name: str) -> Column:
    return map_filter(json_fields(document), lambda key, _: key != name)
