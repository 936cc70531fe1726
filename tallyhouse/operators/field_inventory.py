"""Profile the field paths and value types in a column of JSON documents."""

import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPE_NAMES = {str: "string", float: "number", bool: "boolean", type(None): "null"}
_INVENTORY_SCHEMA = "caminho string, tipo string, valores bigint, respostas bigint"
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"|[\[\]{}])')


def profile_json_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Count scalar values in a column of JSON objects by path (``caminho``) and type (``tipo``).

    ``valores`` is the number of values and ``respostas`` the number of documents with at least one.
    Text that is not a JSON object is skipped. Spark has no expression for traversing arbitrary
    nesting, so each task walks its documents in Python and emits only partial counts.
    """
    counts_df = (
        df.select(json_col)
        .dropna()
        .mapInArrow(_count_fields_in_batches, _INVENTORY_SCHEMA)
    )
    return counts_df.groupBy("caminho", "tipo").agg(
        F.sum("valores").alias("valores"), F.sum("respostas").alias("respostas")
    )


def _count_fields_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    decode = json.JSONDecoder(
        parse_int=float, parse_constant=_reject_json_constant
    ).decode
    for batch in batches:
        value_counts, document_counts = Counter(), Counter()
        for text in batch.column(0).to_pylist():
            try:
                document = _decode_any_depth(decode, text)
            except ValueError:
                continue
            if isinstance(document, dict):
                fields = _extract_scalar_fields(document)
                value_counts.update(fields)
                document_counts.update(set(fields))
        if value_counts:
            yield pa.record_batch(
                {
                    "caminho": [path for path, _ in value_counts],
                    "tipo": [type_name for _, type_name in value_counts],
                    "valores": list(value_counts.values()),
                    "respostas": [document_counts[field] for field in value_counts],
                }
            )


def _decode_any_depth(decode: Callable[[str], object], text: str) -> object:
    """Decode JSON, falling back to iterative parsing if the decoder hits the recursion limit.

    The fallback decodes each array or object as it closes and replaces it in its parent with an
    ``[index]`` placeholder.
    """
    try:
        return decode(text)
    except RecursionError:
        stack, decoded = [[]], []
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = decode("".join(stack.pop()))
            for key in (
                container if isinstance(container, dict) else range(len(container))
            ):
                if isinstance(container[key], list):
                    container[key] = decoded[int(container[key][0])]
            stack[-1].append(f"[{len(decoded)}]")
            decoded.append(container)
    decode("".join(token for level in stack[:2] for token in level))
    return decoded[-1]


def _extract_scalar_fields(document: dict) -> list[tuple[str, str]]:
    fields, stack = [], list(document.items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
        else:
            fields.append((path, _TYPE_NAMES[type(value)]))
    return fields


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
