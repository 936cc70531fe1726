import json

from pyspark.sql.functions import col, lit, to_json

from tallyhouse.functions import documents
from tests.support import evaluate_expression


def parse_text_column(spark):
    return documents.parse_document(spark, col("text"))


def test_parse_document_requires_single_complete_json_value(spark):
    valid = ["[]", ' {"a": null}\n', "null", '"text"', '{"a": 1, "a": 2}']
    # Synthetic, deliberately malformed payloads.
    malformed = [
        None,
        "",
        '{"a": 1',
        "<html>",
        '{"a": 1} x',
        "[] ]",
        "[], []",
        "{'a': 1}",
        "[1,]",
        "NaN",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert (
        evaluate_expression(spark, parse_text_column(spark).isNotNull(), expected)
        == expected
    )


def test_json_number_does_not_coerce_types(spark):
    invalid_inputs = [
        '{"n": "7"}',
        '{"n": 1.5}',
        '{"n": true}',
        '{"n": null}',
        '{"n": [7]}',
        '{"N": 7}',
    ]
    expected = {'{"n": 7100000900}': 7100000900} | dict.fromkeys(invalid_inputs)
    number = documents.json_number(parse_text_column(spark), "$.n", "long")
    assert evaluate_expression(spark, number, expected) == expected


def test_field_edits_preserve_other_fields(spark):
    other_fields = {
        "null": None,
        "empty": [],
        "nested": {"drop": 1},
        "big": 2**70,
        "text": 'a"\né',
    }
    texts = [
        json.dumps(other_fields | {"drop": 0, "set": 1}),
        json.dumps(other_fields),
        "[1]",
        "null",
    ]
    edited = documents.with_field(
        documents.without_field(parse_text_column(spark), "drop"), "set", lit(5)
    )
    results = evaluate_expression(spark, to_json(edited), texts)
    assert [json.loads(results[text]) for text in texts] == [
        *[other_fields | {"set": 5}] * 2,
        [1],
        None,
    ]


def test_count_scalars_handles_nesting_and_escaped_strings(spark):
    expected = {
        '{"a":{},"b":[[],{}]}': 0,
        '{"a":[1,[true,null],{"b":-1.5E10}],"":""}': 5,
        r'{"k,]}":"\",1,2]}\\","z":"\\"}': 2,
        json.dumps(['"\\' * 50_000]): 1,
    }
    assert (
        evaluate_expression(spark, documents.count_scalars(col("text")), expected)
        == expected
    )
