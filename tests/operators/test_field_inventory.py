from tallyhouse.operators.field_inventory import profile_json_fields
from tests.support import to_multiset, make_df


def test_profiles_nested_scalars_and_skips_malformed_or_non_object_json(spark):
    nested = '{"d":' * 150 + "1" + "}" * 150
    valid_bodies = [
        '{"a": [[1, 2.5], ["x"]], "A": null, "e": {}, "f": []}',
        '{"a": [[true, 3]]}',
        nested,
    ]
    # Synthetic bodies that are deliberately missing, malformed or not JSON objects.
    invalid_bodies = [None, "", "[1]", '{"a": 1', '{"a": NaN}', '{"a": 1} x']
    profile = profile_json_fields(
        make_df(spark, "body string", zip(valid_bodies + invalid_bodies)), "body"
    )
    assert to_multiset(profile) == to_multiset(
        [
            ("a[][]", "number", 3, 2),
            ("a[][]", "string", 1, 1),
            ("a[][]", "boolean", 1, 1),
            ("A", "null", 1, 1),
            (".".join("d" * 150), "number", 1, 1),
        ]
    )


def test_profiles_json_nested_beyond_recursion_limit_unless_malformed(spark):
    nested = (
        '{"s": "]\\"{", "d":'
        + "[" * 50_000
        + '{"k": [1], "k": null}, 2'
        + "]" * 50_000
        + "}"
    )
    # One valid synthetic document, followed by deliberately malformed variants.
    bodies = [
        nested,
        nested[:-1],
        nested + "}",
        nested + "{",
        nested.replace(", 2", " 2"),
    ]
    path = "d" + "[]" * 50_000
    assert to_multiset(
        profile_json_fields(make_df(spark, "body string", zip(bodies)), "body")
    ) == to_multiset(
        [("s", "string", 1, 1), (path, "number", 1, 1), (f"{path}.k", "null", 1, 1)]
    )
