from datetime import date

import pytest

from tallyhouse.operators.screening import conform_to_schema, conform_by_position
from tests.support import to_multiset, make_df

TARGET_SCHEMA = "id bigint, day date, note string"


def test_columns_are_resolved_by_name_ignoring_case_and_order(spark):
    source_schema = "NOTE string, extra int, Day string, ID int"
    source_df = make_df(spark, source_schema, [(" a", 0, "2023-01-02", 1)])
    conformed_df = conform_to_schema(source_df, TARGET_SCHEMA, ["id"]).rows
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("day", "date"),
        ("note", "string"),
    ]
    assert to_multiset(conformed_df) == to_multiset([(1, date(2023, 1, 2), " a")])


def test_missing_column_raises_instead_of_filling_nulls(spark):
    with pytest.raises(ValueError, match="lacks the columns.*day"):
        conform_to_schema(
            make_df(spark, "id bigint, note string", []), TARGET_SCHEMA, ["id"]
        )


def test_rejects_short_rows_and_reports_cast_failures(spark):
    arrays = [
        ["1", "0000-00-00", "", "extra"],
        ["x", None, None],
        ["2", "2023-01-02"],
        [],
        None,
    ]
    source_df = make_df(spark, "values array<string>", zip(arrays))
    result = conform_by_position(source_df, "values", TARGET_SCHEMA, ["id"])
    assert to_multiset(result.rows) == to_multiset([(1, None, ""), (None, None, None)])
    assert to_multiset(result.rejected.select("motivo")) == to_multiset(
        [("too_short",)] * 3
    )
    assert to_multiset(result.unconverted) == to_multiset(
        [("1", "day", "0000-00-00"), ("x", "id", "x")]
    )
