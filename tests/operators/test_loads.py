from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.dates import DateSpan
from tallyhouse.operators import loads
from tallyhouse.sources.warehouse import TableSpec
from tests.support import to_multiset, make_failing_df, make_df

DAILY_SPEC = TableSpec(
    "daily", "day timestamp_ntz, note string", slice_by=loads.by_month("day")
)
KEYED_SPEC = TableSpec(
    "keyed", "company int, period int, version int", slice_by="company"
)
WINDOW = DateSpan(date(2023, 1, 19), date(2023, 3, 19))
ROWS_OUTSIDE_WINDOW = [
    (datetime(*day), "old") for day in [(2022, 12, 1), (2023, 1, 18), (2023, 3, 20)]
]
ROWS_INSIDE_WINDOW = [
    (datetime(*day), "old") for day in [(2023, 1, 19), (2023, 2, 10), (2023, 3, 19)]
]


@pytest.fixture
def daily(spark, warehouse):
    table = warehouse.table(DAILY_SPEC)
    table.replace(
        make_df(spark, DAILY_SPEC.columns, ROWS_OUTSIDE_WINDOW + ROWS_INSIDE_WINDOW)
    )
    return table


@pytest.fixture
def keyed(spark, warehouse):
    table = warehouse.table(KEYED_SPEC)
    table.replace(
        make_df(spark, KEYED_SPEC.columns, [(1, 10, 2), (2, 10, 2), (3, None, 2)])
    )
    return table


def test_replace_date_window_overwrites_dates_without_new_rows(spark, daily):
    new_rows = [(datetime(2023, 1, 19), "new")] * 2
    ignored_rows = [(datetime(2023, 1, 18), "early"), (None, "undated")]
    batch_df = make_df(spark, DAILY_SPEC.columns, new_rows + ignored_rows)
    original_paths = daily.folders(["2022-12-01"])
    for _ in range(2):
        loads.replace_date_window(daily, batch_df, "day", WINDOW)
        assert to_multiset(daily.read()) == to_multiset(ROWS_OUTSIDE_WINDOW + new_rows)
    assert daily.folders(["2022-12-01"]) == original_paths


def test_single_month_window_does_not_duplicate_retained_rows(daily):
    single_day_window = DateSpan(date(2023, 1, 19), date(2023, 1, 19))
    loads.replace_date_window(daily, daily.read(slices=()), "day", single_day_window)
    assert to_multiset(daily.read()) == to_multiset(
        ROWS_OUTSIDE_WINDOW + ROWS_INSIDE_WINDOW[1:]
    )


def test_failed_window_replacement_preserves_existing_rows(spark, daily):
    with pytest.raises(Exception, match="broken"):
        loads.replace_date_window(daily, make_failing_df(daily.read()), "day", WINDOW)
    assert to_multiset(daily.read()) == to_multiset(
        ROWS_OUTSIDE_WINDOW + ROWS_INSIDE_WINDOW
    )


def test_replace_date_window_requires_monthly_partitions(keyed):
    with pytest.raises(ValueError, match="not sliced by the month"):
        loads.replace_date_window(keyed, keyed.read(), "day", WINDOW)


def test_insert_if_absent_skips_existing_keys_and_always_inserts_null_keys(
    spark, keyed
):
    existing_rows = to_multiset(keyed.read())
    new_rows = [(1, 11, 1), (1, 11, 1), (3, None, 2)]
    batch_df = make_df(spark, KEYED_SPEC.columns, [(1, 10, 9), *new_rows])
    assert to_multiset(
        loads.insert_if_absent(keyed, batch_df, ["company", "period"])
    ) == to_multiset(new_rows)
    assert to_multiset(
        loads.insert_if_absent(keyed, batch_df, ["company", "period"])
    ) == to_multiset(new_rows[2:])
    assert to_multiset(keyed.read()) == existing_rows + to_multiset(
        new_rows + new_rows[2:]
    )


def test_delete_where_keeps_rows_when_condition_is_null(warehouse, keyed):
    unpartitioned_table = warehouse.staging("unsliced")
    unpartitioned_table.replace(keyed.read())
    original_paths = keyed.folders(["3"])
    for table in (keyed, unpartitioned_table):
        loads.delete_where(table, col("period") == 10)
        assert to_multiset(table.read()) == to_multiset([(3, None, 2)])
    assert keyed.folders() == original_paths


def test_delete_matching_ignores_duplicate_and_null_keys(spark, keyed):
    delete_keys_df = make_df(
        spark, "company int, period int", [(1, 10), (1, 10), (3, None)]
    )
    loads.delete_matching(keyed, delete_keys_df, ["company", "period"])
    assert to_multiset(keyed.read()) == to_multiset([(2, 10, 2), (3, None, 2)])


def test_delete_without_condition_raises(keyed):
    for condition in (None, "", True):
        with pytest.raises(ValueError, match="without a condition"):
            loads.delete_where(keyed, condition)
    with pytest.raises(ValueError, match="without a condition"):
        loads.delete_matching(keyed, keyed.read(), keys=[])


def test_failed_delete_preserves_all_rows(keyed):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        loads.delete_where(keyed, 1 / (col("company") - 2) < 0)
    assert keyed.read().count() == 3
