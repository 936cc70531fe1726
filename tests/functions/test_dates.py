from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.dates import DateSpan, add_months, previous_month


def test_add_months_clamps_to_month_end():
    assert add_months(date(2023, 3, 31), -1) == date(2023, 2, 28)
    assert add_months(date(2023, 12, 31), 2) == date(2024, 2, 29)


def test_previous_month_crosses_year_boundary():
    assert previous_month(date(2023, 1, 18)) == date(2022, 12, 1)


def test_trailing_window_extends_to_month_start(spark):
    window = DateSpan.trailing(date(2023, 3, 19), months=2)
    assert window.first == date(2023, 1, 19)
    assert spark.range(1).select(window.from_month_start().each_day()).count() == 78


def test_span_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DateSpan.trailing(date(2023, 3, 19), months=-1)


@settings(database=None, deadline=None)
@given(st.dates(date(1990, 1, 1), date(2090, 1, 1)), st.integers(0, 800))
def test_span_lists_every_overlapping_month(start_date, num_days):
    days = [start_date + timedelta(offset) for offset in range(num_days + 1)]
    assert DateSpan(start_date, days[-1]).months() == sorted(
        {day.replace(day=1) for day in days}
    )
