"""Date arithmetic for run dates, reload windows and billing months."""

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, sequence, to_date, trunc


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def previous_month(day: date) -> date:
    """Return the first day of the previous month, the billing month for a run on ``day``."""
    return add_months(day.replace(day=1), -1)


def month_of(date_col: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(to_date(date_col), "month")


def explode_dates(dates: Iterable[date]) -> Column:
    """Explode each row into one row per given date."""
    return explode(array(*map(lit, dates)).cast("array<date>"))


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The span starts on {self.first}, after its end on {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def trailing(cls, run_date: date, months: int) -> "DateSpan":
        """Return a lookback window of the given number of months, ending on the run date."""
        return cls(add_months(run_date, -months), run_date)

    def from_month_start(self) -> "DateSpan":
        """Return this range extended back to the start of its first month."""
        return DateSpan(self.first.replace(day=1), self.last)

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the range."""
        count = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        return [
            add_months(self.first.replace(day=1), offset) for offset in range(count)
        ]

    def each_day(self) -> Column:
        """Explode each row into one row per date in the range."""
        return explode(sequence(lit(self.first), lit(self.last)))

    def covers(self, date_col: Column) -> Column:
        """Return whether a date or ``timestamp_ntz`` falls within the range."""
        return date_col.cast("date").between(self.first, self.last)
