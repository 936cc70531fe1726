"""Incremental load strategies, each of which updates part of a table atomically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.dates import DateSpan
from tallyhouse.operators.joins import without_keys
from tallyhouse.sources.warehouse import Table


def by_month(date_col: str) -> str:
    """Return the ``slice_by`` expression that partitions a table by calendar month."""
    return f"trunc(CAST({date_col} AS date), 'month')"


def replace_date_window(
    table: Table, df: DataFrame, date_col: str, window: DateSpan
) -> None:
    """Overwrite a date window of the table with the rows of ``df`` in that window.

    The table must be sliced by ``by_month(date_col)``. Only the two boundary months are read, and
    months outside the window are untouched. Days in the window with no new rows end up empty.
    """
    if table.spec.slice_by != by_month(date_col):
        raise ValueError(f"{table.spec.name} is not sliced by the month of {date_col}")
    months = [month.isoformat() for month in window.months()]
    in_window = window.covers(col(date_col))
    retained_df = table.read({months[0], months[-1]}).filter(~in_window)
    table.replace_slices(months, df.filter(in_window).unionByName(retained_df))


def insert_if_absent(
    table: Table, df: DataFrame, keys: Sequence[str], slice_name: str | None = None
) -> DataFrame:
    """Append and return the rows whose key is not yet in the table. Existing rows never change.

    New keys are not deduplicated, and rows with a null in their key are always inserted.
    """
    new_df = without_keys(df, table.read(), keys) if table.slices() else df
    return table.append(new_df, slice_name)


def delete_where(table: Table, condition: Column) -> None:
    """Delete rows where the condition is true. Rows where it evaluates to null are kept.

    If the table has ``slice_by``, only slices that contain matching rows are rewritten.
    """
    if not isinstance(condition, Column):
        raise ValueError(
            f"Refusing to delete from {table.spec.name} without a condition"
        )
    keep_condition = ~condition.eqNullSafe(True)
    if table.spec.slice_by:
        affected_slices = table.slices_of(table.read().filter(condition))
        table.replace_slices(
            affected_slices, table.read(affected_slices).filter(keep_condition)
        )
    else:
        table.replace(table.read().filter(keep_condition))


def delete_matching(table: Table, deletes_df: DataFrame, keys: Sequence[str]) -> None:
    """Delete rows whose key appears in ``deletes_df``. Rows with a null in their key are kept."""
    if not keys:
        raise ValueError(
            f"Refusing to delete from {table.spec.name} without a condition"
        )
    table.replace(without_keys(table.read(), deletes_df, keys))
