import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id
from tallyhouse.ledger import audits
from tests.ledger.answers import report
from tests.support import to_multiset, make_raw_df


def staged(spark, rows):
    columns = ("id_condominio", "data", "conta", "valor")
    return make_raw_df(
        spark, "st_relatorio_receita_despesa", [dict(zip(columns, row)) for row in rows]
    )


def test_subtotal_partitions_stay_bounded_for_single_property_and_day(
    spark, monkeypatch
):
    monkeypatch.setattr(audits, "_LINES_PER_TASK", 20)
    lines_df = staged(spark, [(1, "2023-02-01", f"{n}.1", "3") for n in range(1000)])
    rows = (
        audits.find_subtotal_mismatches(lines_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    missing_subtotals = [(1, date(2023, 2, 1), str(n), None, 3, 1) for n in range(1000)]
    assert to_multiset(row[:-1] for row in rows) == to_multiset(missing_subtotals)
    assert max(to_multiset(row[-1:] for row in rows).values()) <= 2 * 20


def test_subtotal_check_shuffles_once_without_skew(spark):
    lines_df = staged(spark, [(n, "2023-02-01", "2.1.1", "3") for n in range(10)])
    plan = (
        audits.find_subtotal_mismatches(lines_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1


def test_skewed_day_is_split_across_partitions_within_one_account_class(
    spark, monkeypatch
):
    monkeypatch.setattr(audits, "_LINES_PER_TASK", 20)
    lines_df = staged(
        spark, [(1, "2023-02-01", f"2.1.{n}.1", "3") for n in range(1000)]
    )
    partition_sizes = to_multiset(
        audits.find_subtotal_mismatches(lines_df).select(spark_partition_id())
    )
    assert partition_sizes.total() == 1000
    assert max(partition_sizes.values()) <= 2 * 20


@pytest.mark.parametrize(
    "lines_per_task", [1, 40, 1000], ids=["crowded", "mixed", "ordinary"]
)
def test_subtotals_of_dirty_data_are_independent_of_skew_threshold(
    spark, monkeypatch, lines_per_task
):
    monkeypatch.setattr(audits, "_LINES_PER_TASK", lines_per_task)
    day = date(2023, 2, 1)
    large_amount = "9" * 28 + ".0000000001"
    # Synthetic lines with duplicates, nulls and deliberately malformed values.
    duplicates = 2 * [("2", "5"), ("2.1", "1"), ("2.1.1", "1")]
    valid_lines = [
        *duplicates,
        ("2.01", " 3 "),
        ("1.5", "0"),
        ("3", large_amount),
        ("3.1", large_amount[:-1] + "2"),
    ]
    invalid_lines = [
        (None, "1"),
        ("", "1"),
        ("2..1", "1"),
        ("2.2", None),
        ("2.3", "x"),
        ("1", ""),
    ]
    rows = [(1, str(day), *line) for line in valid_lines + invalid_lines]
    rows += [
        (2, str(day), "2.1", "4"),
        (2, "2023-02-02", "2", "4"),
        (None, str(day), "2.1", "1"),
    ]
    rows += [(1, None, "2.1", "1"), (1, "0000-00-00", "2.1", "1")]
    assert to_multiset(
        audits.find_subtotal_mismatches(staged(spark, rows))
    ) == to_multiset(
        [
            (1, day, "1", None, 0, 1),
            (1, day, "2", 10, 5, 2),
            (1, day, "3", Decimal(large_amount), Decimal(large_amount[:-1] + "2"), 1),
            (2, day, "2", None, 4, 1),
        ]
    )
    assert audits.find_subtotal_mismatches(staged(spark, [])).isEmpty()
