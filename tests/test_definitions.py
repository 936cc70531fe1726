"""Check every query with an exact result against its SQL definition.

The inputs are the provided tables with nulls, duplicate rows and skewed values injected.
"""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.catalog import discover_queries
from tallyhouse.definitions import get_definition, has_definition
from tallyhouse.session import configured
from tests.support import assert_matches_sql

QUERIES = discover_queries()

# Matches joins without a join key, row-at-a-time Python UDFs and unpartitioned (single-task) windows.
UNSCALABLE_OPERATORS_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((?:[^,]* (?:ASC|DESC) |specifiedwindowframe)"
)

# These queries are checked against invariants in their packages' test directories.
QUERIES_WITHOUT_EXACT_RESULT = {
    "approx_monthly_headcount",
    "billing_monthly_run",
    "contract_patch_outbox",
    "expense_account_suggestion",
    "expense_forecast",
    "property_spend_clusters",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
def test_query_matches_sql_definition(spark, battered_dir, written_plans, name):
    result_df = QUERIES[name](spark, battered_dir)
    assert assert_matches_sql(result_df, get_definition(name), battered_dir) > 0
    for plan in [*written_plans, get_physical_plan(result_df)]:
        assert not re.search(UNSCALABLE_OPERATORS_PATTERN, plan), plan


def test_report_prunes_columns_and_pushes_down_extract_filter(spark, data_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(QUERIES["payroll_headcount_movement"](spark, data_dir))
    scans = re.findall(r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan)
    assert len(scans) == 2
    for filters, columns in scans:
        assert "EqualTo(data_execucao,2023-03-18)" in filters
        assert len(columns.split(",")) == 4
