from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.sources.folders import Folder, materialize
from tallyhouse.sources.warehouse import TableSpec
from tests.support import to_multiset, make_failing_df, make_df

PARTITIONED_SPEC = TableSpec(
    "sliced", "tenant string, amount bigint", slice_by="tenant"
)
ROWS = [("a", 1), ("a", 1), ("b", 2)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(make_df(spark, PARTITIONED_SPEC.columns, ROWS))
    return table


def test_failed_load_preserves_existing_rows(table):
    for load in (table.replace, table.append):
        with pytest.raises(Exception, match="broken"):
            load(make_failing_df(table.read()))
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_overwriting_table_from_itself_preserves_open_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("tenant = 'b'"))
    assert to_multiset(table.read()) == to_multiset(ROWS[2:])
    assert to_multiset(snapshot_df) == to_multiset(ROWS)


def test_load_resolves_declared_columns_by_name(spark, table):
    table.replace(make_df(spark, "extra int, amount int, tenant string", [(0, 5, "c")]))
    assert table.read().dtypes == [("tenant", "string"), ("amount", "bigint")]
    assert to_multiset(table.read()) == to_multiset([("c", 5)])
    with pytest.raises(AnalysisException, match="amount"):
        table.replace(make_df(spark, "tenant string", [("c",)]))


def test_empty_load_preserves_schema(table, warehouse):
    staging = warehouse.staging("copy")
    staging.replace(table.read())
    for target in (staging, table):
        target.replace(table.read().limit(0))
        assert target.read().isEmpty()
        assert target.read().dtypes == [("tenant", "string"), ("amount", "bigint")]


def test_only_specified_partitions_are_replaced_or_cleared(spark, table):
    table.replace_slices(
        ["a", "c"], make_df(spark, PARTITIONED_SPEC.columns, [("c", 3)])
    )
    assert to_multiset(table.read()) == to_multiset([("b", 2), ("c", 3)])
    assert to_multiset(table.read(["c", "unknown"])) == to_multiset([("c", 3)])


def test_rejects_rows_outside_specified_partitions(spark, table):
    with pytest.raises(ValueError, match="don't belong"):
        table.replace_slices(
            ["a"], make_df(spark, PARTITIONED_SPEC.columns, [("b", 3)])
        )
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_partition_values_support_special_characters(spark, table):
    partition_values = ["a/b", "100%", "x=y z", "São [1]*", "{a,b}"]
    table.replace(
        make_df(
            spark, PARTITIONED_SPEC.columns, [(value, 1) for value in partition_values]
        )
    )
    assert table.slices() == sorted(partition_values)
    assert to_multiset(table.read()) == to_multiset(
        (value, 1) for value in partition_values
    )


def test_load_is_superseded_when_none_of_its_partitions_are_current(table):
    first_load_path = table.folders()[0].rsplit("/", 1)[0]
    table.keep_slices(["b"])
    assert first_load_path not in table.superseded_paths()
    table.keep_slices([])
    load_path, *version_paths = table.superseded_paths()
    assert load_path == first_load_path
    assert [Path(path).stem for path in version_paths] == ["0000000001", "0000000002"]


def test_table_uses_latest_of_many_versions(spark, table):
    partition_values = [f"tenant {i}" for i in range(15)]
    table.replace(
        make_df(
            spark, PARTITIONED_SPEC.columns, [(value, 1) for value in partition_values]
        )
    )
    while partition_values:
        partition_values.pop()
        table.keep_slices(partition_values)
        assert table.slices() == sorted(partition_values)


def test_reading_never_loaded_staging_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="not been loaded"):
        warehouse.staging("unknown").read()


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("version", "second")
    assert folder.read_text("version") == "first"


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)
