"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears a folder before writing, so a failed load would lose the table and a
table could not be rebuilt from itself. Instead, each load writes to a new folder and then commits
a small version manifest listing the folders of each table partition (a ``slice``)::

    warehouse/fact_ledger/versions/0000000002.json
    warehouse/fact_ledger/load-3fa8.../slice=2023-01-01/part-*.parquet

Files are never deleted, so a DataFrame keeps reading the snapshot it was created from. Concurrent
writes to the same table are not supported.
"""

import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import Folder

_DEFAULT_PARTITION = "all"

# Maps each partition name to its folders, relative to the table root.
_PartitionPaths = dict[str, list[str]]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning.

    ``columns`` is a DDL schema that input columns are matched to by name and cast to. If omitted,
    the table uses the schema of its latest load. ``slice_by`` is a SQL partition expression, such
    as a month. Partitions can be read and overwritten independently.
    """

    name: str
    columns: str | None = None
    slice_by: str | None = None


@dataclass(frozen=True)
class _Version:
    number: int
    schema: StructType | None
    slices: _PartitionPaths


class Table:
    """A versioned warehouse table. All writes are atomic."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, f"{root}/{spec.name}")
        self._declared = StructType.fromDDL(spec.columns) if spec.columns else None

    def slices(self) -> list[str]:
        """Return the sorted partition names, or an empty list before the first load."""
        return sorted(self._current().slices)

    def slices_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that ``df`` would be written to."""
        return [
            name for (name,) in df.selectExpr(self._slice_column()).distinct().collect()
        ]

    def folders(self, slices: Collection[str] | None = None) -> list[str]:
        """Return the current version's data folders, for external readers."""
        return self._paths(self._current().slices, slices)

    def superseded_paths(self) -> list[str]:
        """Return unreferenced load folders and old version manifests, for a retention job."""
        in_use = {
            path.split("/")[0]
            for paths in self._current().slices.values()
            for path in paths
        }
        loads = {name for name in self._folder.names() if name.startswith("load-")}
        manifests = [f"versions/{name}" for name in self._folder.names("versions")]
        return [
            f"{self._folder.path}/{name}"
            for name in sorted(loads - in_use) + manifests[:-1]
        ]

    def read(self, slices: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to the given partitions."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"{self._folder.path} has not been loaded yet")
        return self._scan(self._paths(version.slices, slices), version.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        base = self._current()
        written = self._write(df)
        return self._commit(base, df, kept={}, written=written)

    def replace_slice(
        self, name: str, df: DataFrame, absorbing: Iterable[str] = ()
    ) -> DataFrame:
        """Overwrite one partition and return its stored rows.

        Partitions listed in ``absorbing`` are dropped in the same commit.
        """
        base = self._current()
        written = self._write(df, name)
        return self._commit(
            base, df, _exclude_partitions(base.slices, [name, *absorbing]), written
        )

    def replace_slices(self, names: Collection[str], df: DataFrame) -> DataFrame:
        """Overwrite the given partitions in one commit, clearing any that receive no rows."""
        base = self._current()
        written = self._write(df)
        if unexpected := _exclude_partitions(written, names):
            raise ValueError(
                f"Rows for {sorted(unexpected)} don't belong in {sorted(names)}"
            )
        return self._commit(base, df, _exclude_partitions(base.slices, names), written)

    def append(self, df: DataFrame, partition_name: str | None = None) -> DataFrame:
        """Append rows without rewriting existing files, and return the newly stored rows."""
        base = self._current()
        written = self._write(df, partition_name)
        return self._commit(base, df, base.slices, written)

    def keep_slices(self, names: Collection[str]) -> None:
        """Drop all partitions except the given ones."""
        base = self._current()
        if to_drop := _exclude_partitions(base.slices, names):
            self._publish(
                _Version(
                    base.number + 1,
                    base.schema,
                    _exclude_partitions(base.slices, to_drop),
                )
            )

    def _slice_column(self) -> str:
        return f"coalesce(nullif(CAST({self.spec.slice_by} AS string), ''), 'none') AS slice"

    def _stored_columns(self) -> list[str]:
        if self._declared is None:
            return ["*"]
        return [
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self._declared
        ]

    def _write(
        self, df: DataFrame, partition_name: str | None = None
    ) -> _PartitionPaths:
        """Write ``df`` to a new, uncommitted load folder and return the paths by partition."""
        load_dir = f"load-{uuid4().hex}"
        path = f"{self._folder.path}/{load_dir}"
        if partition_name or not self.spec.slice_by:
            df.selectExpr(*self._stored_columns()).write.parquet(path)
            return {partition_name or _DEFAULT_PARTITION: [load_dir]}

        output_df = df.selectExpr(*self._stored_columns(), self._slice_column())
        output_df.write.partitionBy("slice").parquet(path)
        return {
            unquote(name.removeprefix("slice=")): [f"{load_dir}/{name}"]
            for name in self._folder.names(load_dir)
        }

    def _commit(
        self,
        base: _Version,
        df: DataFrame,
        kept: _PartitionPaths,
        written: _PartitionPaths,
    ) -> DataFrame:
        schema = self._declared or df.schema
        partitions = {
            name: kept.get(name, []) + written.get(name, []) for name in kept | written
        }
        self._publish(_Version(base.number + 1, schema, partitions))
        return self._scan(self._paths(written), schema)

    def _publish(self, version: _Version) -> None:
        manifest = {"slices": version.slices, "schema": version.schema.jsonValue()}
        self._folder.publish_text(
            f"versions/{version.number:010d}.json", json.dumps(manifest)
        )

    def _current(self) -> _Version:
        filename = self._folder.last_name("versions", "*.json")
        if filename is None:
            return _Version(0, self._declared, {})
        manifest = json.loads(self._folder.read_text(f"versions/{filename}"))
        version_number = int(filename.removesuffix(".json"))
        return _Version(
            version_number, StructType.fromJson(manifest["schema"]), manifest["slices"]
        )

    def _paths(
        self, slices: _PartitionPaths, selected: Collection[str] | None = None
    ) -> list[str]:
        names = (name for name in slices if selected is None or name in selected)
        return [
            f"{self._folder.path}/{path}" for name in names for path in slices[name]
        ]

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        return self.spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class Warehouse:
    """The root folder for job output.

    It contains ``staging`` copies of the sources, modelled ``warehouse`` tables, ``rejects`` for
    manual review, ``state`` for resuming runs, and ``reports``.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage, deleted on application exit."""
        return cls(spark, Folder.scratch(spark, "warehouse").path)

    def table(self, spec: TableSpec) -> Table:
        """Open a table, whether or not it has been loaded yet."""
        return Table(self.spark, self.root, spec)

    def staging(self, name: str) -> Table:
        """Open a staging table, which holds a copy of a source with its original schema."""
        return self.table(TableSpec(f"staging/{name}"))

    def rejects(self, name: str) -> Table:
        """Open a table of rows or values rejected during a load."""
        return self.table(TableSpec(f"rejects/{name}"))

    def report(self, name: str) -> Table:
        """Open a user-facing report table."""
        return self.table(TableSpec(f"reports/{name}"))


def _exclude_partitions(
    slices: _PartitionPaths, names: Iterable[str]
) -> _PartitionPaths:
    excluded = set(names)
    return {name: paths for name, paths in slices.items() if name not in excluded}
