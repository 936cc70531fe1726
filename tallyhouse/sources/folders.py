"""Utilities for directories on Hadoop-compatible file systems and shared scratch storage."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_scoped_loop_states: ContextVar[list["LoopState"]] = ContextVar("begun_in_block")


class Folder:
    """A local, HDFS or object store directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that don't know Hadoop's default file system."""
        return self._files.makeQualified(self._entry()).toUri().toString()

    def names(self, subfolder: str = "") -> list[str]:
        """Return a subfolder's sorted non-hidden entry names, or an empty list if it is missing."""
        folder = self._entry(subfolder)
        if not self._files.exists(folder):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(folder)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, subfolder: str, pattern: str) -> str | None:
        """Return the last sorted name matching a glob, without fetching every name from the JVM."""
        matches = self._files.globStatus(self._entry(f"{subfolder}/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, raising ``FileExistsError`` if the target exists."""
        target = self._entry(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name} exists already")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._entry(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Create a temporary folder shared by all executors and deleted on application exit."""
        folder = cls(spark, f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}")
        folder._files.mkdirs(folder._entry())
        folder._files.deleteOnExit(folder._entry())
        return folder

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, it also gives the
    optimizer accurate size statistics and allows column pruning on later reads.
    """
    return LoopState().advance(df)


class LoopState:
    """Materializes each iteration of a loop, retaining only the latest result."""

    def __init__(self) -> None:
        self._latest: Folder | None = None
        _scoped_loop_states.get([]).append(self)

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state and delete the previous one, which becomes unreadable."""
        folder = Folder.scratch(df.sparkSession, "step")
        path = f"{folder.path}/rows"
        df.write.parquet(path)
        self.discard()
        self._latest = folder
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the latest iteration's scratch folder."""
        if self._latest:
            self._latest._files.delete(self._latest._entry(), True)
            self._latest._files.cancelDeleteOnExit(self._latest._entry())
            self._latest = None


@contextmanager
def interim_results() -> Iterator[None]:
    """On exit, delete the data of each ``materialize`` call and ``LoopState`` created in the block.

    The block must save its result to a table or to a ``LoopState`` created before the block.
    """
    states: list[LoopState] = []
    token = _scoped_loop_states.set(states)
    try:
        yield
    finally:
        _scoped_loop_states.reset(token)
        for state in states:
            state.discard()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
