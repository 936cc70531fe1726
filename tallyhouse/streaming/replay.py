"""Replay stored rows through a streaming job for backfills or testing."""

from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.batches import split_into_batches
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder
from tallyhouse.streaming.jobs import StreamJob, read_raw_stream

# Spark's file source ignores directories whose name starts with an underscore.
_PENDING_DIR = "_waiting"


class Feed:
    """Stages batches of raw table ``name`` and publishes each to ``stream`` atomically, in order."""

    def __init__(
        self, spark: SparkSession, name: str, batches: Sequence[DataFrame]
    ) -> None:
        self._inbox = Folder.scratch(spark, "inbox")
        self._waiting = deque(f"delivery-{index}" for index in range(len(batches)))
        writes = [
            partial(
                batch_df.write.parquet, f"{self._inbox.path}/{_PENDING_DIR}/{batch_dir}"
            )
            for batch_dir, batch_df in zip(self._waiting, batches)
        ]
        run_concurrently(spark, *writes)
        self.stream = read_raw_stream(spark, self._inbox.path, name)

    @classmethod
    def scattered(cls, name: str, df: DataFrame, num_batches: int = 3) -> "Feed":
        """Split all rows into batches regardless of date or id order, the worst case for a job."""
        return cls(
            df.sparkSession, name, split_into_batches(df, df.columns, num_batches)
        )

    def deliver(self) -> bool:
        """Publish the next batch. Return False if none is pending."""
        if not self._waiting:
            return False
        batch_dir = self._waiting.popleft()
        self._inbox.move(f"{_PENDING_DIR}/{batch_dir}", batch_dir)
        return True


def replay(job: StreamJob, *feeds: Feed) -> DataFrame:
    """Run a job over all batches and return its target table.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    with _use_one_partition_per_core(job.warehouse.spark):
        while sum(feed.deliver() for feed in feeds):
            job.catch_up()
    return job.stored()


@contextmanager
def _use_one_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Default to one shuffle partition per core to avoid opening 200 state stores per restart."""
    conf_key = "spark.sql.shuffle.partitions"
    with ExitStack() as stack:
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
            stack.callback(spark.conf.unset, conf_key)
        yield
