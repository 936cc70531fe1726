"""Shared streaming components: a file source, checkpointing and a ``foreachBatch`` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.operators.changelog import ChangeLog
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.sources.warehouse import Warehouse


def read_raw_stream(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream a raw table's Parquet files as they arrive in ``input_dir`` or its subfolders."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        input_dir, recursiveFileLookup=True
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch of ``changes`` to ``target``.

    Offsets and state are checkpointed in the warehouse. Spark replays an unfinished micro-batch on
    restart, so ``apply_batch`` must be idempotent. No job sets a watermark, because accounting
    data routinely arrives late and must never be dropped.
    """

    warehouse: Warehouse
    target: ChangeLog
    changes: DataFrame
    apply_batch: Callable[[DataFrame, int], None]

    @classmethod
    def upserting(
        cls, warehouse: Warehouse, target: ChangeLog, agg_df: DataFrame
    ) -> "StreamJob":
        """Create a job that upserts the running aggregates updated by each micro-batch."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            target.add(warehouse, batch_id, batch_df)

        return cls(warehouse, target, agg_df, apply_batch)

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the given trigger interval."""
        return self._writer().trigger(processingTime=every).start()

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def stored(self) -> DataFrame:
        """Read the current contents of the target table."""
        return self.target.read(self.warehouse)

    def _writer(self) -> DataStreamWriter:
        checkpoint_path = f"{self.warehouse.root}/state/streams/{self.target.name}"
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            self.apply_batch
        )
        return writer.option("checkpointLocation", checkpoint_path)
