"""DataFrame helpers shared by the text operators."""

import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.llm.arrays import chunk_by_size
from tallyhouse.session import configured
from tallyhouse.sources.folders import Folder, LoopState

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BYTES_PER_CORE = 8 << 20
_SUM_SHARD_VALUES = 1 << 15
_SUM_FAN_IN = 512
_configured_contexts: WeakSet = WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed.

    Also lowers the Arrow batch size limit unless the session already sets one: each batch is held
    in several copies outside the JVM heap, and document batches are large enough to hit the limit.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "14m")
    if spark.sparkContext in _configured_contexts:
        return
    package = Path(tallyhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder.scratch(spark, "code")
    name = f"{package.name}-{uuid4().hex}.zip"
    folder.publish_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
    _configured_contexts.add(spark.sparkContext)


def materialize_and_clean_shuffle(
    rows: DataFrame, state: LoopState | None = None
) -> DataFrame:
    """Materialize ``rows`` and delete their shuffle files, which can be as large as the corpus.

    If ``state`` is given, the result replaces the DataFrame it previously held.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with configured(rows.sparkSession, cleanup_conf):
        return (state or LoopState()).advance(rows)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame too small to be scanned by all cores; return larger ones as is."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return (
        rows.repartition(cores) if size_bytes < cores * _SMALL_BYTES_PER_CORE else rows
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose ``text`` sorts last.

    Only the ids are shuffled unless duplicates are found.
    """
    docs = docs.where(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` (cast to long) and ``text`` (empty if null), then deduplicate by id."""
    text = coalesce("text", lit("")).alias("text")
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), text))


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split a batch of texts into chunks, keeping intermediate arrays small."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    ship_package_to_executors(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def annotate(
    rows: DataFrame,
    describe: Callable[..., Iterable],
    fields: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add columns computed by an Arrow UDF over ``inputs``, the first of which must be text.

    ``describe`` returns one array or list per field in the DDL schema ``fields``. Existing columns
    with those names are overwritten. Only ``inputs`` are sent from the JVM to Python.
    """
    ship_package_to_executors(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = []
        for chunk in chunk_texts(columns[0]):
            outputs = describe(*(column[chunk] for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(outputs, arrow_fields)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.chunked_array(results, pa.struct(arrow_fields)).combine_chunks()

    # Mark the UDF nondeterministic, or the optimizer inlines it into filters and runs it twice.
    result = arrow_udf(apply_in_chunks, schema).asNondeterministic()(*inputs)
    tmp_col = uuid4().hex
    return (
        rows.withColumn(tmp_col, result)
        .drop(*schema.names)
        .select("*", f"{tmp_col}.*")
        .drop(tmp_col)
    )


def sum_over_partitions(
    rows: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``aggregate_partition`` returns for each partition.

    The vectors are sharded and summed in a two-level tree aggregation, so the driver collects
    only one vector regardless of the number of tasks.
    """

    def encode(shards: Iterable[tuple[int, np.ndarray]]) -> Batches:
        for start, values in shards:
            if values.any():
                yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def compute_shards(batches: Batches) -> Batches:
        vector = aggregate_partition(batches).astype(dtype).ravel()
        starts = range(0, size, _SUM_SHARD_VALUES)
        return encode(
            (start, vector[start : start + _SUM_SHARD_VALUES]) for start in starts
        )

    def sum_shards(batches: Batches) -> Batches:
        sums: dict = defaultdict(int)
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] += np.frombuffer(values.as_buffer(), dtype)
        return encode(sums.items())

    schema = "start long, values binary"
    shards = map_batches(rows, compute_shards, schema)
    shards = shards.withColumn("team", floor(spark_partition_id() / _SUM_FAN_IN))
    for keys in (["start", "team"], ["start"]):
        shards = map_batches(shards.repartition(*keys), sum_shards, schema)
    total = np.zeros(size, dtype)
    for start, values in shards.collect():
        total[start : start + _SUM_SHARD_VALUES] = np.frombuffer(values, dtype)
    return total
