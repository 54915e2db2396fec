"""Start streaming jobs over topic folders with durable checkpoints."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


# Size of the topic files that a job takes at a time. Some 6 million ticks: few micro-batches for
# a long backlog, and rows that a handful of tasks can hold.
BATCH_BYTES = 128 << 20


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    files_per_batch: int | None = 1,
    starting: str | dict[int, int] = "earliest",
    start_file: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """A file-backed topic as a stream with a declared schema, ``files_per_batch`` segment
    files per micro-batch in modification-time order; None takes all that have landed, which
    never cuts what another job appended as one batch. With ``bytes_per_batch`` a micro-batch
    takes files up to that size together, and one at least.

    ``starting`` is "earliest", "latest" or a first offset per partition; partitions that it
    leaves out, new ones included, are read from their start. "latest" is settled
    when the job first starts and kept in ``start_file``, so a restart misses nothing."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    elif files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(folder)
    if starting == "latest":
        if start_file is None:
            raise ValueError("a start at the latest offsets needs a start_file to keep them in")
        starting = kept_positions(spark, folder, schema, start_file)
    return stream if starting == "earliest" else from_offsets(stream, starting)


def make_topic(spark: SparkSession, folder: str) -> None:
    """Make an empty topic where there is none, since a stream can only read one that exists."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def from_offsets(messages: DataFrame, starts: dict[int, int]) -> DataFrame:
    """Messages from the given first offset of each partition on, all of other partitions."""
    if not starts:
        return messages
    first = F.create_map(*(F.lit(n) for pair in starts.items() for n in pair))
    return messages.where(F.col("topic_offset") >= F.coalesce(first[F.col("topic_partition")], F.lit(0)))


def kept_positions(spark: SparkSession, folder: str, schema: T.StructType, start_file: str) -> dict[int, int]:
    """The offsets after each partition's last message, as they were when first asked for."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(start_file)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        landed = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
        ends = landed.groupBy("topic_partition").agg(F.max("topic_offset").alias("last")).collect()
        stream = fs.create(path, False)
        try:
            stream.writeUTF(json.dumps({r["topic_partition"]: r["last"] + 1 for r in ends}))
        finally:
            stream.close()
    stream = fs.open(path)
    try:
        return {int(k): n for k, n in json.loads(stream.readUTF()).items()}
    finally:
        stream.close()


PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, spark: SparkSession, state_partitions: int | None):
    """Start a query. A new checkpoint records the number of state partitions and the state
    store provider, and restarts keep both. Unless the session names a provider, state
    goes to RocksDB, which keeps it off the JVM heap when there are many symbols."""
    saved = {}
    if state_partitions is not None:
        saved["spark.sql.shuffle.partitions"] = str(state_partitions)
    if spark.conf.get(PROVIDER, None) in (None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        saved[PROVIDER] = ROCKSDB
    old = {k: spark.conf.get(k, None) for k in saved}
    for k, v in saved.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_available(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
    state_partitions: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream to a parquet folder whose commit log, together with the checkpoint,
    makes each micro-batch land exactly once; running again resumes from the checkpoint.
    See ``run_available_batches`` for ``every``."""
    writer = stream.writeStream.format("parquet").outputMode(output_mode).option("path", sink)
    return _run(writer, stream.sparkSession, checkpoint, name, state_partitions, every)


def run_available_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    state_partitions: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``run_available`` with a per-micro-batch callback (``foreachBatch``): the
    callback feeds several sinks from one computed batch and must be idempotent per
    batch id, because a batch is replayed after a failure.

    Without ``every`` this processes all that the source holds, then stops. With an interval
    such as "5 seconds" it returns at once, and the query goes on until it is stopped."""
    return _run(stream.writeStream.foreachBatch(handle), stream.sparkSession, checkpoint, name, state_partitions, every)


def _run(writer, spark: SparkSession, checkpoint: str, name: str | None, state_partitions: int | None, every: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    query = _start(writer.queryName(name) if name else writer, spark, state_partitions)
    if every is None:
        query.awaitTermination()
    return query
