"""Streaming jobs over the poller table and the derived topics, each feeding several sinks
from one computed micro-batch (``foreachBatch``). Every sink write is keyed by the batch
id and skipped when that batch already committed, so a micro-batch replayed after a
failure adds nothing and nothing written is rewritten."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.shipping import ship_with_tasks
from tickstats.operators import ingest as ing
from tickstats.operators import store as st
from tickstats.operators import wire
from tickstats.schemas import CLOCK_SYMBOL, WINDOW_LABELS
from tickstats.sources import store as stored


def write_batch(
    df: DataFrame, folder: str, batch_id: int, partition_by: tuple[str, ...] = (), before_commit: Callable[[], None] | None = None
) -> None:
    """Idempotent per-batch write to ``folder/batch=<id>``. The batch is written under
    ``folder/_attempts``, which readers skip, and appears by one rename once it is whole. A
    micro-batch replayed after that is skipped; what a failed attempt left stays unseen.
    ``before_commit`` runs once the rows are written and before they appear."""
    folder = folder.rstrip("/")
    path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    target, attempt = path(f"{folder}/batch={batch_id}"), path(f"{folder}/_attempts/{uuid.uuid4().hex}")
    fs = target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        return
    df.write.partitionBy(*partition_by).parquet(attempt.toString())
    if before_commit is not None:
        before_commit()
    if not fs.rename(attempt, target):
        raise OSError(f"{attempt.toString()} can't be moved to {target.toString()}")


def append_messages(messages: DataFrame, topic: str, batch_id: int) -> None:
    """Append encoded messages (value, and msg_id where they have one) to a topic folder, once
    per micro-batch. Each gets its position: offsets rise from micro-batch to micro-batch."""
    position = F.lit(batch_id).cast("long") * (1 << 33) + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = messages.withColumns({"topic_partition": F.spark_partition_id(), "topic_offset": position, "arrival_time": F.current_timestamp()})
    if "msg_id" not in messages.columns:
        placed = placed.withColumn("msg_id", F.col("topic_offset"))
    write_batch(placed.select("msg_id", "topic_partition", "topic_offset", "arrival_time", "value"), topic, batch_id)


def message_batches(encode: Callable[[DataFrame], DataFrame], topic: str):
    """foreachBatch handler: append each record of a stream to a topic as a JSON message."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_messages(encode(batch), topic, batch_id)

    return handle


def ingest_batches(ticks_out: str, rejects_out: str, messages_out: str | None = None):
    """foreachBatch handler: validate a batch of poller responses once, append valid ticks
    to the tick table and the rest, with reasons, to the quarantine. With ``messages_out`` the
    ticks also go to that topic as messages, with one tick of the clock symbol that tells
    how far the feed has come, valid quotes or not."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = ing.classify_quotes(batch).persist()
        try:
            write_batch(ing.accepted(classified), ticks_out, batch_id)
            write_batch(ing.rejected(classified), rejects_out, batch_id)
            if messages_out is not None:
                now = batch.agg(F.max("received_at").alias("event_time")).where("event_time IS NOT NULL")
                clock = now.select(F.lit(-1 - batch_id).cast("long").alias("tick_id"), F.lit(CLOCK_SYMBOL).alias("symbol"), F.lit(0.0).alias("price"), "event_time")
                ticks = ing.as_ticks(ing.accepted(classified)).select(*clock.columns).unionByName(clock)
                append_messages(wire.encode_ticks(ticks).withColumnRenamed("tick_id", "msg_id"), messages_out, batch_id)
        finally:
            classified.unpersist()

    return handle


def load_zscore_batches(store_path: str, labels=WINDOW_LABELS, snapshot_path: str | None = None):
    """foreachBatch handler: merge a batch of z-score messages into the keyed store, and into
    the snapshot of newest scores if one is given."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = st.load_rows(batch, labels, with_order=True)
        stored.merge_latest(batch.sparkSession, rows, store_path)
        if snapshot_path is not None:
            stored.merge_snapshot(rows, snapshot_path)

    return handle


def publish_move_batches(results_out: str, topics_out: str):
    """foreachBatch handler: from one computed batch of time-to-move results, write the
    results table and both move topics."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        moves = batch.persist()
        try:
            write_batch(moves, results_out, batch_id)
            write_batch(wire.encode_moves(moves), topics_out, batch_id, ("topic",))
        finally:
            moves.unpersist()

    return handle


def dedup_ticks_stream(ticks: DataFrame, retention: str = "24 hours") -> DataFrame:
    """Forward each tick id once, its first arrival by (arrival_time, topic_partition,
    topic_offset), with state kept for ``retention`` of arrival time."""
    return first_of_batch(ticks).withWatermark("arrival_time", retention).dropDuplicatesWithinWatermark(["tick_id"])


def first_of_batch(ticks: DataFrame) -> DataFrame:
    """The first arrival of every tick id in each micro-batch. Spark's streaming deduplication
    keeps whichever copy it meets first, so those of one micro-batch are settled before it."""
    return ticks.repartition("tick_id").mapInArrow(_first_arrivals, ticks.schema)


def _first_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first arrival of every tick id among a task's rows of one micro-batch."""
    rows = [b for b in batches if b.num_rows]
    if rows:
        order = ["tick_id", "arrival_time", "topic_partition", "topic_offset"]
        table = pa.Table.from_batches(rows).sort_by([(c, "ascending") for c in order]).combine_chunks()
        ids = table["tick_id"].to_numpy()
        yield from table.filter(pa.array(np.append(True, ids[1:] != ids[:-1]))).to_batches()


ship_with_tasks(__name__)
