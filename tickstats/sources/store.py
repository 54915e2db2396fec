"""Keyed parquet stores merged batch by batch, merge-on-read.

A store is a parquet folder partitioned by ``window`` (the collection) and ``day``. A merge
appends the batch reduced to one row per key (the latest by arrival order); readers reduce
all stored rows per key the same way. Merging the same batch twice, or the batches of a
feed in any split, therefore gives the same visible rows, and no merge ever rewrites or
removes files that are already in the store. ``compact`` writes one row per key into a new
store, which readers turn to once it is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators.store import ARRIVAL_ORDER, STORE_KEY, compaction_report, latest_by_key, snapshot_rows

PARTITIONS = ("window", "day")


def merge_latest(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Merge z-score store rows (symbol, timestamp, window, zscore_price, msg_id,
    arrival_time, topic_partition, topic_offset) into the store at ``path``."""
    new = latest_by_key(rows).withColumn("day", F.to_date("timestamp"))
    new.write.mode("append").partitionBy(*PARTITIONS).parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's visible rows: symbol, timestamp, window, zscore_price, msg_id, one per
    key. Filters on window (and day) prune partitions before the reduction."""
    stored = spark.read.parquet(path).drop("day")
    return latest_by_key(stored).select("symbol", "timestamp", "window", "zscore_price", "msg_id")


def backfill(spark: SparkSession, scores: DataFrame, path: str) -> None:
    """Add recomputed ``scores`` (symbol, timestamp, window, zscore_price) to the store at
    ``path`` where it has no row of their key. They carry no message and no arrival, so any
    message for the key that is merged later replaces them. A second run adds nothing."""
    missing = scores.select(*STORE_KEY, "zscore_price").join(read_store(spark, path), list(STORE_KEY), "left_anti")
    stored = spark.read.parquet(path).schema
    unknown = [F.lit(None).cast(stored[c].dataType).alias(c) for c in ("msg_id", *ARRIVAL_ORDER)]
    new = missing.select("*", *unknown, F.to_date("timestamp").alias("day"))
    new.write.mode("append").partitionBy(*PARTITIONS).parquet(path)


def merge_snapshot(rows: DataFrame, path: str) -> None:
    """Merge store rows into the snapshot of newest scores at ``path``: one row per symbol and
    window label that the batch touches is appended."""
    snapshot_rows(rows).write.mode("append").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest score of every symbol and window label: symbol, window, timestamp,
    zscore_price, msg_id."""
    return snapshot_rows(spark.read.parquet(path)).select("symbol", "window", "timestamp", "zscore_price", "msg_id")


def compact_snapshot(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the snapshot at ``path`` to ``new_path`` without superseded rows."""
    snapshot_rows(spark.read.parquet(path)).write.parquet(new_path)


def compact(spark: SparkSession, path: str, new_path: str) -> DataFrame:
    """Write the store at ``path`` to ``new_path`` without superseded rows, and report per
    window label what was kept and removed. The old store stays as it is; the new one
    accepts further merges."""
    stored = spark.read.parquet(path).drop("day")
    merged = latest_by_key(stored).withColumn("day", F.to_date("timestamp"))
    # One task per label and day writes that folder's file; AQE splits the large ones.
    merged.hint("rebalance", *PARTITIONS).write.partitionBy(*PARTITIONS).parquet(new_path)
    return compaction_report(stored)
