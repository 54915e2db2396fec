"""The z-score store: landed z-score messages flattened into one collection per window
label (append semantics), and the keyed view that keeps one score per (symbol, boundary,
label) from the latest-arriving message, so replays and reruns add no duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.operators.messages import decode_zscores, known_labels
from tickstats.schemas import WINDOW_LABELS

STORE_KEY = ("symbol", "timestamp", "window")
ARRIVAL_ORDER = ("arrival_time", "topic_partition", "topic_offset")


def load_rows(messages: DataFrame, labels=WINDOW_LABELS, with_order: bool = False) -> DataFrame:
    """Every entry of every usable message whose label is one of the six: msg_id, symbol,
    timestamp, window, zscore_price. Other labels are never stored."""
    rows = known_labels(decode_zscores(messages, with_order=True), labels)
    cols = ["msg_id", "symbol", "timestamp", "window", "zscore_price"]
    if with_order:
        cols += list(ARRIVAL_ORDER)
    return rows.select(*cols)


def latest_by_key(rows: DataFrame) -> DataFrame:
    """One row per (symbol, timestamp, window): the one from the latest message by
    (arrival_time, topic_partition, topic_offset). An ordinary max aggregate, so it
    combines map-side and merges stored and new rows the same way."""
    best = F.max(
        F.struct(*ARRIVAL_ORDER, "msg_id", "zscore_price")
    ).alias("best")
    return rows.groupBy(*STORE_KEY).agg(best).select(
        *STORE_KEY,
        F.col("best.zscore_price").alias("zscore_price"),
        F.col("best.msg_id").alias("msg_id"),
        *[F.col(f"best.{c}").alias(c) for c in ARRIVAL_ORDER],
    )


def upsert_rows(messages: DataFrame, labels=WINDOW_LABELS) -> DataFrame:
    """Keyed store contents with the arrival order kept for later merges."""
    return latest_by_key(load_rows(messages, labels, with_order=True))


def upsert_zscores(messages: DataFrame, labels=WINDOW_LABELS) -> DataFrame:
    """symbol, timestamp, window, zscore_price, msg_id: one row per key."""
    return upsert_rows(messages, labels).select(*STORE_KEY, "zscore_price", "msg_id")


def for_window(store: DataFrame, label: str) -> DataFrame:
    """The stored scores of one label: symbol, timestamp, zscore_price, msg_id."""
    return store.filter(F.col("window") == F.lit(label)).select(
        "symbol", "timestamp", "zscore_price", "msg_id"
    )


def latest_snapshot(store: DataFrame) -> DataFrame:
    """Newest stored score per (symbol, window): symbol, window, timestamp, zscore_price,
    msg_id."""
    newest = F.max(F.struct("timestamp", "zscore_price", "msg_id")).alias("n")
    return store.groupBy("symbol", "window").agg(newest).select(
        "symbol", "window", "n.timestamp", "n.zscore_price", "n.msg_id"
    )


def snapshot_rows(rows: DataFrame) -> DataFrame:
    """Per (symbol, window) the row of the greatest timestamp, from the latest message for it, with
    its arrival order: what a snapshot keeps of stored rows, or of new ones and itself."""
    fields = ("timestamp", *ARRIVAL_ORDER, "msg_id", "zscore_price")
    newest = rows.groupBy("symbol", "window").agg(F.max(F.struct(*fields)).alias("n"))
    return newest.select("symbol", "window", *(F.col(f"n.{f}").alias(f) for f in fields))


def compaction_report(rows: DataFrame) -> DataFrame:
    """Stored rows that a compaction keeps and removes: window, stored_rows, kept_rows,
    removed_rows. Rows are counted per key first, so no label is gathered in one task."""
    keys = rows.groupBy(*STORE_KEY).agg(F.count("*").alias("n"))
    return keys.groupBy("window").agg(F.sum("n").alias("stored_rows"), F.count("*").alias("kept_rows")).select(
        "window", "stored_rows", "kept_rows", (F.col("stored_rows") - F.col("kept_rows")).alias("removed_rows")
    )
