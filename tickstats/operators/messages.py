"""Decoding of the landed statistics and z-score topics.

A message is usable when its value is a JSON object with a string ``symbol``, an array
under the record's array field and a ``timestamp`` text in an accepted form. Unusable
messages are quarantined with the first failing reason: null_value, malformed, bad_symbol,
bad_timestamp, bad_array. Usable messages are flattened to one row per array element that
is an object with a string ``window``; repeats are kept (each message stands for itself)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import (
    is_json_object_text,
    is_json_string,
    json_type,
    parse_message_time,
    variant_field,
)
from tickstats.schemas import WINDOW_LABELS

STATS_FIELD = "stats"
ZSCORE_FIELD = "z_scores"


def classify_messages(messages: DataFrame, array_field: str) -> DataFrame:
    """Every message with symbol, timestamp, its array as VARIANT elements, and ``reason``
    (NULL when usable)."""
    parsed = messages.select(
        "msg_id",
        "topic_partition",
        "topic_offset",
        "arrival_time",
        "value",
        F.try_parse_json("value").alias("v"),
    )
    v = F.col("v")
    sym_v = variant_field(v, "symbol")
    ts_v = variant_field(v, "timestamp")
    arr_v = variant_field(v, array_field)
    ts_text = F.when(is_json_string(ts_v), F.try_variant_get(v, "$.timestamp", "string"))
    ts = parse_message_time(ts_text)
    is_array = F.coalesce(json_type(arr_v).startswith("ARRAY"), F.lit(False))
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~is_json_object_text(F.col("value"), v), "malformed")
        .when(~is_json_string(sym_v), "bad_symbol")
        .when(ts.isNull(), "bad_timestamp")
        .when(~is_array, "bad_array")
    )
    return parsed.select(
        "msg_id",
        "topic_partition",
        "topic_offset",
        "arrival_time",
        F.try_variant_get(v, "$.symbol", "string").alias("symbol"),
        ts.alias("timestamp"),
        F.try_variant_get(v, f"$.{array_field}", "array<variant>").alias("entries"),
        reason.alias("reason"),
    )


def message_rejects(messages: DataFrame, array_field: str, topic: str) -> DataFrame:
    """Quarantine rows: topic, msg_id, arrival_time, reason."""
    c = classify_messages(messages, array_field)
    return c.filter(F.col("reason").isNotNull()).select(
        F.lit(topic).alias("topic"), "msg_id", "arrival_time", "reason"
    )


def usable_messages(messages: DataFrame, array_field: str) -> DataFrame:
    return classify_messages(messages, array_field).filter(F.col("reason").isNull())


def latest_messages(usable: DataFrame) -> DataFrame:
    """The latest usable message per (symbol, timestamp) by (arrival_time, topic_partition,
    topic_offset). Groups hold the few republished copies of one record."""
    newest_first = Window.partitionBy("symbol", "timestamp").orderBy(
        F.col("arrival_time").desc(), F.col("topic_partition").desc(), F.col("topic_offset").desc()
    )
    return usable.withColumn("rank", F.row_number().over(newest_first)).filter(F.col("rank") == 1).drop("rank")


def explode_entries(usable: DataFrame) -> DataFrame:
    """One row per array element that is an object with a string window."""
    e = usable.select(
        "msg_id",
        "topic_partition",
        "topic_offset",
        "arrival_time",
        "symbol",
        "timestamp",
        F.posexplode("entries").alias("pos", "e"),
    )
    # A string "window" field can only be read from an object element.
    w = variant_field(F.col("e"), "window")
    return e.filter(is_json_string(w)).withColumn(
        "window", F.try_variant_get(F.col("e"), "$.window", "string")
    )


def stats_entries(usable: DataFrame, with_order: bool = False) -> DataFrame:
    """Flat statistics entries: msg_id, arrival_time, symbol, timestamp, window (as
    written), avg_price, std_price (NULL when absent or null)."""
    e = explode_entries(usable)
    cols = [
        "msg_id",
        "arrival_time",
        "symbol",
        "timestamp",
        "window",
        F.try_variant_get(F.col("e"), "$.avg_price", "double").alias("avg_price"),
        F.try_variant_get(F.col("e"), "$.std_price", "double").alias("std_price"),
    ]
    if with_order:
        cols += ["topic_partition", "topic_offset", "pos"]
    return e.select(*cols)


def zscore_entries(usable: DataFrame, with_order: bool = False) -> DataFrame:
    """Flat z-score entries: msg_id, arrival_time, symbol, timestamp, window (as written),
    zscore_price (NULL when absent or null)."""
    e = explode_entries(usable)
    cols = [
        "msg_id",
        "arrival_time",
        "symbol",
        "timestamp",
        "window",
        F.try_variant_get(F.col("e"), "$.zscore_price", "double").alias("zscore_price"),
    ]
    if with_order:
        cols += ["topic_partition", "topic_offset", "pos"]
    return e.select(*cols)


def decode_stats(messages: DataFrame, with_order: bool = False) -> DataFrame:
    return stats_entries(usable_messages(messages, STATS_FIELD), with_order)


def decode_zscores(messages: DataFrame, with_order: bool = False) -> DataFrame:
    return zscore_entries(usable_messages(messages, ZSCORE_FIELD), with_order)


def known_labels(df: DataFrame, labels=WINDOW_LABELS) -> DataFrame:
    """Keep entries whose label is exactly one of ``labels`` (case and spaces count)."""
    return df.filter(F.col("window").isin(list(labels)))


def latest_stats_entries(messages: DataFrame, labels=WINDOW_LABELS, whole_seconds: bool = False) -> DataFrame:
    """Statistics entries with a known label from the latest usable message of each
    (symbol, timestamp) record. With ``whole_seconds`` timestamps are first cut to the second,
    so messages of one second are versions of one record."""
    usable = usable_messages(messages, STATS_FIELD)
    if whole_seconds:
        usable = usable.withColumn("timestamp", F.date_trunc("second", "timestamp"))
    return known_labels(stats_entries(latest_messages(usable)), labels)


def stats_records(messages: DataFrame) -> DataFrame:
    """Usable statistics messages as records: symbol, timestamp, stats in the message's order."""
    stats = F.transform(
        "entries",
        lambda e: F.struct(
            F.try_variant_get(e, "$.window", "string").alias("window"),
            F.try_variant_get(e, "$.avg_price", "double").alias("avg_price"),
            F.try_variant_get(e, "$.std_price", "double").alias("std_price"),
        ),
    )
    return usable_messages(messages, STATS_FIELD).select("symbol", "timestamp", stats.alias("stats"))
