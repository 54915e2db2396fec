"""Declared schemas of the landed tables and of the records the jobs exchange."""

from pyspark.sql import types as T

# Window labels and lengths in seconds of the six tumbling resolutions.
DEFAULT_WINDOWS = (
    ("30s", 30),
    ("1m", 60),
    ("5m", 300),
    ("15m", 900),
    ("30m", 1800),
    ("1h", 3600),
)

WINDOW_LABELS = tuple(label for label, _ in DEFAULT_WINDOWS)

TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
    ]
)

QUOTE_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("poller", T.StringType()),
        T.StructField("request_symbol", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Landed topic messages (statistics and z-score topics share this layout).
MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

STREAM_PROGRESS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Symbol of the ticks that only tell the time: a feed writes one per micro-batch, so the jobs
# after it go on closing windows while no symbol trades. Their results leave it out.
CLOCK_SYMBOL = "~clock"

TABLE_SCHEMAS = {
    "ticks": TICKS,
    "quote_fetches": QUOTE_FETCHES,
    "stats_messages": MESSAGES,
    "zscore_messages": MESSAGES,
    "stream_progress": STREAM_PROGRESS,
}

STATS_ENTRY = T.StructType(
    [
        T.StructField("window", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("std_price", T.DoubleType()),
    ]
)

ZSCORE_ENTRY = T.StructType(
    [
        T.StructField("window", T.StringType()),
        T.StructField("zscore_price", T.DoubleType()),
    ]
)

# A clean tick as the statistics and look-ahead operators consume it.
CLEAN_TICK_FIELDS = ("tick_id", "symbol", "price", "event_time")
TICK = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)
