"""Tick hygiene: first-arrival deduplication, the clean tick view every statistic uses,
the quarantine of unusable or repeated messages, and per-symbol event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import MICROS, micros

ARRIVAL_ORDER = ("arrival_time", "topic_partition", "topic_offset")
TICK_COLUMNS = ("tick_id", "symbol", "price", "event_time", "arrival_time", "topic_partition", "topic_offset")


def first_arrivals(ticks: DataFrame) -> DataFrame:
    """One row per tick_id: the row that reached the topic first, by (arrival_time,
    topic_partition, topic_offset), with all columns unchanged.

    A ``min`` over a struct led by the arrival order is an ordinary aggregate, so Spark
    combines map-side before the shuffle on tick_id and no group is ever materialised."""
    first = F.min(
        F.struct(*[F.col(c) for c in ARRIVAL_ORDER], "symbol", "price", "event_time")
    ).alias("first")
    return ticks.groupBy("tick_id").agg(first).select(
        "tick_id",
        "first.symbol",
        "first.price",
        "first.event_time",
        "first.arrival_time",
        "first.topic_partition",
        "first.topic_offset",
    )


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """Drop redelivered and replayed messages, keeping the first arrival of each tick id.
    Rows with NULL symbol, price or event time are kept; the result is idempotent."""
    return first_arrivals(ticks.select(*TICK_COLUMNS))


def usable(ticks: DataFrame) -> DataFrame:
    """Rows a statistic can use: symbol, price and event time all present."""
    return ticks.filter(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("event_time").isNotNull()
    )


def clean_ticks(ticks: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The tick view of the statistics, z-score and look-ahead jobs: usable rows, one per
    tick_id (its earliest usable arrival). Symbols are kept exactly as stored."""
    cols = ["tick_id", "symbol", "price", "event_time"]
    if keep_arrival:
        cols.append("arrival_time")
    return first_arrivals(usable(ticks).select(*TICK_COLUMNS)).select(*cols)


def tick_quality(ticks: DataFrame) -> DataFrame:
    """Quarantine of tick messages: one row per distinct (topic_partition, topic_offset)
    that fails a check, with the first failing reason in the order null_symbol,
    null_event_time, null_price, repeat (an earlier message has the same tick_id)."""
    messages = ticks.select(*TICK_COLUMNS).dropDuplicates(["topic_partition", "topic_offset"])
    earlier = Window.partitionBy("tick_id").orderBy(*ARRIVAL_ORDER)
    ranked = messages.withColumn("position", F.row_number().over(earlier))
    reason = (
        F.when(F.col("symbol").isNull(), "null_symbol")
        .when(F.col("event_time").isNull(), "null_event_time")
        .when(F.col("price").isNull(), "null_price")
        .when(F.col("position") > 1, "repeat")
    )
    return (
        ranked.select("topic_partition", "topic_offset", "tick_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def order_ticks(ticks: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Number each symbol's clean ticks 1..n in (event_time, tick_id) order.

    A window over the whole symbol would sort a busy symbol in one task. Instead ticks are
    numbered inside (symbol, time bucket) groups, and each bucket's offset is the running
    count of the symbol's earlier buckets, computed over the small per-bucket count table."""
    bucket_us = bucket_seconds * MICROS
    t = ticks.withColumn("bucket", F.floor(micros("event_time") / F.lit(bucket_us)))
    in_bucket = Window.partitionBy("symbol", "bucket").orderBy("event_time", "tick_id")
    numbered = t.withColumn("pos", F.row_number().over(in_bucket))
    counts = t.groupBy("symbol", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("symbol").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "symbol", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    return numbered.join(offsets, ["symbol", "bucket"]).select(
        "tick_id",
        "symbol",
        "event_time",
        "price",
        (F.col("offset") + F.col("pos")).cast("bigint").alias("seq"),
    )


def distinct_messages(ticks: DataFrame) -> DataFrame:
    """One row per (topic_partition, topic_offset): rows repeating a message count once."""
    return ticks.select(*TICK_COLUMNS).dropDuplicates(["topic_partition", "topic_offset"])


def median_offsets(messages: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Exact median topic_offset per partition, rounded down: topic_partition, start.

    Offsets are unique within a partition, so a block of ``block`` consecutive offsets
    holds at most that many messages. Counting per block, a running count over the small
    block table finds the block of each median rank, and only those blocks are ranked: no
    partition's offsets are ever gathered in one task."""
    b = messages.select(
        "topic_partition", "topic_offset", F.floor(F.col("topic_offset") / F.lit(block)).alias("block")
    )
    counts = b.groupBy("topic_partition", "block").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("topic_partition").orderBy("block")
    counts = counts.select(
        "topic_partition",
        "block",
        "n",
        (F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("topic_partition")).alias("total"),
    )
    ranks = counts.select(
        "topic_partition",
        "block",
        "before",
        F.explode(
            F.array_distinct(
                F.array(((F.col("total") + 1) / 2).cast("bigint"), (F.col("total") / 2).cast("bigint") + 1)
            )
        ).alias("rank"),
    ).filter((F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("n")))
    wanted = ranks.select("topic_partition", "block").distinct()
    in_blocks = b.join(F.broadcast(wanted), ["topic_partition", "block"], "left_semi")
    positioned = in_blocks.withColumn(
        "pos", F.row_number().over(Window.partitionBy("topic_partition", "block").orderBy("topic_offset"))
    )
    picked = positioned.join(
        ranks.select("topic_partition", "block", (F.col("rank") - F.col("before")).alias("pos")),
        ["topic_partition", "block", "pos"],
    )
    return picked.groupBy("topic_partition").agg(
        F.floor((F.min("topic_offset") + F.max("topic_offset")) / 2).cast("bigint").alias("start")
    )


def read_from_offsets(ticks: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Messages at or after their partition's start offset, all columns unchanged, exact
    repeats kept once, no validation. ``starts`` holds (topic_partition, start); partitions
    it does not list start at their smallest offset. Default: each partition's median."""
    messages = distinct_messages(ticks)
    if starts is None:
        starts = median_offsets(messages)
    joined = messages.join(F.broadcast(starts.select("topic_partition", "start")), "topic_partition", "left")
    return joined.filter(F.col("start").isNull() | (F.col("topic_offset") >= F.col("start"))).select(*TICK_COLUMNS)


def last_offsets(read: DataFrame) -> DataFrame:
    """The last offset read per partition, to start the next run after it."""
    return read.groupBy("topic_partition").agg(F.max("topic_offset").alias("last_offset"))


def feed_gaps(ticks: DataFrame, gap_seconds: float = 30.0, window_seconds: int = 30) -> DataFrame:
    """Silent stretches longer than ``gap_seconds`` between a symbol's consecutive ticks:
    symbol, gap_start, gap_end, gap_s, empty_windows (whole windows of ``window_seconds``
    between those of the two ticks).

    Two ticks of one bucket as long as the gap are never that far apart, so only each
    bucket's first and last tick time are put in order, however busy the symbol is."""
    gap_us, window_us = int(round(gap_seconds * MICROS)), F.lit(window_seconds * MICROS)
    us = micros("event_time")
    buckets = ticks.groupBy("symbol", F.floor(us / F.lit(gap_us)).alias("bucket")).agg(
        F.min(us).alias("first_us"), F.max(us).alias("last_us")
    )
    following = F.lead("first_us").over(Window.partitionBy("symbol").orderBy("bucket"))
    gaps = buckets.withColumn("next_us", following).filter(F.col("next_us") - F.col("last_us") > gap_us)
    between = F.floor(F.col("next_us") / window_us) - F.floor(F.col("last_us") / window_us) - 1
    return gaps.select(
        "symbol",
        F.timestamp_micros("last_us").alias("gap_start"),
        F.timestamp_micros("next_us").alias("gap_end"),
        ((F.col("next_us") - F.col("last_us")) / F.lit(float(MICROS))).alias("gap_s"),
        F.greatest(between, F.lit(0)).cast("bigint").alias("empty_windows"),
    )
