"""Tumbling-window statistics at one or several resolutions.

Windows are half-open [end - length, end), aligned to the Unix epoch, so a tick on a
boundary belongs to the later window. Statistics are the mean and the sample standard
deviation of price (NULL for a single tick, 0 for equal prices).

Several resolutions share one pass over the ticks: ticks are first reduced to partial
aggregates (count, mean, sum of squared deviations) per symbol and base bucket, the
greatest common divisor of the lengths (30 s for the six defaults). Each window is a whole
number of base buckets, so every resolution is then rolled up from the small partial table
with the exact pairwise merge of means and squared deviations. The scan, the map-side
combine and the only large shuffle happen once, whatever the number of resolutions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import MICROS, base_seconds, micros, window_end_micros
from tickstats.schemas import DEFAULT_WINDOWS


def ordered_windows(windows=DEFAULT_WINDOWS) -> list[tuple[int, str, int]]:
    """(position, label, seconds), ordered by length, then label."""
    ordered = sorted(((str(lbl), int(sec)) for lbl, sec in windows), key=lambda w: (w[1], w[0]))
    return [(i, lbl, sec) for i, (lbl, sec) in enumerate(ordered)]


def window_specs(windows=DEFAULT_WINDOWS) -> Column:
    """The window list as a literal array of (ord, window, len_us) structs."""
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("ord"),
                F.lit(lbl).alias("window"),
                F.lit(sec * MICROS).cast("bigint").alias("len_us"),
            )
            for i, lbl, sec in ordered_windows(windows)
        ]
    )


def sample_std(n: Column, m2: Column) -> Column:
    return F.when(n > 1, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)))


def bucket_partials(ticks: DataFrame, base_s: int) -> DataFrame:
    """Count, mean and sum of squared deviations of price per symbol and base bucket."""
    base_us = base_s * MICROS
    return ticks.groupBy(
        "symbol", F.floor(micros("event_time") / F.lit(base_us)).alias("bucket")
    ).agg(
        F.count("price").alias("n"),
        F.avg("price").alias("mean"),
        (F.var_pop("price") * F.count("price")).alias("m2"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )


def flat_window_stats(ticks: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """One row per symbol, window length and window holding a tick:
    symbol, ord, window, len_us, end_us, n, avg_price, std_price."""
    base_s = base_seconds(windows)
    base_us = base_s * MICROS
    parts = bucket_partials(ticks, base_s).select(
        "symbol", "bucket", "n", "mean", "m2", "low", "high", F.inline(window_specs(windows))
    )
    parts = parts.withColumn(
        "end_us", window_end_micros(F.col("bucket") * F.lit(base_us), F.col("len_us"))
    )
    group = Window.partitionBy("symbol", "ord", "end_us")
    parts = parts.withColumn(
        "wmean", F.sum(F.col("n") * F.col("mean")).over(group) / F.sum("n").over(group)
    )
    dev = F.col("n") * (F.col("mean") - F.col("wmean")) * (F.col("mean") - F.col("wmean"))
    # window and len_us are fixed by ord, and wmean by the group, so they are carried as
    # keys and a max: all-numeric buffers keep this a hash aggregate on the same partitioning.
    merged = parts.groupBy("symbol", "ord", "end_us", "window", "len_us").agg(
        F.sum("n").alias("n"),
        F.max("wmean").alias("avg_price"),
        (F.sum("m2") + F.sum(dev)).alias("m2"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    # Bucket means of equal prices can differ in the last digit; the price itself is exact.
    equal = F.col("low") == F.col("high")
    merged = merged.withColumn("avg_price", F.when(equal, F.col("low")).otherwise(F.col("avg_price")))
    merged = merged.withColumn("m2", F.when(equal, F.lit(0.0)).otherwise(F.col("m2")))
    return merged.select(
        "symbol",
        "ord",
        "window",
        "len_us",
        "end_us",
        "n",
        "avg_price",
        sample_std(F.col("n"), F.col("m2")).alias("std_price"),
    )


def multi_window_stats(ticks: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Flat labelled statistics at every resolution: symbol, window, window_start,
    window_end, avg_price, std_price."""
    flat = flat_window_stats(ticks, windows)
    return flat.select(
        "symbol",
        "window",
        F.timestamp_micros(F.col("end_us") - F.col("len_us")).alias("window_start"),
        F.timestamp_micros("end_us").alias("window_end"),
        "avg_price",
        "std_price",
    )


def nest_stats(flat: DataFrame) -> DataFrame:
    """Gather the windows that share an end into one record per symbol and end, entries
    ordered by length then label. A record holds at most one entry per window length."""
    entries = F.sort_array(F.collect_list(F.struct("ord", "window", "avg_price", "std_price")))
    return flat.groupBy("symbol", "end_us").agg(entries.alias("entries")).select(
        "symbol",
        "end_us",
        F.transform(
            "entries",
            lambda e: F.struct(
                e["window"].alias("window"),
                e["avg_price"].alias("avg_price"),
                e["std_price"].alias("std_price"),
            ),
        ).alias("stats"),
    )


def moving_stats_records(ticks: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Multi-resolution records keyed by (symbol, end_us), for joins on the boundary."""
    return nest_stats(flat_window_stats(ticks, windows))


def moving_stats(ticks: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """One record per symbol and time T that ends at least one window holding a tick:
    symbol, timestamp = T, stats = [(window, avg_price, std_price), ...] by length."""
    return moving_stats_records(ticks, windows).select(
        "symbol", F.timestamp_micros("end_us").alias("timestamp"), "stats"
    )


def tumbling_stats(ticks: DataFrame, seconds: int = 30) -> DataFrame:
    """Statistics per symbol and tumbling window of one length: symbol, window_start,
    window_end, avg_price, std_price."""
    length = int(seconds) * MICROS
    end = window_end_micros(micros("event_time"), length)
    agg = ticks.groupBy("symbol", end.alias("end_us")).agg(
        F.avg("price").alias("avg_price"), F.stddev_samp("price").alias("std_price")
    )
    return agg.select(
        "symbol",
        F.timestamp_micros(F.col("end_us") - F.lit(length)).alias("window_start"),
        F.timestamp_micros("end_us").alias("window_end"),
        "avg_price",
        "std_price",
    )


def price_candles(ticks: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Open, high, low and close price of every window holding a tick: symbol, window,
    window_start, window_end, open, high, low, close, ticks. First and last follow
    (event_time, tick_id). Ticks are read once, into one candle per base bucket; longer
    windows are built from those."""
    base_us = base_seconds(windows) * MICROS
    us = micros("event_time")
    order = F.struct(us, "tick_id")
    small = ticks.groupBy("symbol", F.floor(us / F.lit(base_us)).alias("bucket")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count("*").alias("ticks"),
    )
    parts = small.select("*", F.inline(window_specs(windows)))
    end = window_end_micros(F.col("bucket") * F.lit(base_us), F.col("len_us")).alias("end_us")
    merged = parts.groupBy("symbol", "window", "len_us", end).agg(
        F.min_by("open", "bucket").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bucket").alias("close"),
        F.sum("ticks").alias("ticks"),
    )
    return merged.select(
        "symbol",
        "window",
        F.timestamp_micros(F.col("end_us") - F.col("len_us")).alias("window_start"),
        F.timestamp_micros("end_us").alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        "ticks",
    )
