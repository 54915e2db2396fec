"""Monitoring and tuning reports built on the core operators: delivery lag, lateness,
score distributions, coverage, alerts and extremes. Approximate quantiles use Spark's
``percentile_approx`` (a mergeable sketch, partial per task, with relative rank error
1/accuracy) and distinct counts use HyperLogLog++, so no group is ever gathered whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import MICROS, micros, window_end_micros
from tickstats.operators.windows import ordered_windows
from tickstats.schemas import DEFAULT_WINDOWS

ACCURACY = 10_000


def seconds_between(later, earlier):
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS))


def quantiles(col, qs):
    return F.percentile_approx(col, list(qs), ACCURACY)


def arrival_lag_quantiles(ticks_with_arrival: DataFrame) -> DataFrame:
    """Per symbol: ticks, lag_p50, lag_p90, lag_p99 of arrival_time - event_time (s)."""
    lag = seconds_between(F.col("arrival_time"), F.col("event_time"))
    agg = ticks_with_arrival.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"), quantiles(lag, (0.5, 0.9, 0.99)).alias("q")
    )
    return agg.select("symbol", "ticks", *[F.col("q")[i].alias(n) for i, n in enumerate(("lag_p50", "lag_p90", "lag_p99"))])


def zscore_quantiles(flat: DataFrame) -> DataFrame:
    """Per window label, over defined scores: scores, z_p01, z_p50, z_p99."""
    defined = flat.filter(F.col("zscore_price").isNotNull())
    agg = defined.groupBy("window").agg(
        F.count(F.lit(1)).alias("scores"), quantiles(F.col("zscore_price"), (0.01, 0.5, 0.99)).alias("q")
    )
    return agg.select("window", "scores", *[F.col("q")[i].alias(n) for i, n in enumerate(("z_p01", "z_p50", "z_p99"))])


def active_symbols(ticks: DataFrame) -> DataFrame:
    """Per UTC hour: ticks (exact) and symbols_approx (HyperLogLog++, ~1% error)."""
    return ticks.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.approx_count_distinct("symbol", 0.01).alias("symbols_approx"),
    )


def move_time_quantiles(moves: DataFrame) -> DataFrame:
    """Per symbol: count, median and 90th percentile of time to a higher and a lower
    price over the ticks where one was found."""
    hi = F.when(F.col("higher_found"), F.col("higher_window"))
    lo = F.when(F.col("lower_found"), F.col("lower_window"))
    agg = moves.groupBy("symbol").agg(
        F.count(hi).alias("higher_n"),
        quantiles(hi, (0.5, 0.9)).alias("hq"),
        F.count(lo).alias("lower_n"),
        quantiles(lo, (0.5, 0.9)).alias("lq"),
    )
    return agg.select(
        "symbol",
        "higher_n",
        F.col("hq")[0].alias("higher_p50"),
        F.col("hq")[1].alias("higher_p90"),
        "lower_n",
        F.col("lq")[0].alias("lower_p50"),
        F.col("lq")[1].alias("lower_p90"),
    )


def message_delays(stats_usable: DataFrame, zscore_usable: DataFrame, labels) -> DataFrame:
    """Per topic and window label: messages, delay_p50, delay_p99 of arrival_time minus
    the record's boundary (s); a message counts once per label it carries."""

    def per_label(entries: DataFrame, topic: str) -> DataFrame:
        e = entries.filter(F.col("window").isin(list(labels))).select(
            "msg_id", "window", "arrival_time", "timestamp"
        ).dropDuplicates(["msg_id", "window"])
        return e.select(
            F.lit(topic).alias("topic"), "window", seconds_between(F.col("arrival_time"), F.col("timestamp")).alias("delay")
        )

    both = per_label(stats_usable, "stats").unionByName(per_label(zscore_usable, "zscore"))
    agg = both.groupBy("topic", "window").agg(
        F.count(F.lit(1)).alias("messages"), quantiles(F.col("delay"), (0.5, 0.99)).alias("q")
    )
    return agg.select("topic", "window", "messages", F.col("q")[0].alias("delay_p50"), F.col("q")[1].alias("delay_p99"))


def zscore_summary(flat: DataFrame) -> DataFrame:
    """Per symbol, window label and UTC day: scored, undefined, mean_z, max_abs_z,
    beyond_3."""
    z = F.col("zscore_price")
    return flat.groupBy("symbol", "window", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(z.isNull(), 1)).alias("undefined"),
        F.avg(z).alias("mean_z"),
        F.max(F.abs(z)).alias("max_abs_z"),
        F.count(F.when(F.abs(z) >= 3, 1)).alias("beyond_3"),
    )


def zscore_alerts(flat: DataFrame, k: float = 3.0) -> DataFrame:
    """Defined scores with |z| >= k: symbol, timestamp, window, zscore_price, direction."""
    z = F.col("zscore_price")
    return flat.filter(z.isNotNull() & (F.abs(z) >= F.lit(float(k)))).select(
        "symbol", "timestamp", "window", z, F.when(z > 0, "up").otherwise("down").alias("direction")
    )


def top_zscores(flat: DataFrame, k: int = 10) -> DataFrame:
    """Per window label, the k most extreme defined scores by |z| desc, then symbol and
    timestamp: window, rank, symbol, timestamp, zscore_price. Spark applies the rank
    limit inside each input partition before the shuffle, so a label's rows are never
    sorted in one task."""
    z = F.col("zscore_price")
    order = Window.partitionBy("window").orderBy(F.abs(z).desc(), "symbol", "timestamp")
    ranked = flat.filter(z.isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("window", "rank", "symbol", "timestamp", z)


def zscore_coverage(flat_stats: DataFrame, boundary_prices: DataFrame) -> DataFrame:
    """Per symbol and window label with statistics: windows, scored, defined, coverage.
    A statistic is scored when its boundary second has a price."""
    j = flat_stats.join(boundary_prices.withColumn("has_price", F.lit(True)), ["symbol", "end_us"], "left")
    scored = F.col("has_price").isNotNull()
    defined = scored & F.col("std_price").isNotNull() & (F.col("std_price") != 0)
    agg = j.groupBy("symbol", "window").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(scored, 1)).alias("scored"),
        F.count(F.when(defined, 1)).alias("defined"),
    )
    return agg.withColumn("coverage", F.col("scored").cast("double") / F.col("windows"))


def move_time_summary(moves: DataFrame) -> DataFrame:
    """Per symbol and UTC hour: ticks, higher_found, lower_found, mean_higher and
    mean_lower over the found rows."""
    return moves.groupBy("symbol", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("higher_found"), 1)).alias("higher_found"),
        F.count(F.when(F.col("lower_found"), 1)).alias("lower_found"),
        F.avg(F.when(F.col("higher_found"), F.col("higher_window"))).alias("mean_higher"),
        F.avg(F.when(F.col("lower_found"), F.col("lower_window"))).alias("mean_lower"),
    )


def batch_high_marks(ticks_with_arrival: DataFrame, batch_seconds: int = 60) -> DataFrame:
    """The event-time high mark a streaming job has seen before each micro-batch, when
    micro-batches are the ``batch_seconds`` slices of arrival time: batch, w_us (NULL for
    the first batch). One row per batch, so this table is small at any data size."""
    batch_us = batch_seconds * MICROS
    per_batch = ticks_with_arrival.groupBy(
        (micros("arrival_time") - F.pmod(micros("arrival_time"), F.lit(batch_us))).alias("batch")
    ).agg(F.max(micros("event_time")).alias("max_us"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch", F.max("max_us").over(earlier).alias("w_us"))


def with_high_mark(ticks_with_arrival: DataFrame, batch_seconds: int = 60) -> DataFrame:
    batch_us = batch_seconds * MICROS
    t = ticks_with_arrival.withColumn(
        "batch", micros("arrival_time") - F.pmod(micros("arrival_time"), F.lit(batch_us))
    )
    return t.join(batch_high_marks(ticks_with_arrival, batch_seconds), "batch", "left")


def late_ticks(ticks_with_arrival: DataFrame, lateness_seconds: int = 10, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Ticks the streaming statistics job leaves out, per window label: tick_id, symbol,
    event_time, arrival_time, window, window_end. A tick is late for a window when that
    window ends at or before the high mark of earlier batches minus the lateness."""
    t = with_high_mark(ticks_with_arrival)
    specs = F.array(*[F.struct(F.lit(lbl).alias("window"), F.lit(sec * MICROS).alias("len_us")) for _, lbl, sec in ordered_windows(windows)])
    t = t.select("tick_id", "symbol", "event_time", "arrival_time", "w_us", F.inline(specs))
    end = window_end_micros(micros("event_time"), F.col("len_us"))
    late = end <= F.col("w_us") - F.lit(lateness_seconds * MICROS)
    return t.filter(late).select(
        "tick_id", "symbol", "event_time", "arrival_time", "window", F.timestamp_micros(end).alias("window_end")
    )


def watermark_drop_rates(ticks_with_arrival: DataFrame, latenesses=(0, 10, 30, 60, 300), windows=DEFAULT_WINDOWS) -> DataFrame:
    """Per lateness allowance and window label: late_ticks and ticks. A tick is late for a
    window when (high mark - window end) >= allowance, so one pass computes that slack
    per tick and label and counts it against every allowance."""
    t = with_high_mark(ticks_with_arrival)
    specs = F.array(*[F.struct(F.lit(lbl).alias("window"), F.lit(sec * MICROS).alias("len_us")) for _, lbl, sec in ordered_windows(windows)])
    t = t.select("w_us", "event_time", F.inline(specs))
    slack = F.col("w_us") - window_end_micros(micros("event_time"), F.col("len_us"))
    t = t.select("window", slack.alias("slack"))
    agg = t.groupBy("window").agg(
        F.count(F.lit(1)).alias("ticks"),
        *[F.count(F.when(F.col("slack") >= F.lit(int(lt) * MICROS), 1)).alias(f"late_{int(lt)}") for lt in latenesses],
    )
    per_l = F.array(*[F.struct(F.lit(int(lt)).alias("lateness_s"), F.col(f"late_{int(lt)}").alias("late_ticks")) for lt in latenesses])
    return agg.select("window", "ticks", F.inline(per_l)).select(
        "lateness_s", "window", F.col("late_ticks").cast("bigint"), "ticks"
    )


def tick_rate_profile(ticks: DataFrame, bucket_seconds: int = 20) -> DataFrame:
    """Per symbol and UTC hour: ticks, active_buckets (buckets of ``bucket_seconds`` with a
    tick) and max_bucket_ticks (ticks in the busiest one). The busiest bucket is what a
    look-ahead group holds, so this table tells where a shorter bucket length is needed."""
    bucket_us = int(bucket_seconds) * MICROS
    us = micros("event_time")
    per_bucket = ticks.groupBy(
        "symbol",
        F.date_trunc("hour", "event_time").alias("hour"),
        F.floor(us / F.lit(bucket_us)).alias("bucket"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_bucket.groupBy("symbol", "hour").agg(
        F.sum("n").alias("ticks"),
        F.count(F.lit(1)).alias("active_buckets"),
        F.max("n").alias("max_bucket_ticks"),
    )


def alert_outcomes(flat: DataFrame, moves: DataFrame, k: float = 3.0, tolerance: float = 1e-6) -> DataFrame:
    """What followed extreme scores, next to ordinary ones: window, alert ('up' from ``k`` on,
    'down' from -``k`` on, else 'none'), scores, higher_found, lower_found, mean_higher,
    mean_lower. ``moves`` holds the time-to-move rows; the first tick of the second that was
    scored stands for the score."""
    us = micros("timestamp")
    outcome = F.struct(us.alias("us"), "tick_id", "higher_found", "higher_window", "lower_found", "lower_window")
    entries = moves.groupBy("symbol", F.timestamp_micros(us - F.pmod(us, F.lit(MICROS))).alias("timestamp")).agg(
        F.min(outcome).alias("entry")
    )
    z, limit = F.col("zscore_price"), F.lit(k - tolerance)
    alert = F.when(z >= limit, "up").when(z <= -limit, "down").otherwise("none").alias("alert")
    higher, lower = F.col("entry.higher_found"), F.col("entry.lower_found")
    return flat.filter(z.isNotNull()).join(entries, ["symbol", "timestamp"]).groupBy("window", alert).agg(
        F.count("*").alias("scores"),
        F.count_if(higher).alias("higher_found"),
        F.count_if(lower).alias("lower_found"),
        F.avg(F.when(higher, F.col("entry.higher_window"))).alias("mean_higher"),
        F.avg(F.when(lower, F.col("entry.lower_window"))).alias("mean_lower"),
    )


def late_tick_corrections(ticks_with_arrival: DataFrame, lateness_seconds: int = 10, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Windows that the streaming statistics job published without their late ticks, as
    published and as they should be: symbol, timestamp, window, ticks, late_ticks,
    live_avg_price, live_std_price, avg_price, std_price. One aggregation, combined before
    the shuffle, computes both versions."""
    specs = F.array(*[F.struct(F.lit(lbl).alias("window"), F.lit(sec * MICROS).alias("len_us")) for _, lbl, sec in ordered_windows(windows)])
    t = with_high_mark(ticks_with_arrival).select("symbol", "price", "event_time", "w_us", F.inline(specs))
    t = t.withColumn("end_us", window_end_micros(micros("event_time"), F.col("len_us")))
    late = F.coalesce(F.col("end_us") <= F.col("w_us") - F.lit(lateness_seconds * MICROS), F.lit(False))
    in_time = F.when(~late, F.col("price"))
    return t.groupBy("symbol", F.timestamp_micros("end_us").alias("timestamp"), "window").agg(
        F.count("*").alias("ticks"),
        F.count_if(late).alias("late_ticks"),
        F.avg(in_time).alias("live_avg_price"),
        F.stddev_samp(in_time).alias("live_std_price"),
        F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("std_price"),
    ).filter("late_ticks > 0")
