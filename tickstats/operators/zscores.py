"""Boundary z-scores: the mean price in the first second after a window boundary T,
scored against every window that ends at T (statistics over [T - length, T), so the score
is out of sample). A boundary with no tick in [T, T + 1 s) gives no record; an undefined
score (deviation NULL or 0) stays as a NULL entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import MICROS, base_seconds, micros, zscore
from tickstats.operators.windows import flat_window_stats, moving_stats_records, ordered_windows, window_specs
from tickstats.schemas import DEFAULT_WINDOWS


def second_prices(ticks: DataFrame) -> DataFrame:
    """Mean price per symbol and whole second: symbol, second, price."""
    sec = F.floor(micros("event_time") / F.lit(MICROS)) * F.lit(MICROS)
    return (
        ticks.groupBy("symbol", sec.alias("sec_us"))
        .agg(F.avg("price").alias("price"))
        .select("symbol", F.timestamp_micros("sec_us").alias("second"), "price")
    )


def second_price_keys(ticks: DataFrame) -> DataFrame:
    """Mean price over [T, T + 1 s) for every whole second T with a tick, keyed by
    (symbol, end_us) for joins with records whose boundary can be any second."""
    us = micros("event_time")
    return ticks.groupBy("symbol", (us - F.pmod(us, F.lit(MICROS))).alias("end_us")).agg(
        F.avg("price").alias("price")
    )


def boundary_prices(ticks: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Mean price over [T, T + 1 s) for the seconds T that can end a window.

    Only ticks in the first second of a base bucket are read into the aggregate, so the
    join input is a fraction of the second-price table. Keyed by (symbol, end_us) so it
    lines up with the statistics records without renaming."""
    base_us = base_seconds(windows) * MICROS
    us = micros("event_time")
    first_second = ticks.filter(F.pmod(us, F.lit(base_us)) < F.lit(MICROS))
    return first_second.groupBy(
        "symbol", (us - F.pmod(us, F.lit(MICROS))).alias("end_us")
    ).agg(F.avg("price").alias("price"))


def price_stats_pairs(ticks: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Each boundary price paired with every window statistic ending at that boundary:
    symbol, end_us, ord, price, window, avg_price, std_price (exact match, not nearest)."""
    flat = flat_window_stats(ticks, windows)
    prices = boundary_prices(ticks, windows)
    return flat.join(prices, ["symbol", "end_us"]).select(
        "symbol", "end_us", "ord", "price", "window", "avg_price", "std_price"
    )


def price_stats_join(ticks: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    return price_stats_pairs(ticks, windows).select(
        "symbol",
        F.timestamp_micros("end_us").alias("timestamp"),
        "price",
        "window",
        "avg_price",
        "std_price",
    )


def zscores_flat(ticks: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """One row per symbol, boundary and window label: symbol, timestamp, window,
    zscore_price (NULL rows stay)."""
    pairs = price_stats_pairs(ticks, windows)
    return pairs.select(
        "symbol",
        F.timestamp_micros("end_us").alias("timestamp"),
        "window",
        zscore(F.col("price"), F.col("avg_price"), F.col("std_price")).alias("zscore_price"),
    )


def score_records(records: DataFrame, prices: DataFrame) -> DataFrame:
    """Join statistics records (symbol, end_us, stats) with boundary prices (symbol, end_us,
    price) and score every entry in place, keeping the entry order."""
    joined = records.filter(F.size("stats") > 0).join(prices, ["symbol", "end_us"])
    return joined.select(
        "symbol",
        F.timestamp_micros("end_us").alias("timestamp"),
        F.transform(
            "stats",
            lambda e: F.struct(
                e["window"].alias("window"),
                zscore(F.col("price"), e["avg_price"], e["std_price"]).alias("zscore_price"),
            ),
        ).alias("z_scores"),
    )


def zscores(ticks: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """One record per symbol and boundary T with statistics and a tick in [T, T + 1 s):
    symbol, timestamp, z_scores = [(window, zscore_price), ...] in the statistics order."""
    return score_records(moving_stats_records(ticks, windows), boundary_prices(ticks, windows))


def label_order(windows=DEFAULT_WINDOWS):
    """Column giving the position of a label in length order (NULL for unknown labels)."""
    mapping = F.create_map(
        *[x for i, lbl, _ in ordered_windows(windows) for x in (F.lit(lbl), F.lit(i))]
    )
    return lambda label: mapping[label]


def zscores_from_feed(ticks: DataFrame, feed_entries: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Score boundary prices against landed statistics entries (symbol, timestamp, window,
    avg_price, std_price), ordered by window length: symbol, timestamp, z_scores."""
    order = label_order(windows)
    entries = feed_entries.select(
        "symbol",
        micros("timestamp").alias("end_us"),
        order(F.col("window")).alias("ord"),
        "window",
        "avg_price",
        "std_price",
    )
    prices = second_price_keys(ticks)
    scored = entries.join(prices, ["symbol", "end_us"]).select(
        "symbol",
        "end_us",
        F.struct(
            "ord",
            "window",
            zscore(F.col("price"), F.col("avg_price"), F.col("std_price")).alias("zscore_price"),
        ).alias("e"),
    )
    nested = scored.groupBy("symbol", "end_us").agg(F.sort_array(F.collect_list("e")).alias("es"))
    return nested.select(
        "symbol",
        F.timestamp_micros("end_us").alias("timestamp"),
        F.transform(
            "es", lambda e: F.struct(e["window"].alias("window"), e["zscore_price"].alias("zscore_price"))
        ).alias("z_scores"),
    )


def tick_zscores(ticks: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Every tick scored against the last closed window of each length: tick_id, symbol,
    timestamp, price, z_scores = [(window, zscore_price), ...] by length. A window without a
    tick gives no entry, and an undefined score stays as a NULL entry.

    Ticks of one base bucket share their closed windows, so the statistics are gathered once
    per symbol and bucket and each tick meets one row."""
    base_us = base_seconds(windows) * MICROS
    bucket = F.floor(micros("event_time") / F.lit(base_us)).alias("bucket")
    start = F.col("bucket") * F.lit(base_us)
    closed = ticks.select("symbol", bucket).distinct().select("symbol", "bucket", F.inline(window_specs(windows)))
    closed = closed.select("symbol", "bucket", "ord", (start - F.pmod(start, F.col("len_us"))).alias("end_us"))
    entry = F.struct("ord", "window", "avg_price", "std_price")
    records = (
        closed.join(flat_window_stats(ticks, windows), ["symbol", "ord", "end_us"])
        .groupBy("symbol", "bucket")
        .agg(F.sort_array(F.collect_list(entry)).alias("stats"))
    )
    scored = F.transform(
        "stats",
        lambda e: F.struct(
            e["window"].alias("window"),
            zscore(F.col("price"), e["avg_price"], e["std_price"]).alias("zscore_price"),
        ),
    )
    joined = ticks.select("tick_id", "symbol", "event_time", "price", bucket).join(records, ["symbol", "bucket"], "left")
    return joined.select(
        "tick_id", "symbol", F.col("event_time").alias("timestamp"), "price", F.coalesce(scored, F.array()).alias("z_scores")
    )
