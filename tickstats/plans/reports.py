"""Monitoring and tuning reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import analytics as an
from tickstats.operators import lookahead as la
from tickstats.operators import messages as msg
from tickstats.operators import ticks as tk
from tickstats.operators import windows as win
from tickstats.operators import zscores as zs
from tickstats.plans.statistics import clean_ticks
from tickstats.schemas import WINDOW_LABELS
from tickstats.session import use_utc
from tickstats.sources.tables import read_stats_messages, read_ticks, read_zscore_messages


def _ticks_with_arrival(spark, tables_dir):
    use_utc(spark)
    return tk.clean_ticks(read_ticks(spark, tables_dir), keep_arrival=True)


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delivery-delay quantiles per symbol, to size the lateness allowance."""
    return an.arrival_lag_quantiles(_ticks_with_arrival(spark, tables_dir))


def approx_zscore_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of defined z-scores per window label."""
    return an.zscore_quantiles(zs.zscores_flat(clean_ticks(spark, tables_dir)))


def approx_active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct symbols that ticked in each hour."""
    return an.active_symbols(clean_ticks(spark, tables_dir))


def approx_move_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of time to a higher and a lower price."""
    return an.move_time_quantiles(la.time_to_move(clean_ticks(spark, tables_dir)))


def message_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delay from window boundary to message arrival on both derived topics."""
    use_utc(spark)
    stats = msg.decode_stats(read_stats_messages(spark, tables_dir))
    scores = msg.decode_zscores(read_zscore_messages(spark, tables_dir))
    return an.message_delays(stats, scores, WINDOW_LABELS)


def zscore_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distribution of z-scores per symbol and window label."""
    return an.zscore_summary(zs.zscores_flat(clean_ticks(spark, tables_dir)))


def zscore_alerts(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Boundary prices three or more deviations from a just-closed window's mean."""
    return an.zscore_alerts(zs.zscores_flat(clean_ticks(spark, tables_dir)), k)


def top_zscores(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most extreme boundary scores per window label across all symbols."""
    return an.top_zscores(zs.zscores_flat(clean_ticks(spark, tables_dir)), k)


def zscore_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of closed windows that get a z-score, per symbol and window label."""
    t = clean_ticks(spark, tables_dir)
    return an.zscore_coverage(win.flat_window_stats(t), zs.boundary_prices(t))


def move_time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly summary per symbol of how fast prices move up or down."""
    return an.move_time_summary(la.time_to_move(clean_ticks(spark, tables_dir)))


def late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks the streaming statistics job leaves out of which windows, and why."""
    return an.late_ticks(_ticks_with_arrival(spark, tables_dir))


def watermark_drop_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks each window length would lose under several lateness allowances."""
    return an.watermark_drop_rates(_ticks_with_arrival(spark, tables_dir))


def tick_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and hour, tick count and the busiest 20-second bucket, to size the
    look-ahead buckets."""
    return an.tick_rate_profile(clean_ticks(spark, tables_dir))


def feed_gaps(spark: SparkSession, tables_dir: str, gap_seconds: float = 30.0) -> DataFrame:
    """Silent stretches in each symbol's feed, and the statistics windows they leave empty."""
    return tk.feed_gaps(clean_ticks(spark, tables_dir), gap_seconds)


def alert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how fast prices move after extreme scores, against ordinary ones."""
    t = clean_ticks(spark, tables_dir)
    return an.alert_outcomes(zs.zscores_flat(t), la.time_to_move(t))


def late_tick_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics windows published without their late ticks, with the corrected values."""
    return an.late_tick_corrections(_ticks_with_arrival(spark, tables_dir))
