"""Jobs over the tick table: windowed statistics and boundary z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import market as mk
from tickstats.operators import ticks as tk
from tickstats.operators import windows as win
from tickstats.operators import zscores as zs
from tickstats.schemas import DEFAULT_WINDOWS
from tickstats.session import use_utc
from tickstats.sources.tables import read_ticks

# Window list of the custom-resolution job: lengths that are not multiples of each other.
CUSTOM_WINDOWS = (("10s", 10), ("45s", 45), ("2m", 120), ("1d", 86400))


def clean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tk.clean_ticks(read_ticks(spark, tables_dir))


def tumbling_stats(spark: SparkSession, tables_dir: str, seconds: int = 30) -> DataFrame:
    """Mean and sample deviation of price per symbol and tumbling window of one length."""
    return win.tumbling_stats(clean_ticks(spark, tables_dir), seconds)


def multi_window_stats(spark: SparkSession, tables_dir: str, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Tumbling statistics at all six resolutions at once, as flat labelled rows."""
    return win.multi_window_stats(clean_ticks(spark, tables_dir), windows)


def moving_stats(spark: SparkSession, tables_dir: str, windows=DEFAULT_WINDOWS) -> DataFrame:
    """One multi-resolution record per symbol and window end."""
    return win.moving_stats(clean_ticks(spark, tables_dir), windows)


def custom_window_stats(spark: SparkSession, tables_dir: str, windows=CUSTOM_WINDOWS) -> DataFrame:
    """Multi-resolution records for a caller-chosen list of (label, seconds)."""
    return win.moving_stats(clean_ticks(spark, tables_dir), windows)


def second_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per symbol and whole second."""
    return zs.second_prices(clean_ticks(spark, tables_dir))


def price_stats_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary-second prices paired with every statistic ending at that boundary."""
    return zs.price_stats_join(clean_ticks(spark, tables_dir))


def zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary z-score records, one array entry per window that just closed."""
    return zs.zscores(clean_ticks(spark, tables_dir))


def zscores_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary z-scores as flat rows."""
    return zs.zscores_flat(clean_ticks(spark, tables_dir))


def price_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close price per symbol and window at all six resolutions."""
    return win.price_candles(clean_ticks(spark, tables_dir))


def tick_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick scored against the last closed window of each length."""
    return zs.tick_zscores(clean_ticks(spark, tables_dir))


def dedup_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of every tick id, all columns unchanged."""
    use_utc(spark)
    return tk.dedup_ticks(read_ticks(spark, tables_dir))


def tick_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of tick messages that no statistic can use or that repeat a tick."""
    use_utc(spark)
    return tk.tick_quality(read_ticks(spark, tables_dir))


def order_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol 1-based position of each clean tick in (event_time, tick_id) order."""
    return tk.order_ticks(clean_ticks(spark, tables_dir))


def read_ticks_from_offsets(spark: SparkSession, tables_dir: str, starts: dict[int, int] | None = None) -> DataFrame:
    """Replay the tick topic from per-partition start offsets (default: each partition's
    median offset, rounded down)."""
    use_utc(spark)
    starts_df = None
    if starts is not None:
        starts_df = spark.createDataFrame(list(starts.items()), "topic_partition int, start bigint")
    return tk.read_from_offsets(read_ticks(spark, tables_dir), starts_df)


def read_ticks_from_offsets_to(spark: SparkSession, tables_dir: str, out_dir: str, starts: dict[int, int] | None = None) -> None:
    """Write the replayed messages and the last offset read per partition for the next run."""
    rows = read_ticks_from_offsets(spark, tables_dir, starts)
    rows.write.parquet(f"{out_dir.rstrip('/')}/messages")
    tk.last_offsets(spark.read.parquet(f"{out_dir.rstrip('/')}/messages")).write.parquet(
        f"{out_dir.rstrip('/')}/last_offsets"
    )


def dedup_ticks_to(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write the first arrival of every tick id to a table."""
    dedup_ticks(spark, tables_dir).write.parquet(folder)


def tick_quality_to(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write quarantined tick messages with their reasons to a table."""
    tick_quality(spark, tables_dir).write.parquet(folder)


def market_beta(spark: SparkSession, tables_dir: str, leader: str | None = None) -> DataFrame:
    """How strongly each symbol's price follows the leading symbol's, minute by minute."""
    return mk.market_beta(clean_ticks(spark, tables_dir), leader)
