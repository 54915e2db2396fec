"""Encoding jobs for the feed's topics, and writers that publish them to topic folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import lookahead as la
from tickstats.operators import wire
from tickstats.plans.reports import late_tick_corrections
from tickstats.plans.statistics import clean_ticks, moving_stats, zscores
from tickstats.sources import topics


def publish_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ticks as price-topic messages with microsecond UTC times."""
    return wire.encode_ticks(clean_ticks(spark, tables_dir))


def publish_moving_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving-statistics records as statistics-topic messages."""
    return wire.encode_stats(moving_stats(spark, tables_dir))


def publish_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score records as z-score-topic messages."""
    return wire.encode_zscores(zscores(spark, tables_dir))


def publish_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-to-higher and time-to-lower results as messages for their two topics."""
    return wire.encode_moves(la.time_to_move(clean_ticks(spark, tables_dir)))


def publish_moves_to(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write both move topics in one pass: folder/topic=price-higher, topic=price-lower."""
    topics.publish(publish_moves(spark, tables_dir), folder)


def publish_ticks_to(spark: SparkSession, tables_dir: str, folder: str) -> None:
    topics.write_topic(publish_ticks(spark, tables_dir), folder)


def publish_moving_stats_to(spark: SparkSession, tables_dir: str, folder: str) -> None:
    topics.write_topic(publish_moving_stats(spark, tables_dir), folder)


def publish_zscores_to(spark: SparkSession, tables_dir: str, folder: str) -> None:
    topics.write_topic(publish_zscores(spark, tables_dir), folder)


def publish_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics-topic messages for the boundaries at which a window was published without
    its late ticks: whole records, as they should have been."""
    affected = late_tick_corrections(spark, tables_dir).select("symbol", "timestamp").distinct()
    return wire.encode_stats(moving_stats(spark, tables_dir).join(affected, ["symbol", "timestamp"], "left_semi"))


def publish_corrections_to(spark: SparkSession, tables_dir: str, folder: str) -> None:
    topics.write_topic(publish_corrections(spark, tables_dir), folder)
