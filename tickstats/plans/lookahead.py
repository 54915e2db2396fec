"""Jobs over the tick table: time to the next higher and lower price."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import lookahead as la
from tickstats.operators import next_move as nm
from tickstats.plans.statistics import clean_ticks
from tickstats.session import checkpoint_root


def time_to_move(spark: SparkSession, tables_dir: str, horizon_seconds: float = 20.0) -> DataFrame:
    """Seconds until the same symbol trades strictly higher and strictly lower (<= 20 s)."""
    return la.time_to_move(clean_ticks(spark, tables_dir), horizon_seconds)


def time_to_higher(spark: SparkSession, tables_dir: str, horizon_seconds: float = 20.0) -> DataFrame:
    """Seconds until the same symbol first trades strictly higher, within a chosen horizon."""
    return la.time_to_higher(clean_ticks(spark, tables_dir), horizon_seconds)


def time_to_lower(spark: SparkSession, tables_dir: str, horizon_seconds: float = 20.0) -> DataFrame:
    """Seconds until the same symbol first trades strictly lower, within a chosen horizon."""
    return la.time_to_lower(clean_ticks(spark, tables_dir), horizon_seconds)


def split_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-to-move results as one row per tick and direction."""
    return la.split_moves(time_to_move(spark, tables_dir))


def move_horizon_sweep(spark: SparkSession, tables_dir: str, horizons=(1, 5, 20, 60)) -> DataFrame:
    """How often each symbol moves up or down within several horizons."""
    return la.horizon_sweep(clean_ticks(spark, tables_dir), horizons)


def next_move_model(spark: SparkSession, tables_dir: str, split_us: int | None = None, path: str | None = None) -> DataFrame:
    """Learn from the ticks before the split time whether a price next moves up, save the model
    at ``path`` (default: a new folder below the checkpoints) and score the later ticks with it.

    Clean ticks are stored once below the checkpoints, since finding the first arrival of each tick
    moves the whole table, and three steps read them."""
    folder = f"{checkpoint_root(spark)}/next-move-{uuid.uuid4().hex}"
    clean = clean_ticks(spark, tables_dir)
    clean.write.option("compression", "zstd").parquet(f"{folder}/ticks")
    ticks = spark.read.schema(clean.schema).parquet(f"{folder}/ticks")
    if split_us is None:
        split_us = nm.split_time(ticks)
    path = path or f"{folder}/model"
    nm.fit_next_move(spark, ticks, split_us).coalesce(1).write.parquet(path)
    return nm.score_next_move(ticks, spark.read.parquet(path), split_us)
