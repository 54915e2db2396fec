"""Candles, gaps, tick scores and alert outcomes on a few made-up ticks with known answers."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tickstats.operators import analytics, ticks, windows, zscores
from tickstats.sources import store


@pytest.fixture(scope="module")
def few(spark):
    # tick_id, symbol, price, seconds after midnight
    rows = [(1, "A", 10.0, 0.0), (3, "A", 12.0, 10.0), (2, "A", 11.0, 10.0), (4, "A", 14.0, 30.0), (5, "A", 9.0, 150.0), (6, "B", 0.1, 29.0), (7, "B", 0.1, 59.0)]
    made = spark.createDataFrame(rows, "tick_id long, symbol string, price double, s double")
    return made.withColumn("event_time", F.timestamp_micros((F.col("s") * 1_000_000).cast("long") + 1_767_225_600_000_000)).drop("s")


def test_candles_open_and_close_by_time_then_id(few):
    rows = {(r.symbol, r.window, r.window_start.minute * 60 + r.window_start.second): r[4:] for r in windows.price_candles(few).collect()}
    assert rows["A", "30s", 0] == (10.0, 12.0, 10.0, 12.0, 3)
    assert rows["A", "1m", 0] == (10.0, 14.0, 10.0, 14.0, 4)
    assert rows["A", "5m", 0] == (10.0, 14.0, 9.0, 9.0, 5)
    assert ("A", "1m", 60) not in rows


def test_gaps_are_longer_than_the_limit(few):
    found = [(r.symbol, r.gap_s, r.empty_windows) for r in ticks.feed_gaps(few).collect()]
    assert found == [("A", 120.0, 3)]  # B's ticks lie exactly 30 s apart
    assert {(r.symbol, r.gap_s, r.empty_windows) for r in ticks.feed_gaps(few, 15).collect()} == {("A", 20.0, 0), ("A", 120.0, 3), ("B", 30.0, 0)}


def test_ticks_are_scored_against_closed_windows(few):
    found = {r.tick_id: [(e.window, e.zscore_price) for e in r.z_scores] for r in zscores.tick_zscores(few).collect()}
    assert found[1] == [] and found[5] == []
    assert found[4] == [("30s", pytest.approx(3.0))]
    assert found[7] == [("30s", None)]


def test_tick_scores_average_to_the_boundary_scores(spark, small):
    from tickstats.plans import statistics

    clean = statistics.clean_ticks(spark, small)
    second = F.date_trunc("second", "timestamp").alias("timestamp")
    each = zscores.tick_zscores(clean).select("symbol", second, F.inline("z_scores"))
    means = each.groupBy("symbol", "timestamp", "window").agg(F.avg("zscore_price").alias("mean"))
    joined = zscores.zscores_flat(clean).join(means, ["symbol", "timestamp", "window"], "left").where("zscore_price IS NOT NULL")
    assert joined.count() > 0
    assert joined.where("mean IS NULL OR abs(mean - zscore_price) > 1e-6").count() == 0


def test_outcomes_follow_the_first_tick_of_the_second(spark):
    scores = spark.sql("SELECT 'A' symbol, timestamp'2026-01-01 00:01:00' timestamp, w window, z zscore_price FROM VALUES ('30s', 3D), ('1m', -2.9D), ('5m', NULL) t(w, z)")
    moves = spark.sql("""SELECT id tick_id, 'A' symbol, timestamp'2026-01-01 00:01:00.5' timestamp, up IS NOT NULL higher_found,
        coalesce(up, 20D) higher_window, false lower_found, 20D lower_window FROM VALUES (2, NULL), (1, 4D) t(id, up)""")
    found = {r.window: tuple(r)[1:] for r in analytics.alert_outcomes(scores, moves).collect()}
    assert found == {"30s": ("up", 1, 1, 0, 4.0, None), "1m": ("none", 1, 1, 0, 4.0, None)}


def test_compaction_keeps_what_readers_see(spark):
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"compact-{uuid.uuid4().hex[:8]}")
    for offset, score in enumerate([1.0, 2.0, None]):
        row = [("A", "1m", score, offset, offset)]
        rows = spark.createDataFrame(row, "symbol string, window string, zscore_price double, msg_id long, topic_offset long").select(
            "*", F.lit("2026-01-01").cast("timestamp").alias("timestamp"), F.lit("2026-01-02").cast("timestamp").alias("arrival_time"), F.lit(0).alias("topic_partition"))
        store.merge_latest(spark, rows, f"{root}/old")
    assert [tuple(r) for r in store.compact(spark, f"{root}/old", f"{root}/new").collect()] == [("1m", 3, 1, 2)]
    assert store.read_store(spark, f"{root}/new").collect() == store.read_store(spark, f"{root}/old").collect()
    assert [tuple(r) for r in store.compact(spark, f"{root}/new", f"{root}/again").collect()] == [("1m", 1, 1, 0)]


def test_corrections_publish_whole_records_once(spark, medium):
    from tickstats.plans import publish, reports

    late = reports.late_tick_corrections(spark, medium).select("symbol", "timestamp").distinct()
    sent = publish.publish_corrections(spark, medium)
    assert 0 < sent.count() == late.count()
    assert sent.join(publish.publish_moving_stats(spark, medium), ["symbol", "timestamp", "value"], "left_anti").count() == 0
