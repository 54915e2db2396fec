"""Market beta, the next-move model and the backfilled score store on made-up ticks with known
answers, and the model's gain on the landed feed."""

import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tickstats.operators import next_move
from tickstats.operators.market import market_beta
from tickstats.plans import feeds, lookahead, statistics
from tickstats.sources import store

START = 1_767_225_600_000_000


def made(spark, rows):
    """Made-up ticks from (tick_id, symbol, price, seconds after midnight)."""
    ticks = spark.createDataFrame(rows, "tick_id long, symbol string, price double, s double")
    return ticks.withColumn("event_time", F.timestamp_micros(F.round(F.col("s") * 1_000_000).cast("long") + START)).drop("s")


def test_beta_is_the_slope_of_shared_minutes(spark):
    moves = [0.0, 0.01, -0.02, 0.03, 0.01, -0.01]
    rows = []
    for minute, level in enumerate(sum(moves[: k + 1]) for k in range(len(moves))):
        rows += [("LEAD", math.exp(level), minute * 60.0), ("LEAD", math.exp(level), minute * 60 + 1.0)]
        rows += [("SAME", 5.0, minute * 60.0)]
        if minute != 2:  # a missing minute: its neighbours form one longer change
            rows.append(("TWICE", 7 * math.exp(2 * level), minute * 60.0))
    rows += [("ONCE", 1.0, 0.0), ("NEVER", 1.0, 6000.0), ("ZERO", 0.0, 0.0), ("ZERO", 0.0, 60.0)]
    ticks = made(spark, [(k, *row) for k, row in enumerate(rows)])
    found = {r.symbol: r for r in market_beta(ticks).collect()}
    assert set(found) == {"SAME", "TWICE", "ONCE", "NEVER", "ZERO"} and {r.leader for r in found.values()} == {"LEAD"}
    assert found["TWICE"][2:] == (4, pytest.approx(2.0), pytest.approx(1.0))
    assert found["SAME"][2:] == (5, pytest.approx(0.0), None)
    assert all(found[s][2:] == (0, None, None) for s in ("ONCE", "NEVER", "ZERO"))
    flat = {r.symbol: r for r in market_beta(ticks, "SAME").collect()}
    assert flat["LEAD"][1:] == ("SAME", 5, None, None)
    assert market_beta(ticks.limit(0)).count() == 0


def test_next_moves_follow_time_then_id(spark):
    rows = [(1, "A", 5.0, 0.0), (3, "A", 4.0, 19.0), (2, "A", 6.0, 19.0), (4, "A", 4.0, 30.0), (5, "A", 9.0, 50.0), (6, "A", 8.0, 70.000001), (7, "B", 1.0, 1.0)]
    found = {r.tick_id: r.moved_up for r in next_move.next_moves(made(spark, rows)).collect()}
    assert found == {1: True, 2: False, 3: None, 4: True, 5: None, 6: None, 7: None}


def test_later_ticks_change_no_estimate(spark, small):
    ticks = statistics.clean_ticks(spark, small)
    split = next_move.split_time(ticks)
    model = next_move.fit_next_move(spark, ticks, split)
    before = {r.tick_id: r.p_up for r in next_move.score_next_move(ticks, model, split).collect()}
    cut = split + 300_000_000
    changed = ticks.withColumn("price", F.when(F.unix_micros("event_time") >= cut, F.col("price") * 3).otherwise(F.col("price")))
    model = next_move.fit_next_move(spark, changed, split)
    after = next_move.score_next_move(changed, model, split).where(F.unix_micros("timestamp") < cut).collect()
    assert after and all(r.p_up == before[r.tick_id] for r in after)
    assert len(before) == ticks.where(F.unix_micros("event_time") >= split).count()


def test_model_beats_the_constant_share(spark, medium):
    ticks = statistics.clean_ticks(spark, medium)
    split = next_move.split_time(ticks)
    past = next_move.next_moves(ticks).where(F.col("us") < split - 20_000_000)
    share = past.agg(F.avg(F.col("moved_up").cast("int"))).first()[0]
    scored = lookahead.next_move_model(spark, medium).where("moved_up IS NOT NULL")

    def loss(p):
        return F.avg(-F.log(F.when(F.col("moved_up"), p).otherwise(1 - p)))

    own, constant = scored.agg(loss(F.col("p_up")), loss(F.lit(share))).first()
    assert own < 0.9 * constant


def test_landed_ticks_are_cleaned_once(spark, small):
    files = lookahead.next_move_model(spark, small).inputFiles()
    assert files and not any(small in f for f in files)


def test_without_training_ticks_chances_are_even(spark):
    ticks = made(spark, [(1, "A", 5.0, 0.0), (2, "A", 6.0, 1.0)])
    model = next_move.fit_next_move(spark, ticks, START)
    assert {r.p_up for r in next_move.score_next_move(ticks, model, START).collect()} == {0.5}


def test_backfill_keeps_stored_rows_and_yields_to_later_messages(spark, small):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"holes-{uuid.uuid4().hex}")
    feeds.upsert_zscores_to(spark, small, path)
    stored = {tuple(r) for r in store.read_store(spark, path).drop("msg_id").collect()}
    first = feeds.backfill_zscore_store_at(spark, small, path).collect()
    assert {tuple(r)[:4] for r in first if r.source == "stored"} == stored
    added = [r for r in first if r.source == "backfilled"]
    assert added
    again = feeds.backfill_zscore_store_at(spark, small, path).collect()
    assert sorted(map(str, again)) == sorted(map(str, first))
    assert spark.read.parquet(path).where("msg_id IS NULL").count() == len(added)
    late = spark.createDataFrame([(*added[0][:3], 9.0, 1, added[0].timestamp, 0, 0)], "symbol string, timestamp timestamp, window string, "
                                 "zscore_price double, msg_id long, arrival_time timestamp, topic_partition int, topic_offset long")
    store.merge_latest(spark, late, path)
    now = {tuple(r)[:3]: r for r in store.read_store(spark, path).collect()}
    assert len(now) == len(first) and now[tuple(added[0])[:3]].zscore_price == 9.0
