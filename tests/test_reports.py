"""Reports and reconciliations on a few made-up rows with known answers."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickstats.operators import analytics, messages, progress, reconcile, zscores
from tickstats.schemas import MESSAGES, STREAM_PROGRESS, WINDOW_LABELS

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
FLAT = "symbol string, timestamp timestamp, window string, zscore_price double"


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def message(k: int, seconds: float, symbol: str, field: str, entries: list, arrival: float) -> tuple:
    return k, 0, k, at(arrival), json.dumps({"timestamp": at(seconds).isoformat(timespec="milliseconds"), "symbol": symbol, field: entries})


def test_statistics_are_classified_by_both_sides(spark):
    kind = "symbol string, timestamp timestamp, window string, avg_price double, std_price double"
    feed = [("A", at(30), "30s", 10.0, None), ("A", at(60), "30s", 10.0, 0.0), ("A", at(60), "1m", 10.0, 1.0), ("A", at(90), "30s", 10.0, None), ("B", at(30), "30s", 1.0, 1.0)]
    computed = [("A", at(30), "30s", 10.000001, None), ("A", at(60), "30s", 10.0, 1e-10), ("A", at(60), "1m", 10.0001, 1.0), ("A", at(90), "30s", 10.0, 1.0), ("C", at(30), "30s", 1.0, 1.0)]
    found = reconcile.reconcile_stats(spark.createDataFrame(feed, kind), spark.createDataFrame(computed, kind)).collect()
    assert sorted((r.symbol, r.timestamp.minute * 60 + r.timestamp.second, r.window, r.status) for r in found) == [
        ("A", 30, "30s", "match"), ("A", 60, "1m", "mismatch"), ("A", 60, "30s", "match"), ("A", 90, "30s", "mismatch"),
        ("B", 30, "30s", "feed_only"), ("C", 30, "30s", "computed_only"),
    ]


def test_scores_match_if_both_are_undefined(spark):
    feed = [("A", at(k), "30s", z) for k, z in enumerate([None, None, 1.0, 2.0])]
    computed = [("A", at(k), "30s", z) for k, z in enumerate([None, 1.0, 1.0000001, None])]
    found = reconcile.reconcile_zscores(spark.createDataFrame(feed, FLAT), spark.createDataFrame(computed, FLAT)).collect()
    assert [r.status for r in sorted(found, key=lambda r: r.timestamp)] == ["match", "mismatch", "match", "mismatch"]


def test_the_most_extreme_scores_come_first(spark):
    rows = [("A", at(0), "30s", -5.0), ("B", at(0), "30s", 5.0), ("B", at(-9), "30s", 5.0), ("C", at(0), "30s", None), ("D", at(0), "30s", 1.0), ("D", at(0), "1m", 0.0)]
    found = sorted(map(tuple, analytics.top_zscores(spark.createDataFrame(rows, FLAT), 3).select("window", "rank", "symbol", F.unix_seconds("timestamp")).collect()))
    start = int(T0.timestamp())
    assert found == [("1m", 1, "D", start), ("30s", 1, "A", start), ("30s", 2, "B", start - 9), ("30s", 3, "B", start)]


def near_rank(value: float, values: list, q: float) -> bool:
    """Whether a value's rank lies within 1% of the exact one."""
    values, n = sorted(values), len(values)
    rank, slack = -(-q * n // 1), max(1, n / 100)
    return any(v == pytest.approx(value) and abs(k + 1 - rank) <= slack for k, v in enumerate(values))


def test_quantiles_keep_their_rank(spark):
    k = F.col("id")
    lag = (k * 37 % 1000).cast("double") / 1000 - 0.05
    ticks = spark.range(3000).select(F.element_at(F.array(F.lit("A"), F.lit("B")), (k % 2 + 1).cast("int")).alias("symbol"), F.lit(T0).alias("event_time"),
                                     (F.lit(T0) + F.make_interval(secs=lag)).alias("arrival_time"), lag.alias("lag"), "id")
    lag = F.col("lag")
    lags = {s: [r.lag for r in ticks.where(F.col("symbol") == s).collect()] for s in "AB"}
    for row in analytics.arrival_lag_quantiles(ticks).collect():
        assert row.ticks == 1500
        assert all(near_rank(row[f"lag_p{q}"], lags[row.symbol], q / 100) for q in (50, 90, 99))

    flat = ticks.select("symbol", F.col("event_time").alias("timestamp"), F.lit("30s").alias("window"), F.when(k % 3 > 0, lag).alias("zscore_price"))
    [row] = analytics.zscore_quantiles(flat).collect()
    scores = [r.zscore_price for r in flat.where("zscore_price IS NOT NULL").collect()]
    assert row.scores == len(scores) == 2000
    assert near_rank(row.z_p01, scores, 0.01) and near_rank(row.z_p50, scores, 0.5) and near_rank(row.z_p99, scores, 0.99)

    moves = ticks.select("symbol", (F.col("symbol") == "A").alias("higher_found"), lag.alias("higher_window"), (lag > 0.5).alias("lower_found"), lag.alias("lower_window"))
    found = {r.symbol: r for r in analytics.move_time_quantiles(moves).collect()}
    assert (found["B"].higher_n, found["B"].higher_p50, found["A"].higher_n) == (0, None, 1500)
    low = [x for x in lags["B"] if x > 0.5]
    assert found["B"].lower_n == len(low) and near_rank(found["B"].lower_p90, low, 0.9)


def test_active_symbols_by_hour(spark):
    ticks = spark.range(9000).select(F.concat(F.lit("S"), F.col("id") % 700).alias("symbol"), (F.lit(T0) + F.make_interval(secs=F.col("id"))).alias("event_time"))
    found = sorted(map(tuple, analytics.active_symbols(ticks).select("ticks", "symbols_approx", "hour").collect()), key=lambda r: r[2])
    assert [r[0] for r in found] == [3600, 3600, 1800]
    assert all(630 <= r[1] <= 770 for r in found)


def test_a_message_counts_once_for_each_label(spark):
    entry = [{"window": w, "avg_price": 1.0} for w in ("30s", "30s", "1m", "2h")]
    stats = [message(k, 60, "A", "stats", entry[: 2 + k], 70 + k) for k in range(3)]
    scores = [message(9, 60, "A", "z_scores", [{"window": "30s"}], 61)]
    decoded = messages.decode_stats(spark.createDataFrame(stats, MESSAGES)), messages.decode_zscores(spark.createDataFrame(scores, MESSAGES))
    found = {(r.topic, r.window): (r.messages, r.delay_p50, r.delay_p99) for r in analytics.message_delays(*decoded, WINDOW_LABELS).collect()}
    assert found == {("stats", "30s"): (3, 11.0, 12.0), ("stats", "1m"): (2, 11.0, 12.0), ("zscore", "30s"): (1, 1.0, 1.0)}


def test_messages_of_one_second_are_versions_of_one_record(spark):
    def sent(k, seconds, mean, arrival):
        return message(k, seconds, "A", "stats", [{"window": "30s", "avg_price": mean, "std_price": 1.0}], arrival)

    landed = spark.createDataFrame([sent(1, 60.4, 10.0, 72), sent(2, 60.0, 20.0, 75), sent(3, 60.9, 15.0, 74), sent(4, 90.999, 30.0, 99)], MESSAGES)
    ticks = spark.createDataFrame([(1, "A", 25.0, at(60.2)), (2, "A", 27.0, at(60.95)), (3, "A", 33.0, at(90.0))], "tick_id long, symbol string, price double, event_time timestamp")
    found = zscores.zscores_from_feed(ticks, messages.latest_stats_entries(landed, whole_seconds=True))
    assert sorted(map(tuple, found.select(F.unix_seconds("timestamp") - int(T0.timestamp()), F.col("z_scores")[0]["zscore_price"]).collect())) == [(60, 6.0), (90, 3.0)]


def test_stream_lag_counts_each_batch_once(spark):
    def record(k, batch, seconds, landed=0, **fields):
        value = {"id": "j", "name": None, "batchId": batch, "timestamp": at(seconds).strftime("%Y-%m-%dT%H:%M:%S.000Z"), "numInputRows": k, **fields}
        return k, at(landed), json.dumps(value)

    state = [{"numRowsTotal": 5, "numRowsDroppedByWatermark": 1}, {"numRowsTotal": 7, "operatorName": "x"}]
    rows = [
        record(1, 0, 10, eventTime={"watermark": "1970-01-01T00:00:00.000Z"}), record(2, 1, 20), record(3, 1, 30, 1, eventTime={}), record(4, 1, 30, 2, stateOperators=state,
        eventTime={"watermark": at(4.5).strftime("%Y-%m-%dT%H:%M:%S.500Z")}), record(5, 1, 30, 1), record(6, 2.5, 40), (7, T0, None), (8, T0, record(8, 9, 9)[2][:-9]), record(9, 3, 1, id=4),
    ]
    found = sorted(progress.stream_lag(spark.createDataFrame(rows, STREAM_PROGRESS)).collect(), key=lambda r: r.batch_id)
    assert [(r.batch_id, r.job, r.lag_s, r.input_rows, r.late_rows, r.state_rows) for r in found] == [(0, None, None, 1, 0, 0), (1, None, 25.5, 4, 1, 12)]
