"""Hand-made statistics and z-score cases: half-open windows, sample deviation, NULL and
zero deviations, records without a boundary tick."""

from datetime import datetime, timedelta, timezone

from tickstats.operators import windows as win
from tickstats.operators import zscores as zs

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def ticks(spark):
    rows = [
        ("A", 0, 10), ("A", 10, 20), ("A", 29.999999, 30), ("A", 30, 40), ("A", 30.5, 50), ("A", 60.2, 60),
        ("B", 5, 7), ("B", 6, 7), ("B", 30.1, 9), ("B", 60, 9),
        ("C", 12, 5),
    ]
    data = [(i, s, T0 + timedelta(seconds=t), float(p)) for i, (s, t, p) in enumerate(rows)]
    return spark.createDataFrame(data, "tick_id long, symbol string, event_time timestamp, price double")


def at(sec):
    return (T0 + timedelta(seconds=sec)).replace(tzinfo=None)


def test_flat_statistics(spark):
    rows = {
        (r["symbol"], r["window"], r["window_end"]): (r["avg_price"], r["std_price"])
        for r in win.multi_window_stats(ticks(spark)).collect()
    }
    def close(a, b):
        return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-5)
    expect = {
        ("A", "30s", 30): (20.0, 10.0),
        ("A", "30s", 60): (45.0, 7.071068),
        ("A", "1m", 60): (30.0, 15.811388),
        ("B", "30s", 30): (7.0, 0.0),
        ("B", "30s", 60): (9.0, None),
        ("B", "1m", 60): (7.666667, 1.154701),
        ("C", "30s", 30): (5.0, None),
        ("C", "1m", 60): (5.0, None),
    }
    for (sym, lbl, end), (avg, std) in expect.items():
        got = rows[(sym, lbl, at(end))]
        assert close(got[0], avg) and close(got[1], std), (sym, lbl, end, got)


def test_zscores(spark):
    recs = {(r["symbol"], r["timestamp"]): r["z_scores"] for r in zs.zscores(ticks(spark)).collect()}
    a30 = recs[("A", at(30))]
    assert [e["window"] for e in a30] == ["30s"] and abs(a30[0]["zscore_price"] - 2.5) < 1e-9
    a60 = recs[("A", at(60))]
    assert [e["window"] for e in a60] == ["30s", "1m"]
    assert abs(a60[0]["zscore_price"] - 2.12132) < 1e-5 and abs(a60[1]["zscore_price"] - 1.897367) < 1e-5
    assert recs[("B", at(30))][0]["zscore_price"] is None
    b60 = recs[("B", at(60))]
    assert b60[0]["zscore_price"] is None and abs(b60[1]["zscore_price"] - 1.154701) < 1e-5
    assert not any(sym == "C" for sym, _ in recs)


def test_moving_stats_law(spark):
    """Grouping the flat rows by (symbol, window_end) in length order gives the records."""
    t = ticks(spark)
    flat = win.multi_window_stats(t).collect()
    grouped = {}
    order = {lbl: i for i, lbl, _ in win.ordered_windows()}
    for r in sorted(flat, key=lambda r: order[r["window"]]):
        grouped.setdefault((r["symbol"], r["window_end"]), []).append(r["window"])
    recs = {(r["symbol"], r["timestamp"]): [e["window"] for e in r["stats"]] for r in win.moving_stats(t).collect()}
    assert recs == grouped


def test_equal_prices_over_several_buckets_deviate_by_exactly_zero(spark):
    data = [(i, "A", T0 + timedelta(seconds=i), 0.1) for i in [*range(7), *range(31, 42), 60]]
    made = spark.createDataFrame(data, "tick_id long, symbol string, event_time timestamp, price double")
    found = {(r["window"], r["window_end"]): (r["avg_price"], r["std_price"]) for r in win.multi_window_stats(made).collect()}
    assert found["1m", at(60)] == (0.1, 0.0)
    assert found["5m", at(300)] == (0.1, 0.0)
