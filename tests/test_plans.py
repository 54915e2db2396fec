"""Plan shape: the statistics jobs run without Python UDFs or cartesian products, and scans
read only the needed columns with filters pushed down."""

from tickstats.plans import feeds, statistics


def plan_text(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_statistics_plans_stay_in_the_jvm(spark, small):
    for job in (statistics.moving_stats, statistics.zscores, statistics.multi_window_stats, statistics.order_ticks):
        text = plan_text(job(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_pushdown(spark, small):
    text = plan_text(statistics.moving_stats(spark, small))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(price), IsNotNull(event_time)]" in text
    text = plan_text(feeds.poller_throughput(spark, small))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("body" not in line for line in schema)


def test_median_offsets_with_small_blocks(spark):
    from tickstats.operators import ticks as tk

    rows = [(p, o) for p in (0, 1) for o in ([1, 5, 9, 10, 40, 41] if p == 0 else [3, 4, 100])]
    df = spark.createDataFrame(rows, "topic_partition int, topic_offset long")
    got = {r["topic_partition"]: r["start"] for r in tk.median_offsets(df, block=4).collect()}
    assert got == {0: 9, 1: 4}
