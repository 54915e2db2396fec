"""Streaming jobs on made-up feeds replayed minute by minute: lateness per window,
first-arrival deduplication, emission after the horizon, and restart from a checkpoint."""

import json
import os
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from tickstats.operators.messages import latest_stats_entries, stats_records
from tickstats.operators.store import latest_snapshot, upsert_zscores
from tickstats.operators.windows import moving_stats
from tickstats.operators.zscores import zscores, zscores_flat, zscores_from_feed
from tickstats.plans import streams
from tickstats.schemas import MESSAGES, QUOTE_FETCHES
from tickstats.sources.store import  read_store
from tickstats.streaming.feeds import append_messages, write_batch
from tickstats.streaming.runner import read_topic_stream, run_available

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
ORDER = ("arrival_time", "topic_partition", "topic_offset")
END = datetime(2100, 1, 1, tzinfo=timezone.utc)


def feed(spark, rows):
    """rows: (tick_id, symbol, event second, price, arrival minute). The last row of every
    feed is an end marker far in the future that closes all real windows."""
    data = [
        (tid, sym, T0 + timedelta(seconds=sec), float(p), T0 + timedelta(minutes=minute, seconds=sec % 1), 0, i)
        for i, (tid, sym, sec, p, minute) in enumerate(rows)
    ]
    data.append((-1, "END", END, 0.0, END, 0, len(rows)))
    return spark.createDataFrame(
        data,
        "tick_id long, symbol string, event_time timestamp, price double, arrival_time timestamp, topic_partition int, topic_offset long",
    ).select("tick_id", "symbol", "price", "event_time", "arrival_time", "topic_partition", "topic_offset")


def run_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    path = os.path.join(root, f"stream-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def stats(spark, topic):
    return stats_records(spark.read.schema(MESSAGES).parquet(topic))


def rounded(record):
    """Sums of doubles depend on their order in the last digits."""
    return record["symbol"], record["timestamp"], [(e["window"], round(e["avg_price"], 9), e["std_price"] and round(e["std_price"], 9)) for e in record["stats"]]


def test_the_first_of_several_copies_in_one_batch_is_forwarded(spark):
    copies = [(i % 50, "A", 1, 5, 0) for i in range(1000)]
    run = run_dir(spark)
    ticks = feed(spark, copies).where("symbol = 'A'")
    ticks.repartition(7).write.parquet(f"{run}/topic")
    streams.run_dedup_ticks_stream(spark, f"{run}/topic", f"{run}/out", f"{run}/cp", state_partitions=4)
    # Files are read one per micro-batch, in no order of arrival; whole in one, the first copy wins.
    assert spark.read.parquet(f"{run}/out").count() == 50
    ticks.repartition(7).coalesce(1).write.parquet(f"{run}/whole")
    streams.run_dedup_ticks_stream(spark, f"{run}/whole", f"{run}/first", f"{run}/cp2", state_partitions=4)
    assert sorted(r["topic_offset"] for r in spark.read.parquet(f"{run}/first").collect()) == list(range(50))


def micro_batches(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def test_a_replayed_batch_adds_no_message(spark):
    topic, rows = run_dir(spark), spark.range(20).selectExpr("CAST(id AS STRING) AS value")
    for batch_id in (0, 1, 1, 0):
        append_messages(rows, topic, batch_id)
    landed = spark.read.schema(MESSAGES).parquet(topic)
    assert landed.count() == 40
    assert landed.select("topic_partition", "topic_offset").distinct().count() == 40
    assert landed.groupBy("batch").agg(F.min("topic_offset").alias("a"), F.max("topic_offset").alias("b")).where("batch = 0").first()["b"] < 1 << 33


def test_a_reader_that_starts_in_mid_log_misses_no_later_message(spark):
    run = run_dir(spark)

    def land(batch_id):
        append_messages(spark.range(10 * batch_id, 10 * batch_id + 10, 1, 2).selectExpr("CAST(id AS STRING) AS value"), f"{run}/topic", batch_id)

    def read(name, starting):
        stream = read_topic_stream(spark, f"{run}/topic", MESSAGES, None, starting, f"{run}/{name}-start")
        run_available(stream, f"{run}/{name}", f"{run}/{name}-cp")
        return sorted(int(r["value"]) for r in spark.read.parquet(f"{run}/{name}").collect())

    land(0)
    land(1)
    assert read("late", "latest") == []
    assert read("given", {0: 1 << 33, 1: (1 << 33) + 3}) == [10, 11, 12, 13, 14, 18, 19]
    land(2)
    assert read("late", "latest") == list(range(20, 30))
    land(3)
    assert read("late", "latest") == list(range(20, 40))
    assert read("given", {0: 1 << 33, 1: (1 << 33) + 3})[-20:] == list(range(20, 40))


def scores(rows):
    return {(r["symbol"], r["timestamp"], r["window"]): r["zscore_price"] and round(r["zscore_price"], 6) for r in rows.collect()}


def quotes(spark):
    """Made-up responses of a poller, every fifth without a valid price."""
    body = F.to_json(F.struct(F.element_at(F.array(F.lit("A"), F.lit("B")), (F.col("id") % 2 + 1).cast("int")).alias("symbol"),
                              F.when(F.col("id") % 5 == 4, "none").otherwise((100 + F.col("id") * 7 % 13).cast("string")).alias("price")))
    fetches = spark.range(600).select(F.col("id").alias("fetch_id"), (F.lit(T0) + F.make_interval(secs=F.col("id") * 0.7)).alias("received_at"),
                                      F.lit(200).alias("http_status"), body.alias("body"))
    ends = spark.range(1, 3).select((-F.col("id")).alias("fetch_id"), (F.lit(END) + F.make_interval(days=F.col("id"))).alias("received_at"))
    named = spark.createDataFrame([], QUOTE_FETCHES)
    return named.unionByName(fetches, allowMissingColumns=True), named.unionByName(ends, allowMissingColumns=True)


def test_a_batch_appears_whole_and_once(spark):
    folder = run_dir(spark)
    rows = spark.range(100).withColumn("topic", F.col("id") % 2)
    broken = rows.withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("lost"))).otherwise(F.col("id")))
    write_batch(rows, folder, 0, ("topic",))
    try:
        write_batch(broken, folder, 1, ("topic",))
    except Exception:
        pass
    assert spark.read.parquet(folder).count() == 100
    for _ in range(2):
        write_batch(rows, folder, 1, ("topic",))
    assert spark.read.parquet(folder).groupBy("batch").count().orderBy("batch").collect() == [(0, 100), (1, 100)]
