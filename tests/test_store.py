"""The keyed z-score store: merging batches in any split equals the one-shot upsert, and
merging a batch again changes nothing."""

import os
import uuid

from pyspark.sql import functions as F

from tickstats.operators import store as st
from tickstats.sources import store as stored
from tickstats.sources.tables import read_zscore_messages


def test_merge_law(spark, medium):
    messages = read_zscore_messages(spark, medium)
    rows = st.load_rows(messages, with_order=True)
    cut = rows.select(F.percentile(F.unix_micros("arrival_time"), 0.5)).first()[0]
    first = rows.filter(F.unix_micros("arrival_time") < cut)
    rest = rows.filter(F.unix_micros("arrival_time") >= cut)
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"store-{uuid.uuid4().hex[:8]}")
    stored.merge_latest(spark, first, path)
    stored.merge_latest(spark, rest, path)
    want = st.upsert_zscores(messages)
    got = stored.read_store(spark, path)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    stored.merge_latest(spark, rest, path)
    assert stored.read_store(spark, path).exceptAll(want).count() == 0
    assert stored.read_store(spark, path).count() == want.count()


def test_writers(spark, small):
    from tickstats.plans import feeds, statistics

    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"writers-{uuid.uuid4().hex[:8]}")
    skipped = feeds.load_zscores_to(spark, small, f"{root}/collections")
    labels = {r[0] for r in spark.read.parquet(f"{root}/collections").select("window").distinct().collect()}
    assert labels <= {"30s", "1m", "5m", "15m", "30m", "1h"} and skipped >= 0
    feeds.upsert_zscores_to(spark, small, f"{root}/store")
    feeds.upsert_zscores_to(spark, small, f"{root}/store")
    assert stored.read_store(spark, f"{root}/store").count() == feeds.upsert_zscores(spark, small).count()
    statistics.read_ticks_from_offsets_to(spark, small, f"{root}/replay")
    last = spark.read.parquet(f"{root}/replay/last_offsets").collect()
    assert last and all(r["last_offset"] >= 0 for r in last)


def test_run_pipeline_writes_every_sink(spark, small):
    from tickstats.plans import pipeline

    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"pipeline-{uuid.uuid4().hex[:8]}")
    pipeline.run_pipeline(spark, small, out)
    ticks = spark.read.parquet(f"{out}/ticks").count()
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert ticks + rejects == spark.read.parquet(f"{small}/quote_fetches.parquet").count()
    scores = spark.read.parquet(f"{out}/zscore_store")
    assert scores.count() == pipeline.end_to_end_scores(spark, small).count()
    moves = spark.read.parquet(f"{out}/moves")
    assert moves.count() == 2 * ticks
    for topic in ("topic=price", "topic=price-moving", "topic=price-zscore"):
        assert spark.read.parquet(f"{out}/{topic}").count() > 0
