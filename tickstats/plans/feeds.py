"""Jobs over the poller table and the landed statistics and z-score topics: ingestion,
decoding, quarantine, the z-score store and reconciliation against the ticks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators import ingest as ing
from tickstats.operators import messages as msg
from tickstats.operators import reconcile as rec
from tickstats.operators import store
from tickstats.operators import windows as win
from tickstats.operators import zscores as zs
from tickstats.operators.progress import stream_lag
from tickstats.plans.statistics import clean_ticks
from tickstats.schemas import WINDOW_LABELS
from tickstats.session import checkpoint_root, use_utc
from tickstats.sources.tables import read_quote_fetches, read_stats_messages, read_table, read_zscore_messages


def _fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_quote_fetches(spark, tables_dir)


def ingest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid poller responses as typed ticks stamped with their receive time."""
    return ing.ingest_quotes(_fetches(spark, tables_dir))


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused poller response with the first reason it fails."""
    return ing.ingest_rejects(_fetches(spark, tables_dir))


def ingest_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests made, accepted and rejected per symbol and minute."""
    return ing.ingest_health(_fetches(spark, tables_dir))


def poller_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rate and duration per poller and minute."""
    return ing.poller_throughput(_fetches(spark, tables_dir))


def stream_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each streaming job trails at every micro-batch, with its late and state rows."""
    use_utc(spark)
    return stream_lag(read_table(spark, tables_dir, "stream_progress"))


def _stats_messages(spark, tables_dir):
    use_utc(spark)
    return read_stats_messages(spark, tables_dir)


def _zscore_messages(spark, tables_dir):
    use_utc(spark)
    return read_zscore_messages(spark, tables_dir)


def decode_stats_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed statistics messages as flat entries, unusable messages skipped."""
    return msg.decode_stats(_stats_messages(spark, tables_dir))


def decode_zscore_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed z-score messages as flat entries, unusable messages skipped."""
    return msg.decode_zscores(_zscore_messages(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable statistics and z-score messages with the reason."""
    return msg.message_rejects(_stats_messages(spark, tables_dir), msg.STATS_FIELD, "stats").unionByName(
        msg.message_rejects(_zscore_messages(spark, tables_dir), msg.ZSCORE_FIELD, "zscore")
    )


def load_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened z-score messages for the six collections, append semantics."""
    return store.load_rows(_zscore_messages(spark, tables_dir))


def upsert_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored z-score per symbol, boundary and label from the latest message."""
    return store.upsert_zscores(_zscore_messages(spark, tables_dir))


def zscores_for_window(spark: SparkSession, tables_dir: str, label: str = "1h") -> DataFrame:
    """Stored z-scores of one window label."""
    return store.for_window(upsert_zscores(spark, tables_dir), label)


def latest_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored z-score per symbol and window label."""
    return store.latest_snapshot(upsert_zscores(spark, tables_dir))


def compact_zscore_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that compacting the loaded z-score messages keeps and removes, per label."""
    return store.compaction_report(load_zscores(spark, tables_dir))


def zscores_from_stats_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second tick prices joined with the landed statistics topic and scored."""
    entries = msg.latest_stats_entries(_stats_messages(spark, tables_dir), WINDOW_LABELS, whole_seconds=True)
    return zs.zscores_from_feed(clean_ticks(spark, tables_dir), entries)


def stats_feed_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed statistics compared with statistics recomputed from the ticks."""
    feed = msg.latest_stats_entries(_stats_messages(spark, tables_dir), WINDOW_LABELS)
    computed = win.multi_window_stats(clean_ticks(spark, tables_dir)).withColumnRenamed("window_end", "timestamp")
    return rec.reconcile_stats(feed, computed)


def zscore_feed_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed z-scores compared with scores recomputed from ticks and the statistics feed."""
    feed = upsert_zscores(spark, tables_dir)
    computed = zscores_from_stats_feed(spark, tables_dir).select(
        "symbol", "timestamp", F.inline("z_scores")
    )
    return rec.reconcile_zscores(feed, computed)


def message_rejects_to(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write undecodable messages, with their reasons, to a quarantine table."""
    message_rejects(spark, tables_dir).write.parquet(folder)


def load_zscores_to(spark: SparkSession, tables_dir: str, folder: str) -> int:
    """Append the loadable rows to one folder per window label (``window=<label>``) and
    return the number of unusable messages skipped."""
    messages = _zscore_messages(spark, tables_dir)
    store.load_rows(messages).write.mode("append").partitionBy("window").parquet(folder)
    return msg.message_rejects(messages, msg.ZSCORE_FIELD, "zscore").count()


def upsert_zscores_to(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Merge the z-score topic into the keyed store at ``path`` (partitioned by window label
    and day); rerunning with the same input leaves the store unchanged."""
    from tickstats.sources import store as stored

    stored.merge_latest(spark, store.load_rows(_zscore_messages(spark, tables_dir), with_order=True), path)


def zscores_from_stats_feed_to(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Publish the feed-based z-score records as z-score-topic messages."""
    from tickstats.operators import wire
    from tickstats.sources import topics

    topics.write_topic(wire.encode_zscores(zscores_from_stats_feed(spark, tables_dir)), folder)


def compact_zscore_store_to(spark: SparkSession, path: str, new_path: str) -> DataFrame:
    """Write the keyed store at ``path`` to ``new_path`` without superseded scores, and report
    what was removed."""
    from tickstats.sources import store as stored

    return stored.compact(spark, path, new_path)


def backfill_zscore_store_at(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Fill the holes of the keyed store at ``path`` with scores recomputed from the ticks, and
    return its rows: symbol, timestamp, window, zscore_price, source (stored or backfilled)."""
    from tickstats.sources import store as stored

    stored.backfill(spark, zs.zscores_flat(clean_ticks(spark, tables_dir)), path)
    source = F.when(F.col("msg_id").isNull(), "backfilled").otherwise("stored")
    return stored.read_store(spark, path).select(*store.STORE_KEY, "zscore_price", source.alias("source"))


def backfill_zscore_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the z-score topic into a new keyed store and fill the holes that it leaves."""
    path = f"{checkpoint_root(spark)}/zscore-store-{uuid.uuid4().hex}"
    upsert_zscores_to(spark, tables_dir, path)
    return backfill_zscore_store_at(spark, tables_dir, path)
