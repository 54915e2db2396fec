"""The whole chain from raw poller responses: ingest, moving statistics, z-scores, stored
scores per window label, with time-to-move as a side branch.

In batch the stages compose as DataFrame functions, so Catalyst plans one job per sink and
each stage's output is handed on in its typed form (the JSON encodings are written, not
re-parsed). ``run_pipeline`` writes every sink; ``end_to_end_scores`` returns the stored
scores as one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators import ingest as ing
from tickstats.operators import lookahead as la
from tickstats.operators import wire
from tickstats.operators import windows as win
from tickstats.operators import zscores as zs
from tickstats.session import use_utc
from tickstats.sources import topics
from tickstats.sources.tables import read_quote_fetches


def ingested_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid quotes as ticks. The statistics and the boundary prices both read them; a
    round-robin exchange right after validation is identical in both branches, so Spark
    reuses it and every body is parsed once (parsing costs more than moving the four
    narrow tick columns)."""
    use_utc(spark)
    ticks = ing.as_ticks(ing.ingest_quotes(read_quote_fetches(spark, tables_dir)))
    return ticks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def flatten_scores(records: DataFrame) -> DataFrame:
    return records.select("symbol", "timestamp", F.inline("z_scores"))


def end_to_end_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """symbol, timestamp, window, zscore_price computed from raw poller responses."""
    return flatten_scores(zs.zscores(ingested_ticks(spark, tables_dir)))


def run_pipeline(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write every sink of the chain below ``out_dir`` (which must not hold them yet): ticks
    and rejects, the statistics and z-score topics, the per-label score store and the two
    move topics.

    The ingested ticks feed four sinks, so they are written once and read back from the
    written table; that also cuts the lineage for the downstream jobs."""
    use_utc(spark)
    out = out_dir.rstrip("/")
    classified = ing.classify_quotes(read_quote_fetches(spark, tables_dir))
    ing.accepted(classified).write.parquet(f"{out}/ticks")
    ing.rejected(classified).write.parquet(f"{out}/rejects")
    quotes = spark.read.parquet(f"{out}/ticks")
    ticks = ing.as_ticks(quotes)
    topics.write_topic(wire.encode_ticks(ticks), f"{out}/topic=price", mode="errorifexists")
    stats = win.moving_stats(ticks)
    topics.write_topic(wire.encode_stats(stats), f"{out}/topic=price-moving", mode="errorifexists")
    scores = zs.zscores(ticks)
    topics.write_topic(wire.encode_zscores(scores), f"{out}/topic=price-zscore", mode="errorifexists")
    flatten_scores(scores).write.partitionBy("window").parquet(f"{out}/zscore_store")
    topics.publish(wire.encode_moves(la.time_to_move(ticks)), f"{out}/moves", mode="errorifexists")
