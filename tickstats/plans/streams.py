"""Streaming jobs over file-backed topics. Each reads a topic folder as a stream with a
declared schema and appends its output under a checkpoint, so a stopped job resumes without
losing or repeating records. Derived records go out as JSON messages, which the next job reads.

Jobs over the tick topic run two connected queries: admission judges lateness arrival minute by
arrival minute, and the job proper reads what was admitted. Both keep their state below
``checkpoint``. Without ``every`` a job processes all that has landed and returns; with an
interval such as "5 seconds" its queries are left running, and returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickstats.functions.columns import micros
from tickstats.operators import wire
from tickstats.operators.ticks import clean_ticks
from tickstats.schemas import CLEAN_TICK_FIELDS, CLOCK_SYMBOL, MESSAGES, QUOTE_FETCHES, TICK, TICKS
from tickstats.session import use_utc
from tickstats.streaming import feeds as sfd
from tickstats.streaming import lookahead, statistics
from tickstats.streaming.admission import HIGH_MARK, HISTORY, admit_batches, admit_history, read_mark, single_ticks, still_open
from tickstats.streaming.runner import BATCH_BYTES, make_topic, read_topic_stream, run_available, run_available_batches

ADMITTED = T.StructType([*TICK.fields, T.StructField(HIGH_MARK, T.TimestampType())])


def admitted_ticks(
    spark: SparkSession, topic: str, checkpoint: str, lateness: str, state_partitions: int | None, every: str | None,
    landed: DataFrame | None = None, cut_us: int | None = None,
) -> tuple[DataFrame, StreamingQuery]:
    """The ticks of a topic, each once and with its high mark, as a stream for the next query,
    and the query that admits them. With ``landed``, ticks that
    arrived before ``cut_us`` come from there, and the topic is read from that time on."""
    use_utc(spark)
    folder, marks = f"{checkpoint}/admitted", f"{checkpoint}/marks"
    make_topic(spark, folder)
    messages = read_topic_stream(spark, topic, TICKS, bytes_per_batch=BATCH_BYTES)
    if landed is not None:
        admit_history(clean_ticks(landed.where(micros("arrival_time") < cut_us)), folder, marks)
        history = spark.read.schema(ADMITTED).parquet(f"{folder}/batch={HISTORY}")
        known = still_open(history, read_mark(spark, marks, HISTORY), lateness)
        messages = messages.where(micros("arrival_time") >= cut_us).join(known, "tick_id", "left_anti")
    ticks = single_ticks(messages, lateness)
    handle = admit_batches(folder, marks)
    query = run_available_batches(ticks, handle, f"{checkpoint}/admission", "admission", state_partitions, every)
    return read_topic_stream(spark, folder, ADMITTED, files_per_batch=None), query


def run_moving_stats_stream(
    spark: SparkSession, topic: str, sink: str, checkpoint: str, lateness: str = "10 seconds", state_partitions: int | None = None, every: str | None = None
) -> list[StreamingQuery]:
    """Moving statistics from the tick topic, as one message per record in the topic ``sink``."""
    ticks, admission = admitted_ticks(spark, topic, checkpoint, lateness, state_partitions, every)
    records = statistics.moving_stats_stream(ticks, lateness=lateness)
    handle = sfd.message_batches(wire.encode_stats, sink)
    return [admission, run_available_batches(records, handle, f"{checkpoint}/job", "moving_stats", state_partitions, every)]


def run_moving_stats_cutover(
    spark: SparkSession, landed: DataFrame, topic: str, sink: str, checkpoint: str, cut_us: int, lateness: str = "10 seconds",
    state_partitions: int | None = None, every: str | None = None,
) -> list[StreamingQuery]:
    """Moving statistics of a job that replaces a running one at ``cut_us`` (epoch microseconds
    of arrival): ``landed`` ticks from before fill its windows, none of them late, and the tick
    topic is read live from then on. Windows open at that time take ticks from both sides.
    Start it again with the same ``cut_us`` to resume."""
    ticks, admission = admitted_ticks(spark, topic, checkpoint, lateness, state_partitions, every, landed, cut_us)
    records = statistics.moving_stats_stream(ticks, lateness=lateness)
    handle = sfd.message_batches(wire.encode_stats, sink)
    return [admission, run_available_batches(records, handle, f"{checkpoint}/job", "moving_stats", state_partitions, every)]


def run_second_prices_stream(
    spark: SparkSession, topic: str, sink: str, checkpoint: str, lateness: str = "10 seconds", state_partitions: int | None = None, every: str | None = None
) -> list[StreamingQuery]:
    """Per-second mean prices from the tick topic."""
    ticks, admission = admitted_ticks(spark, topic, checkpoint, lateness, state_partitions, every)
    prices = statistics.second_prices_stream(ticks, lateness)
    return [admission, run_available(prices, sink, f"{checkpoint}/job", name="second_prices", state_partitions=state_partitions, every=every)]


def run_time_to_move_stream(
    spark: SparkSession, topic: str, sink: str, checkpoint: str, horizon_seconds: int = 20, lateness: str = "10 seconds",
    state_partitions: int | None = None, every: str | None = None,
) -> list[StreamingQuery]:
    """Time to move from the tick topic, each kept tick emitted once after its horizon."""
    ticks, admission = admitted_ticks(spark, topic, checkpoint, lateness, state_partitions, every)
    moves = lookahead.time_to_move_stream(ticks, horizon_seconds, lateness)
    return [admission, run_available(moves, sink, f"{checkpoint}/job", name="time_to_move", state_partitions=state_partitions, every=every)]


def run_publish_moves_stream(
    spark: SparkSession, topic: str, results: str, topics_out: str, checkpoint: str, horizon_seconds: int = 20, lateness: str = "10 seconds",
    state_partitions: int | None = None, every: str | None = None,
) -> list[StreamingQuery]:
    """One streaming pass feeding the time-to-move results table and both move topics."""
    ticks, admission = admitted_ticks(spark, topic, checkpoint, lateness, state_partitions, every)
    moves = lookahead.time_to_move_stream(ticks, horizon_seconds, lateness)
    handle = sfd.publish_move_batches(results, topics_out)
    return [admission, run_available_batches(moves, handle, f"{checkpoint}/job", "publish_moves", state_partitions, every)]


def run_ingest_quotes_stream(
    spark: SparkSession, topic: str, ticks_out: str, rejects_out: str, checkpoint: str, messages_out: str | None = None, every: str | None = None
) -> list[StreamingQuery]:
    """Validate landed poller responses as they arrive: valid ticks to the tick table (and,
    as messages, to ``messages_out``), the rest to the quarantine, each fetch exactly once."""
    use_utc(spark)
    stream = read_topic_stream(spark, topic, QUOTE_FETCHES)
    return [run_available_batches(stream, sfd.ingest_batches(ticks_out, rejects_out, messages_out), checkpoint, "ingest_quotes", every=every)]


def run_load_zscores_stream(spark: SparkSession, topic: str, store_path: str, checkpoint: str, snapshot_path: str | None = None, every: str | None = None) -> list[StreamingQuery]:
    """Merge the z-score topic into the keyed per-window store, batch by batch, and keep a
    snapshot of the newest scores beside it if ``snapshot_path`` is given."""
    use_utc(spark)
    stream = read_topic_stream(spark, topic, MESSAGES)
    return [run_available_batches(stream, sfd.load_zscore_batches(store_path, snapshot_path=snapshot_path), checkpoint, "load_zscores", every=every)]


def run_dedup_ticks_stream(
    spark: SparkSession, topic: str, sink: str, checkpoint: str, retention: str = "24 hours", state_partitions: int | None = None, every: str | None = None
) -> list[StreamingQuery]:
    """Forward each tick id of the tick topic once."""
    use_utc(spark)
    stream = read_topic_stream(spark, topic, TICKS, bytes_per_batch=BATCH_BYTES)
    return [run_available(sfd.dedup_ticks_stream(stream, retention), sink, checkpoint, name="dedup_ticks", state_partitions=state_partitions, every=every)]


def run_zscores_stream(
    spark: SparkSession, ticks_topic: str, stats_topic: str, sink: str, checkpoint: str, lateness: str = "10 seconds",
    state_partitions: int | None = None, every: str | None = None,
) -> list[StreamingQuery]:
    """Stream-stream join of the tick topic and the statistics topic, scored."""
    use_utc(spark)
    ticks = read_topic_stream(spark, ticks_topic, TICKS, bytes_per_batch=BATCH_BYTES)
    stats = read_topic_stream(spark, stats_topic, MESSAGES, bytes_per_batch=BATCH_BYTES)
    scores = statistics.zscores_stream(ticks, stats, lateness)
    return [run_available(scores, sink, checkpoint, name="zscores", state_partitions=state_partitions, every=every)]


# ---------------------------------------------------------------------------------------
# The whole chain, job by job, connected by message topics below one folder
# ---------------------------------------------------------------------------------------


def message_ticks(spark: SparkSession, topic: str) -> DataFrame:
    """The price topic's messages as ticks; the producer's message id is the tick id."""
    messages = read_topic_stream(spark, topic, MESSAGES, files_per_batch=None)
    return wire.decode_ticks(messages).withColumnRenamed("msg_id", "tick_id").select(*CLEAN_TICK_FIELDS)


def chain_ingest(spark: SparkSession, fetches_topic: str, root: str, **run) -> StreamingQuery:
    """Poller responses to ``ticks`` (table), ``rejects`` and the price topic."""
    stream = read_topic_stream(spark, fetches_topic, QUOTE_FETCHES)
    handle = sfd.ingest_batches(f"{root}/ticks", f"{root}/rejects", f"{root}/price")
    return run_available_batches(stream, handle, f"{root}/checkpoints/ingest", "ingest", **run)


def chain_statistics(spark: SparkSession, root: str, **run) -> StreamingQuery:
    """The price topic to the statistics topic."""
    records = statistics.moving_stats_stream(message_ticks(spark, f"{root}/price"))
    return run_available_batches(records, sfd.message_batches(wire.encode_stats, f"{root}/statistics"), f"{root}/checkpoints/statistics", "statistics", **run)


def chain_scores(spark: SparkSession, root: str, **run) -> StreamingQuery:
    """The price and statistics topics to the z-score topic."""
    stats = read_topic_stream(spark, f"{root}/statistics", MESSAGES, files_per_batch=None)
    scores = statistics.zscores_stream(message_ticks(spark, f"{root}/price"), stats).where(F.col("symbol") != CLOCK_SYMBOL)
    return run_available_batches(scores, sfd.message_batches(wire.encode_zscores, f"{root}/zscores"), f"{root}/checkpoints/scores", "scores", **run)


def chain_store(spark: SparkSession, root: str, **run) -> StreamingQuery:
    """The z-score topic to the keyed store, one collection per window label."""
    messages = read_topic_stream(spark, f"{root}/zscores", MESSAGES, files_per_batch=None)
    return run_available_batches(messages, sfd.load_zscore_batches(f"{root}/store"), f"{root}/checkpoints/store", "store", **run)


def chain_moves(spark: SparkSession, root: str, **run) -> StreamingQuery:
    """The price topic to the time-to-move table and the two move topics."""
    moves = lookahead.time_to_move_stream(message_ticks(spark, f"{root}/price")).where(F.col("symbol") != CLOCK_SYMBOL)
    return run_available_batches(moves, sfd.publish_move_batches(f"{root}/moves", f"{root}/move_topics"), f"{root}/checkpoints/moves", "moves", **run)


def run_live_chain(spark: SparkSession, fetches_topic: str, root: str, state_partitions: int | None = None, every: str | None = None) -> list[StreamingQuery]:
    """The whole chain from raw poller responses to stored scores: five jobs, each with its own
    checkpoint, that know each other only by the messages they exchange. Any of them can be
    stopped and started again on its own. Scores are in ``root``/store.

    Responses must land in the order of their receive time. A micro-batch of a job takes whole
    batches of the job before it, so nothing is late however the input is cut; and the ticks
    of the clock symbol keep every job's watermark moving while no quote is valid."""
    use_utc(spark)
    for name in ("price", "statistics", "zscores"):
        make_topic(spark, f"{root}/{name}")
    run = {"state_partitions": state_partitions, "every": every}
    chained = (chain_statistics, chain_scores, chain_store, chain_moves)
    return [chain_ingest(spark, fetches_topic, root, **run), *(job(spark, root, **run) for job in chained)]
