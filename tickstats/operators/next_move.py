"""Whether a price next moves up or down, estimated from where it stands against its recent past.

A tick's cell says how far its price lies above or below the mean of the last 2 and of the last
10 seconds, in deviations of the last 20. The model is the share of upward moves in each of the
100 cells, drawn towards the overall share where few ticks were seen. Learning it is one
counting pass, and the model has the same size whatever the number of ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import MICROS, micros

HORIZON_SECONDS = 20
SHORT_SECONDS, LONG_SECONDS, SPREAD_SECONDS = 2, 10, 20
EDGES = (-1.5, -0.75, -0.25, 0.0, 0.25, 0.75, 1.5)
NO_PAST, LEVELS = len(EDGES) + 1, len(EDGES) + 2
# So many ticks with the overall share are added to each cell.
PRIOR_TICKS = 20


def next_moves(ticks: DataFrame) -> DataFrame:
    """tick_id, symbol, us, price, moved_up for every tick: whether the symbol's first later tick
    with another price, by (event_time, tick_id) and within 20 seconds, is higher.

    Ticks are grouped by symbol and 20 seconds, each with those of the next 20, so a busy
    symbol spreads over many groups."""
    length = F.lit(HORIZON_SECONDS * MICROS)
    rows = ticks.select("tick_id", "symbol", "price", micros("event_time").alias("us")).withColumn("own", F.floor(F.col("us") / length))
    rows = rows.withColumn("bucket", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    latest_first = Window.partitionBy("symbol", "bucket").orderBy(F.desc("us"), F.desc("tick_id"))
    before = F.lead("price").over(latest_first)
    change = F.when(F.col("price") != before, F.struct("us", (F.col("price") > before).alias("up")))
    following = F.last("change", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    found = rows.withColumn("change", change).withColumn("next", following).where("own = bucket")
    return found.select("tick_id", "symbol", "us", "price", F.when(F.col("next.us") - F.col("us") <= length, F.col("next.up")).alias("moved_up"))


def with_cells(ticks: DataFrame) -> DataFrame:
    """``ticks`` (symbol, us, price and other columns) with their cell. Only closing prices of
    whole seconds before a tick's own count, so no later tick changes its cell."""
    second = F.floor(F.col("us") / F.lit(MICROS))
    ticks = ticks.withColumn("second", second)
    closes = ticks.groupBy("symbol", "second").agg(F.max_by("price", F.struct("us", "tick_id")).alias("close"))
    # Groups of a minute, each with the last seconds of the minute before.
    own = F.floor(F.col("second") / 60)
    grouped = closes.withColumn("own", own).withColumn(
        "minute", F.explode(F.array_distinct(F.array(own, F.floor((F.col("second") + SPREAD_SECONDS) / 60))))
    )
    order = Window.partitionBy("symbol", "minute").orderBy("second")

    def last(seconds: int):
        return order.rangeBetween(-seconds, -1)

    past = grouped.select(
        "symbol", "second", "own", "minute",
        F.avg("close").over(last(SHORT_SECONDS)).alias("short"),
        F.avg("close").over(last(LONG_SECONDS)).alias("long"),
        F.stddev_samp("close").over(last(SPREAD_SECONDS)).alias("spread"),
    ).where("own = minute").drop("own", "minute")

    def level(mean: str):
        away = (F.col("price") - F.col(mean)) / F.when(F.col("spread") > 0, F.col("spread"))
        passed = sum((F.when(away > edge, 1).otherwise(0) for edge in EDGES), F.lit(0))
        return F.when(away.isNull(), NO_PAST).otherwise(passed)

    joined = ticks.join(past, ["symbol", "second"])
    return joined.withColumn("cell", level("short") * LEVELS + level("long")).drop("second", "short", "long", "spread")


def fit_next_move(spark: SparkSession, ticks: DataFrame, split_us: int) -> DataFrame:
    """The model (cell, p_up), learned from ticks more than 20 seconds before ``split_us``
    (epoch microseconds): what became of each is known by then. Without any known move every cell has 0.5."""
    past = next_moves(ticks.where(micros("event_time") < split_us))
    known = with_cells(past).where((F.col("us") < split_us - HORIZON_SECONDS * MICROS) & F.col("moved_up").isNotNull())
    counts = known.groupBy("cell").agg(F.count("*").alias("seen"), F.count_if("moved_up").alias("up")).collect()
    seen = {r.cell: (r.seen, r.up) for r in counts}
    total = sum(n for n, _ in seen.values())
    share = sum(up for _, up in seen.values()) / total if total else 0.5
    cells = [(cell, *seen.get(cell, (0, 0))) for cell in range(LEVELS * LEVELS)]
    return spark.createDataFrame([(c, (up + PRIOR_TICKS * share) / (n + PRIOR_TICKS)) for c, n, up in cells], "cell int, p_up double")


def score_next_move(ticks: DataFrame, model: DataFrame, split_us: int) -> DataFrame:
    """tick_id, symbol, timestamp, moved_up, p_up for every tick from ``split_us`` on."""
    # The past that the first of them are compared with begins on a whole second.
    context = (split_us // MICROS - SPREAD_SECONDS) * MICROS
    scored = with_cells(next_moves(ticks.where(micros("event_time") >= context))).where(F.col("us") >= split_us)
    return scored.join(F.broadcast(model), "cell").select("tick_id", "symbol", F.timestamp_micros("us").alias("timestamp"), "moved_up", "p_up")


def split_time(ticks: DataFrame, share: float = 0.8) -> int:
    """The whole second, in epoch microseconds, that lies ``share`` of the way from the first to
    the last event time; 0 without ticks."""
    first, last = ticks.agg(F.min(micros("event_time")), F.max(micros("event_time"))).first()
    return 0 if first is None else int(first + share * (last - first)) // MICROS * MICROS
