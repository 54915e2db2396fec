"""How closely prices follow the market's leading symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.operators.windows import price_candles

# Below this a variance of logarithmic changes is rounding noise of constant prices.
LEAST_VARIANCE = 1e-18


def market_beta(ticks: DataFrame, leader: str | None = None) -> DataFrame:
    """Per symbol but the leader: symbol, leader, changes, beta, correlation.

    A change is the logarithmic change of a symbol's closing price between two successive
    minutes in which it and the leader have one; ``beta`` is the covariance of the symbol's
    changes with the leader's over the variance of the leader's. ``leader`` defaults to the
    symbol with the most ticks, the first by code points among equals. Closes that aren't
    positive and finite count as missing.

    Ticks shrink to one row per symbol and minute before anything is put in order."""
    candles = price_candles(ticks, (("1m", 60),)).select("symbol", "window_end", "close", "ticks")
    if leader is None:
        most = candles.groupBy("symbol").agg(F.sum("ticks").alias("held")).orderBy(F.desc("held"), "symbol").first()
        leader = most.symbol if most else None
    real = (F.col("close") > 0) & (F.col("close") < float("inf"))
    closes = candles.select("symbol", "window_end", F.when(real, F.log("close")).alias("own"))
    led = closes.where(F.col("symbol") == F.lit(leader)).select("window_end", F.col("own").alias("lead"))
    paired = closes.where(F.col("symbol") != F.lit(leader)).join(led, "window_end", "left")
    # Minutes without both closes form a group of their own, so that symbols without any stay.
    paired = paired.withColumn("both", F.col("own").isNotNull() & F.col("lead").isNotNull())
    order = Window.partitionBy("symbol", "both").orderBy("window_end")
    x, y = (F.when(F.col("both"), F.col(c) - F.lag(c).over(order)).alias(c) for c in ("own", "lead"))
    sums = paired.select("symbol", x, y).groupBy("symbol").agg(
        F.count("own").alias("changes"),
        F.covar_samp("own", "lead").alias("together"),
        F.var_samp(F.col("own")).alias("own"),
        F.var_samp(F.col("lead")).alias("lead"),
    )
    moving = (F.col("changes") > 1) & (F.col("lead") >= LEAST_VARIANCE)
    return sums.select(
        "symbol",
        F.lit(leader).cast("string").alias("leader"),
        "changes",
        F.when(moving, F.col("together") / F.col("lead")).alias("beta"),
        F.when(moving & (F.col("own") >= LEAST_VARIANCE), F.col("together") / F.sqrt(F.col("own") * F.col("lead"))).alias("correlation"),
    )
