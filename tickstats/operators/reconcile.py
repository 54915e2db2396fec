"""Reconciliation of the landed feeds with values recomputed from ticks: a full outer join
on the record key, each side's values kept, and every key classified as feed_only,
computed_only, match or mismatch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REL_TOL = 1e-6
ABS_TOL = 1e-9


def close(a: Column, b: Column) -> Column:
    """Within 1e-6 relative, or 1e-9 absolute when either value is 0."""
    zero = (a == 0) | (b == 0)
    return F.when(zero, F.abs(a - b) <= ABS_TOL).otherwise(
        F.abs(a - b) <= F.lit(REL_TOL) * F.greatest(F.abs(a), F.abs(b))
    )


def both_null_or_close(a: Column, b: Column) -> Column:
    return (a.isNull() & b.isNull()) | F.coalesce(close(a, b), F.lit(False))


def classify(joined: DataFrame, feed_present: Column, computed_present: Column, agree: Column) -> Column:
    return (
        F.when(~computed_present, "feed_only")
        .when(~feed_present, "computed_only")
        .when(agree, "match")
        .otherwise("mismatch")
    )


def reconcile_stats(feed: DataFrame, computed: DataFrame) -> DataFrame:
    """feed: symbol, timestamp, window, avg_price, std_price; computed: the same from ticks.
    Output: symbol, timestamp, window, status, feed/computed avg and std."""
    f = feed.select(
        "symbol", "timestamp", "window",
        F.col("avg_price").alias("feed_avg_price"), F.col("std_price").alias("feed_std_price"),
        F.lit(True).alias("in_feed"),
    )
    c = computed.select(
        "symbol", "timestamp", "window",
        F.col("avg_price").alias("computed_avg_price"), F.col("std_price").alias("computed_std_price"),
        F.lit(True).alias("in_computed"),
    )
    j = f.join(c, ["symbol", "timestamp", "window"], "full_outer")
    agree = F.coalesce(close(F.col("feed_avg_price"), F.col("computed_avg_price")), F.lit(False)) & both_null_or_close(
        F.col("feed_std_price"), F.col("computed_std_price")
    )
    status = classify(j, F.col("in_feed").isNotNull(), F.col("in_computed").isNotNull(), agree)
    return j.select(
        "symbol", "timestamp", "window", status.alias("status"),
        "feed_avg_price", "computed_avg_price", "feed_std_price", "computed_std_price",
    )


def reconcile_zscores(feed: DataFrame, computed: DataFrame) -> DataFrame:
    """feed and computed: symbol, timestamp, window, zscore_price. Output: symbol,
    timestamp, window, status, feed_zscore, computed_zscore."""
    f = feed.select("symbol", "timestamp", "window", F.col("zscore_price").alias("feed_zscore"), F.lit(True).alias("in_feed"))
    c = computed.select(
        "symbol", "timestamp", "window", F.col("zscore_price").alias("computed_zscore"), F.lit(True).alias("in_computed")
    )
    j = f.join(c, ["symbol", "timestamp", "window"], "full_outer")
    agree = both_null_or_close(F.col("feed_zscore"), F.col("computed_zscore"))
    status = classify(j, F.col("in_feed").isNotNull(), F.col("in_computed").isNotNull(), agree)
    return j.select("symbol", "timestamp", "window", status.alias("status"), "feed_zscore", "computed_zscore")
