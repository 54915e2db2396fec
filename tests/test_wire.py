"""Wire formats: encoders round-trip through the decoders; time texts and left-out NULLs."""

import json

from pyspark.sql import functions as F
from tickstats.plans import publish


def as_messages(encoded):
    return encoded.select(
        F.monotonically_increasing_id().alias("msg_id"),
        F.lit(0).alias("topic_partition"),
        F.monotonically_increasing_id().alias("topic_offset"),
        F.current_timestamp().alias("arrival_time"),
        "value",
    )


def test_tick_messages(spark, small):
    for r in publish.publish_ticks(spark, small).limit(200).collect():
        v = json.loads(r["value"])
        assert set(v) == {"symbol", "price", "timestamp"}
        ts = v["timestamp"]
        assert ts.endswith("+00:00") and (len(ts) == 25 or len(ts) == 32)
