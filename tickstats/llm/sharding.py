"""Assignment of rows to shards by a consistent-hash ring with bounded loads.

Every shard has many places on a ring, and a row belongs to the first place clockwise of its
hash. A shard takes no more than its share: rows that find it full go on clockwise. Shares that
add up to all rows make the shards equal, and when a shard is added most rows stay.

Only counts decide who goes on, so the plan is made from one count for each arc of the ring."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.llm.texts import checkpoint

PLACES = 32


def shard(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with the columns shard (0 to ``shards`` - 1) and slot (0, 1, ... in each shard).

    The counts of any two shards differ by one at most, whatever the keys: rows of one key
    start at the same place and part where a shard is full. Null keys are a key like others.
    A column of ``rows`` named shard or slot is replaced. The result is the same for the same
    files read in the same splits."""
    arcs = ring(shards)
    starts = F.array(*(F.lit(at) for at, _ in arcs))
    place = F.pmod(F.xxhash64(F.lit("key"), F.col(key)), F.lit(1 << 32))
    arc = F.coalesce(F.nullif(F.array_position(F.transform(starts, lambda at: at >= place), F.lit(True)), F.lit(0)), F.lit(1)) - 1
    kept = checkpoint(rows.select(F.struct("*").alias("row"), arc.cast("int").alias("arc"), place.alias("place"), F.spark_partition_id().alias("part")))

    counts = kept.groupBy("arc", "part").agg(F.count("*").alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("arc").orderBy("part")) - F.col("n")
    totals = {r["arc"]: r["n"] for r in counts.groupBy("arc").agg(F.sum("n").alias("n")).collect()}
    plan = planned([totals.get(k, 0) for k in range(len(arcs))], [s for _, s in arcs], shards)
    spark = rows.sparkSession
    moves = spark.createDataFrame(plan, "arc int, low long, high long, shard int, base long")

    rank = F.row_number().over(Window.partitionBy("arc", "part").orderBy("place")) - 1
    ranked = kept.withColumn("rank", rank).join(counts.select("arc", "part", ahead.alias("ahead")), ["arc", "part"])
    ranked = ranked.select("row", "arc", (F.col("rank") + F.col("ahead")).alias("rank"))
    # The plan has a row for each arc and one more for each shard that fills up.
    dealt = ranked.join(F.broadcast(moves), "arc").where("rank >= low AND rank < high")
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    return dealt.select(*(F.col("row")[c].alias(c) for c in names), "shard", (F.col("rank") - F.col("low") + F.col("base")).alias("slot"))


def ring(shards: int) -> list[tuple[int, int]]:
    """(place, shard) in clockwise order; a shard's places don't depend on the others."""

    def place(shard: int, copy: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=4).digest(), "big")

    return sorted((place(s, c), s) for s in range(shards) for c in range(PLACES))


def planned(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(arc, low, high, shard, base): the rows ranked low to high - 1 of an arc take the slots
    of a shard from base on. Arcs are served clockwise; what finds a shard full goes on."""
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    share = list(room)
    out, waiting = [], []
    for turn in range(2 * len(counts)):
        arc = turn % len(counts)
        if turn < len(counts) and counts[arc]:
            waiting.append((arc, 0, counts[arc]))
        owner = owners[arc]
        while waiting and room[owner]:
            source, low, high = waiting.pop()
            taken = min(room[owner], high - low)
            out.append((source, low, low + taken, owner, share[owner] - room[owner]))
            room[owner] -= taken
            if low + taken < high:
                waiting.append((source, low + taken, high))
    return out
