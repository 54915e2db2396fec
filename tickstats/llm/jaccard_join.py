"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

A prefix-filter join. Every shingle gets a place in one global order, rarest first. Two sets
of the wanted similarity must share a shingle among the first few of each (their prefixes),
so documents meet only on prefix shingles. Length, position and a coarse histogram of the
rest rule most pairs out; the others are verified once on their whole sets.

Texts with equal sets form one node, so copies never meet each other. Each list of documents
that share a prefix shingle has a leader: the document in which that shingle comes earliest,
hence the one with the fewest shingles of its own. A document is first compared with the one
that leads most of its lists, then with its other leaders outside its component. Only lists
that still hold several components afterwards are joined, and only across components. There
the smaller set of a pair must have the shingle in a prefix about half as long, and meets only
sets of the sizes that its place in that prefix allows: pages of one template, which share a
common shingle but are not similar enough, don't meet. The classes are those of comparing
every pair."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm import texts
from tickstats.llm.graph import stars

COUNTER_BITS = 18
SEGMENT = 1 << 12
# Words, hashes and sets take many times the bytes of their texts.
SLICE_BYTES = 2 << 20
DESCRIBED = "doc_id long, key long, node long, n int, sketch array<long>, segment int, counts binary"


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id long, text).

    Documents link when their sets of ``size``-word shingles (A-Z lower-cased) have a Jaccard
    similarity of at least ``percent``; component_id is the smallest doc_id reachable. Null
    and empty texts have no shingles and link with nothing. Repeated rows link with each
    other; a null doc_id stays null and names no class. Other columns are ignored.

    Equal sets are recognised by a 64-bit fingerprint."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumn("key", F.xxhash64("text"))
    read = texts.stored(docs.mapInArrow(_described(size), DESCRIBED))
    rows = read.where("segment IS NULL").select("doc_id", "node", "n")
    known = read.where("n > 0").groupBy("node").agg(F.min("key").alias("key"), F.any_value("n").alias("n"), F.any_value("sketch").alias("sketch"))
    order = docs.sparkSession.sparkContext.broadcast(_counters(read.where("segment IS NOT NULL")))

    prefixes = docs.select("text").mapInArrow(
        _prefixes(size, percent, order), "node long, n int, spread long, prefix array<long>"
    )
    postings = prefixes.dropDuplicates(["node"]).select("node", "n", "spread", F.posexplode("prefix").alias("pos", "shingle"))
    leaders = postings.groupBy("shingle").agg(
        F.count("*").alias("held"), F.min(F.struct("pos", "n", "node", "spread")).alias("leader")
    )
    lists = texts.stored(postings.join(leaders.where("held > 1").drop("held"), "shingle"))

    mine, led = F.struct("pos", "n", "node", "spread"), F.col("leader")
    met = lists.where(mine["node"] != led["node"]).where(_may_link(mine, led, percent))
    met = texts.checkpoint(met.groupBy("node", led["node"].alias("leader")).agg(F.count("*").alias("lists")))
    near = _close(met, known, percent)
    main = near.groupBy("node", "node_key").agg(F.max(F.struct("lists", "leader", "leader_key")).alias("most"))
    main = main.select("node", "node_key", "most.leader", "most.leader_key")
    found = _linked(_verified(main, docs, size, percent))

    others = texts.checkpoint(_apart(near.drop("lists").join(main, ["node", "leader"], "left_anti"), found))
    if not others.isEmpty():
        found = _linked(_verified(others, docs, size, percent), found)

    # Leaders have met all others of their lists, so they stay out, and lists of two with them.
    others = lists.where(mine["node"] != led["node"]).drop("leader")
    placed = others.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    across = _across(texts.stored(placed.join(mixed.where("low < high").select("shingle"), "shingle")), percent)
    for one, other in (("node", "leader"), ("leader", "node")):
        across = across.join(met.select(F.col("node").alias(one), F.col("leader").alias(other)), ["node", "leader"], "left_anti")
    across = _close(across, known, percent)
    if not across.isEmpty():
        found = _linked(_verified(across, docs, size, percent), found)

    smallest = rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    named = smallest.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = named.join(named.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("node", "component_id")
    joined = rows.withColumn("node", F.when(F.col("n") > 0, F.col("node"))).join(classes, "node", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", F.col("n").cast("long").alias("n_shingles"), own.alias("component_id"))


def _fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a sorted set."""
    place = texts.mixed(np.arange(1, len(shingles) + 1, dtype=np.uint64) * texts.PRIME)
    return int(texts.mixed(np.add.reduce(texts.mixed(shingles ^ place), keepdims=True)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of at least 2 cells a shingle, whether it holds an odd number of them, as bits
    of longs. Where two sketches differ, so do the sets, by one shingle or more. A sketch of
    half the length is the XOR of its halves."""
    longs = 1 << max((len(shingles) - 1) // 32, 0).bit_length()
    h = texts.mixed(shingles)
    place = (h & np.uint64(longs - 1)) << np.uint64(6) | h >> np.uint64(58)
    odd = np.bincount(place.astype(np.int64), minlength=longs * 64) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _described(size: int):
    names = [column.split()[0] for column in DESCRIBED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for part in texts.slices(batches, "text", SLICE_BYTES):
            sets = list(texts.shingle_sets(part["text"], size))
            cells = np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)
            counts += np.bincount(cells.astype(np.int64), minlength=len(counts))
            sketches = [_sketch(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["key"], pa.array([_fingerprint(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int32()),
                 pa.ListArray.from_arrays(texts.bounds_of(sketches), np.concatenate(sketches)),
                 pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())],
                names,
            )
        used = [k for k in range(len(counts) // SEGMENT) if counts[k * SEGMENT : (k + 1) * SEGMENT].any()]
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.nulls(len(used), pa.int32()), pa.nulls(len(used), pa.list_(pa.int64())), pa.array(used, pa.int32()),
             pa.array([counts[k * SEGMENT : (k + 1) * SEGMENT].tobytes() for k in used], pa.binary())],
            names,
        )

    return run


def _counters(parts: DataFrame) -> np.ndarray:
    """How many set members fall into each of 2^18 cells of the hash space, over all rows. A
    shingle's cell stands for its frequency: one much commoner than a cell's usual share
    stands out, and any order that is the same for all documents finds the same pairs."""

    def total(key, table):
        joined = b"".join(table["counts"].to_pylist())
        added = np.frombuffer(joined, np.int64).reshape(-1, SEGMENT).sum(axis=0)
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([added.tobytes()], pa.binary())})

    counts = np.zeros((1 << COUNTER_BITS) // SEGMENT * SEGMENT, np.int64)
    summed = parts.select("segment", "counts").groupBy("segment").applyInArrow(total, "segment int, counts binary").toArrow()
    for k, part in zip(summed["segment"].to_pylist(), summed["counts"].to_pylist()):
        counts[k * SEGMENT : (k + 1) * SEGMENT] = np.frombuffer(part, np.int64)
    # Sixteenths of a doubling keep the order within 10 bits at any size of corpus.
    return np.minimum(np.log2(counts + 1.0) * 16, 1023).astype(np.uint64)


def _prefixes(size: int, percent: int, order):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in texts.slices(batches, "text", SLICE_BYTES):
            nodes, sizes, spreads, prefixes = [], [], [], []
            for s in texts.shingle_sets(part["text"], size):
                node = _fingerprint(s) if len(s) else 0
                if not len(s) or node in seen:
                    continue
                seen.add(node)
                n = len(s)
                first = n - (percent * n + 99) // 100 + 1
                # A shingle's key begins with its frequency, so keys sort rarest first.
                keys = (order.value[s >> np.uint64(64 - COUNTER_BITS)] << np.uint64(53)) | (texts.mixed(s) >> np.uint64(11))
                keys = np.sort(np.partition(keys, first - 1)[:first])
                cut = np.searchsorted(s, np.arange(1, 8, dtype=np.uint64) << np.uint64(61))
                eighths = np.diff(np.concatenate([[0], cut, [n]])).astype(np.uint8)
                nodes.append(node)
                sizes.append(n)
                spreads.append(int(eighths.view(np.int64)[0]))
                prefixes.append(keys.view(np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int64), *prefixes])
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(spreads, pa.int64()),
                 pa.ListArray.from_arrays(bounds, flat)],
                ["node", "n", "spread", "prefix"],
            )

    return run


def _sets(size: int, sought):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        wanted = (b.filter(pa.array(texts.in_filter(sought.value, b["key"].to_numpy()))) for b in batches)
        for part in texts.slices(wanted, "text", SLICE_BYTES):
            nodes, sets = [], []
            for s in texts.shingle_sets(part["text"], size):
                node = _fingerprint(s) if len(s) else 0
                if len(s) and node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(s.view(np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int64), *sets])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(bounds, flat)], ["node", "shingles"])

    return run


def _may_differ(total, percent: int):
    """How many shingles may lie in only one of two similar sets of ``total`` members together."""
    return total - 2 * F.ceil(total * percent / (100 + percent) - 1e-9)


def _may_link(a, b, percent: int):
    """Whether two documents that share the shingle at ``pos`` can be similar enough, if it is
    the first they share: by their sizes, by what follows the shingle, and by how their sets
    spread over eighths of the hash space (counts modulo 256), where differences add up."""
    total = a["n"] + b["n"]
    most = _may_differ(total, percent)
    lengths = (a["n"] * 100 >= b["n"] * percent) & (b["n"] * 100 >= a["n"] * percent)
    follow = F.least(a["n"] - a["pos"], b["n"] - b["pos"]) * 2 >= total - most
    apart = F.lit(0)
    for k in range(0, 64, 8):
        one, other = (F.shiftrightunsigned(x["spread"], k).bitwiseAND(F.lit(255)) for x in (a, b))
        apart = apart + F.least(F.abs(one - other), F.lit(256) - F.abs(one - other))
    return lengths & follow & (apart <= most)


def _across(lists: DataFrame, percent: int) -> DataFrame:
    """(node, leader), once each, for the documents of different components that share a
    list (shingle, pos, n, node, spread, component) and may link.

    Of sets with n <= m members whose first common shingle is at ``pos`` of the smaller one, at
    most n - pos are common, so m is at most its reach: most places of a prefix reach no m at
    all. Sizes are joined in bands, eight to the widest reach. The largest component of a list
    is kept from meeting itself; the others together have fewer pairs inside than across."""
    sizes = lists.groupBy("shingle", "component").agg(F.count("*").alias("held"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("held", "component")).alias("largest"))
    lists = lists.join(largest, "shingle").withColumn("inside", F.col("component") == F.col("largest"))

    def band(n):
        return F.floor(F.log(n.cast("double")) * (8 / math.log(100 / min(percent, 99)))).cast("int")

    item = F.struct("pos", "n", "node", "spread", "component")
    reach = F.floor(((F.col("n") - F.col("pos")) * (100 + percent) - F.col("n") * percent) / percent)
    smaller = lists.withColumn("reach", reach).where("reach >= n")
    smaller = smaller.select("shingle", "inside", item.alias("a"), F.explode(F.sequence(band(F.col("n")), band(F.col("reach")))).alias("band"))
    meets = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    smaller = smaller.select("shingle", "band", "a", F.explode(meets).alias("inside"))
    larger = lists.select("shingle", band(F.col("n")).alias("band"), "inside", item.alias("b"))
    a, b = F.col("a"), F.col("b")
    ordered = F.struct(a["n"], a["node"]) < F.struct(b["n"], b["node"])
    met = smaller.join(larger, ["shingle", "band", "inside"]).where(ordered & (a["component"] != b["component"]))
    return met.where(_may_link(a, b, percent)).select(a["node"].alias("node"), b["node"].alias("leader")).distinct()


def _apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs (node, leader) that lie in different components so far."""
    for column in ("node", "leader"):
        of = found.select(F.col("node").alias(column), F.col("component").alias(f"of_{column}"))
        pairs = pairs.join(of, column, "left").withColumn(f"of_{column}", F.coalesce(f"of_{column}", column))
    return pairs.where("of_node <> of_leader").drop("of_node", "of_leader")


def _linked(links: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """(node, component) by the ``links`` (a, b) and the components ``found`` so far. A node
    without a row is the smallest of its component or alone."""
    edges = links if found is None else links.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return stars(edges).select(F.col("a").alias("node"), F.col("b").alias("component"))


def _close(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (node, leader and other columns) whose sketches differ in no more cells
    than sets of the wanted similarity can, with the keys of their texts. Nearly all others go
    before whole sets are read."""
    columns = pairs.columns
    for column in ("node", "leader"):
        of = known.join(pairs.select(F.col(column).alias("node")).distinct(), "node", "left_semi")
        pairs = pairs.join(of.select(F.col("node").alias(column), F.struct("key", "n", "sketch").alias(f"of_{column}")), column)
    a, b = F.col("of_node"), F.col("of_leader")
    short = F.least(F.size(a["sketch"]), F.size(b["sketch"]))

    def folded(x):
        halves = F.zip_with(F.slice(x, 1, short), F.slice(x, short + 1, short), lambda low, high: low.bitwiseXOR(high))
        return F.when(F.size(x) == short, x).when(F.size(x) == 2 * short, halves)

    cells = F.zip_with(folded(a["sketch"]), folded(b["sketch"]), lambda one, other: F.bit_count(one.bitwiseXOR(other)))
    differ = F.coalesce(F.aggregate(cells, F.lit(0), lambda total, more: total + more), F.lit(0))
    close = pairs.where(differ <= _may_differ(a["n"] + b["n"], percent))
    return texts.checkpoint(close.select(*columns, a["key"].alias("node_key"), b["key"].alias("leader_key")))


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b) for the pairs (node, leader and the keys of their texts) whose whole sets are similar enough. Only documents
    in pairs give their sets. A node's set travels to its leaders, never the other way: a
    leader has many nodes, and its set would be repeated for each."""

    def sets(column: str) -> DataFrame:
        sought = docs.sparkSession.sparkContext.broadcast(texts.membership_filter(pairs, f"{column}_key"))
        found = docs.select("text", "key").mapInArrow(_sets(size, sought), "node long, shingles array<long>")
        return found.dropDuplicates(["node"]).select(F.col("node").alias(column), F.col("shingles").alias(f"of_{column}"))

    # Written first, so that Spark can split the rows of a busy leader over tasks in the join.
    joined = pairs.select("node", "leader").join(sets("node"), "node").join(texts.stored(sets("leader")), "leader")
    common = F.size(F.array_intersect("of_node", "of_leader")).cast("long")
    similar = common * (100 + percent) >= (F.size("of_node") + F.size("of_leader")) * percent
    return texts.checkpoint(joined.where(similar).select(F.col("node").alias("a"), F.col("leader").alias("b")))
