"""Hard negatives by Fagin's threshold algorithm on integer vectors.

Each task keeps its rows in one list per dimension, sorted by component. For an anchor the
lists are read from the end that its own component favours, a stretch of all lists at a time;
rows met there are scored in full. No row still unread can score more than the last components
read would give together. Once that bound is strictly below the worst score that an
anchor would return, the rest of the rows is left unread: strictly, because of equal scores the
smaller identifier comes first."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Anchors that go out to all rows in one pass: some 8 MB of vectors of 64 dimensions.
ANCHORS = 16_384
#: Rows of every list that are read in the first round; each round reads as many as all before.
FIRST_READ = 16
#: Scaled components from this size on are refused, as scores may not fit in a long.
LARGEST = 1 << 28
FOUND = "anchor int, window int, id long, score long"


def hard_negatives(
    vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` have vec_id, label and embedding; anchors are those rows where ``is_anchor``
    holds. Components are multiplied by ``scale`` and rounded down, and a score is the integer
    inner product with the anchor. An anchor's positives are its best ``positives`` other rows
    of the same label. For each, the negatives are the best ``negatives`` rows of another label
    that score ``least`` to ``most`` percent of it; higher scores come first, then
    smaller identifiers. A positive without negatives gives no row.

    Rows with a null identifier, label, vector or component, or with one that isn't finite or
    is 2^28 or more when scaled, take no part. Missing components of shorter vectors count as 0.
    Rows that share an anchor's identifier are never its positives; other repeated rows each
    count, and equal anchors are one. Anchors go out in parts of bounded size, one pass each."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = vectors.select("vec_id", "label", "embedding", is_anchor.alias("anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    anchors = rows.where("anchor").drop("anchor").distinct()
    rows = rows.drop("anchor")
    parts = max(1, -(-anchors.count() // ANCHORS))
    of_part = F.pmod(F.xxhash64("vec_id", "label"), F.lit(parts))
    return reduce(DataFrame.unionByName, (_mined(rows, anchors.where(of_part == k), positives, negatives, least, most, scale) for k in range(parts)))


def _mined(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, least: int, most: int, scale: int) -> DataFrame:
    spark = rows.sparkSession
    table = anchors.toArrow()
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    vectors = matrix(table["embedding"].combine_chunks(), scale)

    anywhere = np.tile(np.array([-(1 << 62), 1 << 62]), (len(ids), 1, 1))
    best = _ranked(searched(rows, ids, labels, vectors, anywhere, positives, True, scale), positives).toArrow()
    anchor, rank, score = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1, best["score"].to_numpy()
    windows = np.tile(np.array([1, 0]), (len(ids), positives, 1))
    windows[anchor, rank] = np.stack([-(-least * score // 100), most * score // 100], axis=1)

    found = _ranked(searched(rows, ids, labels, vectors, windows, negatives, False, scale), negatives)
    pairs = pa.table({"anchor": pa.array(anchor, pa.int32()), "window": pa.array(rank, pa.int32()), "anchor_id": ids[anchor], "positive_id": best["id"], "positive_score": score})
    return found.join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of what all tasks found for each anchor and window."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def searched(
    rows: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: np.ndarray, k: int, same_label: bool, scale: int = 1
) -> DataFrame:
    """For each anchor and window (least and greatest score), the best ``k`` rows of each task
    with the same or another label."""
    given = rows.sparkSession.sparkContext.broadcast((ids, labels, vectors, windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, windows = given.value
        best = [[(np.zeros(0, np.int64), np.zeros(0, np.int64))] * windows.shape[1] for _ in ids]
        for batch in batches:
            if batch.num_rows:
                block = Block(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["embedding"], scale, vectors.shape[1]))
                for i in range(len(ids)):
                    block.search(ids[i], labels[i], vectors[i], windows[i], best[i], k, same_label)
        for i, found in enumerate(best):
            size = [len(s) for s, _ in found]
            if sum(size):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(sum(size), i), pa.int32()), pa.array(np.repeat(np.arange(len(size)), size), pa.int32()),
                     pa.array(np.concatenate([x for _, x in found])), pa.array(np.concatenate([s for s, _ in found]))],
                    ["anchor", "window", "id", "score"],
                )

    return rows.mapInArrow(run, FOUND)


class Block:
    """Rows with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable")
        self.largest = float(np.abs(vectors).max(initial=0))

    def search(self, own_id: int, label: int, anchor: np.ndarray, windows: np.ndarray, best: list, k: int, same_label: bool) -> int:
        """Bring ``best``, the (scores, ids) of each window so far, up to date with these rows.
        Returns how many of them had to be scored."""
        n = len(self.ids)
        allowed = (self.labels == label) & (self.ids != own_id) if same_label else self.labels != label
        dims = np.flatnonzero(anchor)
        weight = anchor[dims]
        # Doubles hold these sums exactly, and multiply faster.
        exact = np.float64 if self.largest * np.abs(weight).max(initial=0) * max(len(dims), 1) < 1 << 53 else np.int64
        unread, depth, scored = allowed.copy(), 0, 0
        while depth < n:
            start, depth = depth, min(max(FIRST_READ, 2 * depth), n)
            if len(dims) == 0 or depth == n:
                new, bound = np.flatnonzero(unread), None
                depth = n
            else:
                read = np.where(weight > 0, self.rising[n - depth : n - start, dims][::-1], self.rising[start:depth, dims])
                met = np.zeros(n, bool)
                met[read] = True
                new = np.flatnonzero(met & unread)
                unread[new] = False
                bound = int(self.vectors[read[-1], dims] @ weight)
            score = (self.vectors[new].astype(exact) @ anchor.astype(exact)).astype(np.int64)
            scored += len(new)
            done = True
            for w, (low, high) in enumerate(windows):
                if low > high:
                    continue
                inside = np.flatnonzero((score >= low) & (score <= high))
                if len(inside):
                    scores, ids = np.concatenate([best[w][0], score[inside]]), np.concatenate([best[w][1], self.ids[new[inside]]])
                    first = np.lexsort((ids, -scores))[:k]
                    best[w] = scores[first], ids[first]
                # Unread rows may still enter unless they score below the window or its worst row.
                worst = best[w][0][-1] if len(best[w][0]) == k else low
                done &= bound is not None and bound < worst
            if done:
                break
        return scored


def matrix(lists: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """Vectors as rows of integers: components times ``scale``, rounded down. Rows are cut or
    filled with zeros to ``width``, by default that of the longest."""
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64)
    width = int(size.max(initial=0)) if width is None else width
    if (size == width).all():
        return values.reshape(len(size), width)
    column = np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)
    out = np.zeros((len(size), width), np.int64)
    fits = column < width
    out[np.repeat(np.arange(len(size)), size)[fits], column[fits]] = values[fits]
    return out
