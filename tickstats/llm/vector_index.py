"""Near-duplicate embeddings through an inverted multi-index.

Each half of the unit vectors has a codebook of its own; the product of the two is a fine grid
of cells, and each vector lies in one. A vector visits cells in the order of their distance,
given by merging the two sorted lists of centroid distances, until the wanted share of its
neighbourhood is covered. Candidates are then compared exactly, block by block."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.graph import components
from tickstats.llm.texts import checkpoint

BLOCK = 1024


def near_vectors(vectors: DataFrame, cosine: float = 0.9, codes: int | None = None, sample: int = 20_000, recall: float = 0.99) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id long,
    embedding array<float>).

    Vectors link from ``cosine`` on, computed in double precision. n_links counts the other
    rows that a row links with; component_id is the smallest vec_id reachable, itself
    included, and kept marks the row that bears it. Null, empty and zero vectors and those with
    null or non-finite components link with nothing; so do vectors of different lengths.

    The codebooks are fitted to about ``sample`` vectors, chosen by hash; all are indexed. A search
    stops where a link to a further cell is rarer than 1 - ``recall``, if neighbours differ in
    no particular direction; with ``recall`` 1 it goes on until no link can be lost.
    Each codebook has ``codes`` centroids; unless given, the number of cells grows with the
    square root of the number of vectors, which balances cells visited against vectors met.
    Equal vectors are compared once. A crowded cell is split into blocks, which meet pairwise."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    sound = F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = sound & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("v")))
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.any_value("v").alias("v"), F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    nodes = checkpoint(nodes)
    total = nodes.count()
    chosen = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) <= int(min(1.0, sample / max(total, 1)) * (1 << 20)))
    codes = codes or max(4, round(1.6 * total**0.25))
    grid = _Grid.fitted([np.array(r["v"]) for r in chosen.select("v").toLocalIterator()], codes, cosine, recall)
    given = vectors.sparkSession.sparkContext.broadcast(grid)

    kind = "cell int, seeks boolean, node long, copies long, v array<double>, home int, visits array<int>"
    placed = nodes.select("node", "copies", "v").mapInArrow(_placed(given), kind)
    sizes = placed.groupBy("cell", "seeks").agg(F.count("*").alias("n"))
    blocks = sizes.groupBy("cell").pivot("seeks", [False, True]).agg(F.ceil(F.max("n") / BLOCK).cast("int"))
    blocks = blocks.toDF("cell", "held", "seeking").where("held > 0 AND seeking > 0")
    dealt = placed.join(blocks, "cell")
    # Each block of a cell's vectors meets each block of those that seek there, once.
    own = F.pmod(F.xxhash64("node"), F.when(F.col("seeks"), F.col("seeking")).otherwise(F.col("held"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("seeks"), F.col("held")).otherwise(F.col("seeking")) - 1))
    dealt = dealt.select("cell", "seeks", "node", "copies", "v", "home", "visits", own.alias("own"), other.alias("other"))
    dealt = dealt.withColumn("a", F.when(F.col("seeks"), F.col("other")).otherwise(F.col("own")))
    dealt = dealt.withColumn("b", F.when(F.col("seeks"), F.col("own")).otherwise(F.col("other"))).drop("own", "other")
    found = checkpoint(dealt.groupBy("cell", "a", "b").applyInArrow(_compared(cosine), "a long, b long, links long"))

    links = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = components(found.where("links = 0").select("a", "b"))
    joined = joined.join(nodes.select("node", "first"), "node")
    named = joined.join(joined.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("node", "component_id")
    known = nodes.select("node", "copies", "first").join(links, "node", "left").join(named, "node", "left")
    known = known.select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    out = rows.select("vec_id", "node").join(known, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


class _Grid:
    """Two codebooks, and for each centroid how far it is from the others."""

    def __init__(self, books: list[np.ndarray], reach: float):
        self.books, self.reach = books, reach
        self.apart = [np.sqrt(np.maximum(_squares(b, b), 1e-12)) for b in books]

    @classmethod
    def fitted(cls, sample: list[np.ndarray], codes: int, cosine: float, recall: float) -> _Grid:
        usual = max({len(v) for v in sample} or {2}, key=lambda n: sum(len(v) == n for v in sample)) if sample else 2
        same = [v for v in sample if len(v) == usual]
        unit = _unit(np.array(same)) if same else np.zeros((0, usual))
        half = usual // 2
        # Unit vectors of that cosine lie at most so far apart, squared, and in one of many
        # directions, such as that of another cell, mostly by much less.
        far = 2 * (1 - cosine)
        reach = far if recall >= 1 else min(far, NormalDist().inv_cdf(recall) ** 2 * far / usual)
        return cls([_codebook(x, codes) for x in (unit[:, :half], unit[:, half:])], reach + 1e-9)

    def lower_bounds(self, unit: np.ndarray) -> list[np.ndarray]:
        """For each half, the least squared distance from each vector to each centroid's region."""
        half, out = self.books[0].shape[1], []
        for part, book, apart in zip((unit[:, :half], unit[:, half:]), self.books, self.apart):
            square = _squares(part, book)
            near = square.argmin(axis=1)
            gap = np.maximum(square - square.min(axis=1, keepdims=True), 0) / (2 * apart[near])
            gap[np.arange(len(near)), near] = 0
            out.append(gap**2)
        return out

    def visits(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Cells by growing distance, by merging the sorted lists of both halves."""
        x, y = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        queue, out = [(first[x[0]] + second[y[0]], 0, 0)], []
        while queue:
            far, i, j = heapq.heappop(queue)
            if far > self.reach:
                break
            out.append(int(x[i]) * len(y) + int(y[j]))
            if j + 1 < len(y):
                heapq.heappush(queue, (first[x[i]] + second[y[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(x):
                heapq.heappush(queue, (first[x[i + 1]] + second[y[0]], i + 1, 0))
        return out


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of as many components each, one a row."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _unit(values: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1."""
    # By their largest component first, so that no square overflows or vanishes.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def _codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's rounds from random distinct points."""
    points = np.unique(points, axis=0)
    if not len(points):
        return np.zeros((1, max(points.shape[1], 1)))
    book = points[np.random.default_rng(0).choice(len(points), min(codes, len(points)), replace=False)]
    for _ in range(rounds):
        near = _squares(points, book).argmin(axis=1)
        count = np.bincount(near, minlength=len(book))
        total = np.zeros_like(book)
        np.add.at(total, near, points)
        book = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], book)
    return book


def _placed(given):
    """Each vector in its own cell, with the cells that it seeks, and once more for each of those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = given.value
        size = sum(b.shape[1] for b in grid.books)
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                length = pc.list_value_length(batch["v"]).to_numpy(zero_copy_only=False)
                usual = length == size
                cells: list[list[int]] = [[-n, -n] for n in length.tolist()]  # other lengths have a cell each
                if usual.any():
                    first, second = grid.lower_bounds(_unit(_matrix(batch["v"].filter(pa.array(usual)))))
                    own = first.argmin(1) * second.shape[1] + second.argmin(1)
                    for k, cell, a, b in zip(np.flatnonzero(usual), own, first, second):
                        cells[k] = [int(cell), *grid.visits(a, b)]
                row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
                seeks = np.ones(len(row), bool)
                seeks[np.cumsum([0, *(len(c) for c in cells[:-1])])] = False
                taken = batch.take(pa.array(row))
                home = pa.array([x[0] for x in cells for _ in x], pa.int32())
                visits = pa.array([x[1:] if k == 0 else None for x in cells for k in range(len(x))], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c for x in cells for c in x], pa.int32()), pa.array(seeks), taken["node"], taken["copies"], taken["v"], home, visits],
                    ["cell", "seeks", "node", "copies", "v", "home", "visits"],
                )

    return run


def _compared(cosine: float):
    """For one block of held and one of seeking vectors: (a, a, links) with the number of rows
    that a vector is linked with, and (a, b, 0) edges that join what the block links, as few as
    that takes. Two vectors that seek each other's cells meet twice, and each counts the link as
    the seeker; where only one seeks, it counts for both."""

    def run(table):
        seeks = table["seeks"].to_numpy()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        values = _unit(_matrix(pa.concat_arrays(table["v"].chunks)))
        near = values[seeks] @ values[~seeks].T >= cosine
        near &= node[seeks][:, None] != node[~seeks][None]
        links = np.zeros(len(seeks), np.int64)
        links[seeks] = near @ copies[~seeks]
        homes, home = np.unique(table["home"].to_numpy()[seeks], return_inverse=True)
        mutual = np.array([np.isin(homes, v) for v in table["visits"].filter(pa.array(~seeks)).to_pylist()])
        links[~seeks] = (near & ~mutual[:, home].T).T @ copies[seeks]
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near = near[np.ix_(rows, columns)]
        label = np.arange(len(columns))
        while len(rows):
            of_row = np.where(near, label[None], len(label)).min(axis=1)
            new = np.where(near, of_row[:, None], len(label)).min(axis=0)
            if (new == label).all():
                break
            label = new
        held, seeking = node[~seeks][columns], node[seeks][rows]
        roots = held[label] if len(rows) else held
        ends = held[of_row] if len(rows) else seeking
        linked = links > 0
        return pa.table({
            "a": pa.array(np.concatenate([node[linked], seeking, held]), pa.int64()),
            "b": pa.array(np.concatenate([node[linked], ends, roots]), pa.int64()),
            "links": pa.array(np.concatenate([links[linked], np.zeros(len(seeking) + len(held), np.int64)]), pa.int64()),
        })

    return run
