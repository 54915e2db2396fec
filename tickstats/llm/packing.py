"""Packing of tokenised documents into training windows.

Whole windows come first. What is left of each document is packed by its length: lengths are
counted in grains, every way to fill a window with up to four lengths is a combination, and
non-negative least squares finds how often to use each so that together they match the
histogram. Repeats are rounded down to what is there; the rest is packed greedily, best fit
first. Gaps are then closed by cutting the documents of the emptiest windows."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.subwords import Encoder
from tickstats.llm.texts import slices

GRAINS = 64
DEPTH = 4
#: Gaps of fewer tokens stay as padding: a cut would leave crumbs.
CRUMB = 16
#: Text that is packed at a time: some hundred windows, so half-filled ones are rare.
SLICE_BYTES = 3 << 20


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids (little-endian 32-bit),
    doc_tokens, sequence_id, offset.

    A document is the ids of its whole text (null: empty) and then ``end_id``. Each id lies in
    one piece. Sequences hold at most ``window`` tokens, a power of two of at least 64; a
    sequence that isn't full is padded to it, but for those whose length is a power of two.
    Each task packs its own rows as they come, so nothing is shuffled, and a task that is run
    again gives the same sequences. Repeated rows and null ids are packed like any other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        for part in slices(batches, "text", SLICE_BYTES):
            ids, bounds = encoder.ids(part["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            row, start, length, place, offset = arranged(np.diff(bounds), window)
            at = bounds[row] + start
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(row)), pa.array(start), pa.array(length),
                 pa.array([ids[a:b].tobytes() for a, b in zip(at, at + length)], pa.binary()),
                 pa.array(np.diff(bounds)[row]), pa.array(sequence + place), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += int(place.max()) + 1

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def arranged(sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(row, start, length, sequence, offset) of the pieces that documents of ``sizes`` tokens
    are cut into."""
    full = sizes // window
    row = np.repeat(np.arange(len(sizes)), full)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full)) * window
    whole = np.stack([row, start, np.full(len(row), window), np.arange(len(row)), np.zeros(len(row), np.int64)])
    left = np.flatnonzero(sizes % window)
    bins = _level(_fill(sizes[left] % window, window), sizes[left] % window, window)
    pieces = []
    for k, pieces_in in enumerate(bins, len(row)):
        offset = 0
        for piece, start, length in pieces_in:
            pieces.append((left[piece], full[left[piece]] * window + start, length, k, offset))
            offset += length
    return tuple(np.concatenate([whole, np.array(pieces, np.int64).reshape(-1, 5).T], axis=1).astype(np.int64))


def _fill(lengths: np.ndarray, window: int) -> list[list[int]]:
    """Piece numbers by window; no piece is cut."""
    grains = -(-lengths * GRAINS // window)
    shelves = [list(np.flatnonzero(grains == g)) for g in range(GRAINS + 1)]
    held = np.array([len(s) for s in shelves[1:]], float)
    ways = combinations(GRAINS, DEPTH)
    repeats = nonnegative_least_squares(ways, held)
    out = []
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 0.5:
            break
        used = np.flatnonzero(ways[:, k])
        times = int(min(round(repeats[k]), *(len(shelves[g + 1]) // ways[g, k] for g in used)))
        for _ in range(times):
            out.append([shelves[g + 1].pop() for g in used for _ in range(int(ways[g, k]))])
    rooms: list[tuple[int, int]] = []  # free tokens and number of each window begun here
    for piece in sorted((p for s in shelves for p in s), key=lambda p: -lengths[p]):
        at = bisect_left(rooms, (lengths[piece], -1))
        if at < len(rooms):
            room, k = rooms.pop(at)
            out[k].append(piece)
        else:
            room, k = window, len(out)
            out.append([piece])
        insort(rooms, (room - lengths[piece], k))
    return out


def _level(bins: list[list[int]], lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """(piece, start, length) by window, after the gaps of the fuller windows are closed with
    cuts from the emptiest ones. The last gap goes: that window is split into powers of two."""
    order = sorted(bins, key=lambda b: -sum(lengths[p] for p in b))
    out = [[(p, 0, int(lengths[p])) for p in b] for b in order]
    first = 0
    while first < len(out) - 1:
        gap = window - sum(x[2] for x in out[first])
        while gap >= CRUMB and first < len(out) - 1:
            piece, start, length = out[-1].pop()
            taken = min(gap, length)
            out[first].append((piece, start, taken))
            if taken < length:
                out[-1].append((piece, start + taken, length - taken))
            elif not out[-1]:
                out.pop()
            gap -= taken
        first += 1
    if not out or window - sum(x[2] for x in out[-1]) < CRUMB:
        return out
    rest = out.pop()
    left = sum(x[2] for x in rest)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            piece, start, length = rest.pop(0)
            taken = min(room, length)
            out[-1].append((piece, start, taken))
            if taken < length:
                rest.insert(0, (piece, start + taken, length - taken))
            room -= taken
    return out


@lru_cache
def combinations(total: int, depth: int) -> np.ndarray:
    """A column for each way to write ``total`` as a sum of up to ``depth`` whole numbers: how
    often it uses 1, 2, ... total."""
    found: list[list[int]] = []

    def extend(parts: list[int], left: int) -> None:
        if not left:
            found.append(parts)
        elif len(parts) < depth:
            for part in range(min(left, parts[-1] if parts else left), 0, -1):
                if part * (depth - len(parts)) < left:
                    break
                extend([*parts, part], left - part)

    extend([], total)
    return np.stack([np.bincount(p, minlength=total + 1)[1:] for p in found], axis=1).astype(float)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least |a x - b|, by the active-set method: columns enter one at a
    time where the error falls most, and leave when their share would turn negative."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        if slope.max() <= 1e-7 * max(b.max(), 1):
            break
        active[slope.argmax()] = True
        while True:
            s = np.zeros_like(x)
            s[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (s <= 1e-12)
            if not low.any():
                break
            x += (x[low] / np.maximum(x[low] - s[low], 1e-300)).min() * (s - x)
            active &= x > 1e-12
            x[~active] = 0
        x = s
    return x
