"""Periodic runs in texts, found with string synchronising sets.

A run is a longest stretch of words that repeats with some period at least four times. For
periods from T to 2T, a hash chooses places by the words around them alone, so that the same
words have the same places chosen wherever they stand, and every stretch of T places has one.
Two consecutive places with equal words around them then propose their distance as a period,
and comparing words outwards from them settles the run. T doubles from scale to scale, which
together look at each word a logarithmic number of times. Stretches with a much shorter period
would have all their places chosen. They are known from earlier scales, or for the shortest
periods from comparing the text with itself, and are left out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.texts import PRIME, mixed, slices, words

RUNS = "array<struct<start:long,length:long,period:long>>"
#: A run has its period at least this many times; fewer would not be found for certain.
REPEATS = 4
#: Periods below this are found by comparing the text with itself.
SMALLEST_SCALE = 8
SLICE_BYTES = 2 << 20
NOT_CHOSEN = np.uint64(0xFFFFFFFFFFFFFFFF)


def periodic_runs(docs: DataFrame, min_words: int = 6) -> DataFrame:
    """(row, runs, collapsed) for every row of ``docs``; row holds its columns.

    ``runs`` are the runs of the column text with at least ``min_words`` words, by start, then
    period: number of the first word from 0, words, and smallest period. ``collapsed`` is the
    text without the repeats: the words that no run holds after its first period, joined by
    single spaces. Words are split at ASCII white space and compared exactly. Null, empty and
    blank texts have no runs and collapse to an empty text; repeated rows are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            codes, bounds, vocabulary = words(part["text"], lower=False)
            text, start, length, period = runs_of(codes, bounds, min_words)
            lists = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])

            begin = bounds[text] + start
            repeats = np.zeros(len(codes) + 1, np.int64)
            np.add.at(repeats, begin + period, 1)
            np.add.at(repeats, begin + length, -1)
            kept = np.cumsum(repeats)[:-1] == 0
            edges = np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32)
            left = pa.ListArray.from_arrays(edges, vocabulary.take(pa.array(codes[kept])))
            collapsed = pc.binary_join(left, pa.scalar(" ", vocabulary.type)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part["row"], pa.ListArray.from_arrays(lists, found), collapsed], ["row", "runs", "collapsed"])

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def runs_of(codes: np.ndarray, bounds: np.ndarray, min_words: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs, in that order, where text i has the words
    codes[bounds[i]:bounds[i + 1]]."""
    sizes = np.diff(bounds)
    # A word of its own ends each text, so no run crosses from one into the next.
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    word = np.full(len(text), -1, np.int64) - text
    is_word = np.ones(len(text), bool)
    is_word[np.cumsum(sizes + 1) - 1] = False
    word[is_word] = codes
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)

    found = [_near_repeats(word, q) for q in range(1, SMALLEST_SCALE)]
    runs = np.concatenate([f for f in found if len(f)] or [np.zeros((0, 3), np.int64)])
    known = [np.column_stack([text[runs[:, 0]], place[runs[:, 0]], runs[:, 1:]])]

    scale, around = 1, mixed(word.view(np.uint64) * PRIME)
    while True:
        long_enough = sizes[text] >= REPEATS * max(scale, SMALLEST_SCALE)
        if not long_enough.any():
            break
        if not long_enough.all():
            kept = np.cumsum(long_enough) - 1
            runs = runs[long_enough[runs[:, 0]]]
            runs[:, 0] = kept[runs[:, 0]]
            text, word, place, around = text[long_enough], word[long_enough], place[long_enough], around[long_enough]
        wider = around * PRIME
        wider[: len(wider) - scale] += around[scale:]
        wider = mixed(wider)
        if scale >= SMALLEST_SCALE:
            chosen = _chosen_places(around, runs, scale)
            new = _proposed_runs(word, wider, chosen, scale)
            runs = np.concatenate([runs, new])
            known.append(np.column_stack([text[new[:, 0]], place[new[:, 0]], new[:, 1:]]))
        scale, around = 2 * scale, wider

    every = np.concatenate(known)
    every = every[np.lexsort((every[:, 3], every[:, 2], every[:, 1], every[:, 0]))]
    # A stretch that repeats with a period also does with its multiples.
    again = np.append(False, (every[1:, :3] == every[:-1, :3]).all(axis=1)) if len(every) else np.zeros(0, bool)
    every = every[~again & (every[:, 2] >= min_words)]
    every = every[np.lexsort((every[:, 3], every[:, 1], every[:, 0]))]
    return every[:, 0], every[:, 1], every[:, 2], every[:, 3]


def _near_repeats(word: np.ndarray, period: int) -> np.ndarray:
    """(first place, length, period) of the runs with a given small period."""
    same = np.concatenate([[False], word[period:] == word[:-period], [False]]) if len(word) > period else np.zeros(1, bool)
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, length = edges[::2], edges[1::2] - edges[::2] + period
    runs = np.column_stack([start, length, np.full(len(start), period)])
    return runs[length >= REPEATS * period]


def _chosen_places(around: np.ndarray, runs: np.ndarray, scale: int) -> np.ndarray:
    """The synchronising set: places that hold, or whose ``scale``-th next place holds, the
    least hash of all places from the one to the other. Places whose next ``scale`` words
    lie in a run of a much shorter period don't count."""
    key = around.copy()
    dull = runs[(runs[:, 2] * REPEATS <= scale) & (runs[:, 1] >= scale)]
    edge = np.zeros(len(key) + 1, np.int64)
    np.add.at(edge, dull[:, 0], 1)
    np.add.at(edge, dull[:, 0] + dull[:, 1] - scale + 1, -1)
    key[np.cumsum(edge)[:-1] > 0] = NOT_CHOSEN

    # The least key of the next scale + 1 places: from each place to the end of its block, and
    # from the start of the next block on.
    padded = np.full((len(key) // scale + 2) * scale, NOT_CHOSEN)
    padded[: len(key)] = key
    blocks = padded.reshape(-1, scale)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    last = len(key) - scale
    if last <= 0:
        return np.zeros(0, np.int64)
    least = np.minimum(to_end[:last], from_start[scale : scale + last])
    return np.flatnonzero((least != NOT_CHOSEN) & ((key[:last] == least) | (key[scale:] == least)))


def _proposed_runs(word: np.ndarray, context: np.ndarray, chosen: np.ndarray, scale: int) -> np.ndarray:
    """(first place, length, period) of the runs that pairs of chosen places with equal
    contexts lead to, for periods from ``scale`` to less than twice that."""
    order = chosen[np.argsort(context[chosen], kind="stable")]
    gap = order[1:] - order[:-1]
    near = (context[order[1:]] == context[order[:-1]]) & (gap >= scale) & (gap < 2 * scale)
    place, period = order[:-1][near], gap[near]
    runs, end, last = [], 0, 0
    for k in np.lexsort((place, period)):
        p, q = int(place[k]), int(period[k])
        if q == last and p < end:
            continue  # within the run before
        end, last = _first_change(word, p, q, 1), q
        start = _first_change(word, p, q, -1) + 1
        if end - start + q >= REPEATS * q:
            runs.append((start, end - start + q, q))
    return np.array(runs, np.int64).reshape(-1, 3)


def _first_change(word: np.ndarray, place: int, period: int, step: int) -> int:
    """The first place from ``place`` on, forwards or backwards, whose word differs from the one
    a period later; -1 or the last such place where none does."""
    reach = 64
    while True:
        if step > 0:
            stop = min(place + reach, len(word) - period)
            change = np.flatnonzero(word[place:stop] != word[place + period : stop + period])
            if len(change) or stop == len(word) - period:
                return place + int(change[0]) if len(change) else stop
            place = stop
        else:
            stop = max(place - reach, -1)
            change = np.flatnonzero(word[stop + 1 : place + 1] != word[stop + 1 + period : place + 1 + period])
            if len(change) or stop == -1:
                return stop + 1 + int(change[-1]) if len(change) else -1
            place = stop
        reach *= 2
