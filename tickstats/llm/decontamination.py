"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes some words of a span and skips the others, so a changed word in a skipped place
leaves it whole. Every span of the benchmark and of the documents is hashed under a few fixed
masks; equal hashes give places where a passage may lie, and around each the words themselves
are compared, which tolerates substitutions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm import texts

#: 1: the word counts, 0: it may differ. Wherever a fifth of 12 to 25 words are changed, one of
#: these still fits; a longer passage has a part of such a length with no larger share changed.
MASKS = ("1101111", "111010000011", "1101000111", "1010100111")
#: With these, the same holds for items of 8 to 11 words whose first and last word are unchanged.
SHORT_MASKS = ("1111011", "111111", "1110001011")
#: Words on either side of a seed that are kept at least.
CONTEXT = 64
SPAN = max(map(len, MASKS + SHORT_MASKS))
LEAST_WORDS = 13
LEAST_ITEM = 8
LEAST_SHARE = 0.8
SLICE_BYTES = 2 << 20


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, item_word, n_words, n_changed) for each passage that a
    document (doc_id long, text) shares with a benchmark item (item_id long, text).

    A passage is a run of at least 13 words, or a whole shorter item, of which at most a fifth
    are changed, but not the first or last; each alignment of a pair gives its longest one and
    those beside it. Case is ignored and words are split at
    white space. Items of fewer than 8 words can't be told from common phrases and match
    nothing, as do null and empty texts. Repeated rows give the same passage once."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    items = items.mapInArrow(_items, "item_id long, words array<long>, seeds array<struct<seed:long,at:int>>")
    items = texts.checkpoint(items.withColumn("item", F.monotonically_increasing_id()))
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    seeds = items.select("item", F.size("words").alias("length"), F.inline("seeds"))
    sought = docs.sparkSession.sparkContext.broadcast(texts.membership_filter(seeds, "seed"))
    short = not items.where((F.size("words") < LEAST_WORDS) & (F.size("seeds") > 0)).isEmpty()
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _regions(sought, MASKS + SHORT_MASKS if short else MASKS, max(longest, CONTEXT)), "doc_id long, start int, words array<long>, seeds array<struct<seed:long,at:int>>"
    )
    regions = texts.checkpoint(found.withColumn("region", F.monotonically_increasing_id()))
    hits = regions.select("region", F.inline("seeds")).withColumnRenamed("at", "there").join(seeds, "seed")
    hits = hits.select("region", "item", "length", (F.col("there") - F.col("at")).alias("shift")).distinct()
    # Of each stretch only the words beside the item go on.
    start, aligned = F.greatest("shift", F.lit(0)), F.col("length") + F.least("shift", F.lit(0))
    beside = hits.join(regions.drop("seeds"), "region").select(
        "doc_id", "item", (F.col("start") + start).alias("start"), F.greatest(-F.col("shift"), F.lit(0)).alias("first"), F.slice("words", start + 1, aligned).alias("text")
    )
    kind = "doc_id long, item_id long, first_word int, item_word int, n_words int, n_changed int"
    pairs = beside.join(items.drop("seeds"), "item").select("doc_id", "item_id", "start", "first", "text", "words")
    return pairs.mapInArrow(_overlaps, kind).distinct()


def _seeds(words: np.ndarray, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of all spans under the masks, and where each starts."""
    seeds, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for number, mask in enumerate(masks, 1):
        n = len(words) - len(mask) + 1
        if n > 0:
            seed = np.full(n, number, np.uint64)
            for j in (j for j, sign in enumerate(mask) if sign == "1"):
                seed = texts.mixed(seed * texts.PRIME + words[j : j + n])
            seeds.append(seed)
            places.append(np.arange(n))
    return np.concatenate(seeds), np.concatenate(places)


def _word_lists(column: pa.Array) -> Iterator[np.ndarray]:
    codes, bounds, vocabulary = texts.words(column)
    word = texts.hashed(vocabulary)[codes]
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield word[start:end]


def _seed_lists(lists: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    seeds = np.concatenate([np.zeros(0, np.uint64), *(s for s, _ in lists)]).view(np.int64)
    places = np.concatenate([np.zeros(0, np.int64), *(p for _, p in lists)]).astype(np.int32)
    return pa.ListArray.from_arrays(texts.bounds_of([s for s, _ in lists]), pa.StructArray.from_arrays([pa.array(seeds), pa.array(places)], ["seed", "at"]))


def _long_lists(lists: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(texts.bounds_of(lists), np.concatenate([np.zeros(0, np.uint64), *lists]).view(np.int64))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in texts.slices(batches, "text"):
        found = list(_word_lists(part["text"]))
        masks = [() if len(w) < LEAST_ITEM else MASKS + SHORT_MASKS if len(w) < LEAST_WORDS else MASKS for w in found]
        yield pa.RecordBatch.from_arrays([part["item_id"], _long_lists(found), _seed_lists(list(map(_seeds, found, masks)))], ["item_id", "words", "seeds"])


def _regions(sought, masks: tuple[str, ...], context: int):
    """The stretches of documents around seeds that the benchmark may have, with ``context``
    words on either side: no less than the longest item, so each holds all that lies beside one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text", SLICE_BYTES):
            rows, starts, stretches, lists = [], [], [], []
            for row, words in enumerate(_word_lists(part["text"])):
                seeds, places = _seeds(words, masks)
                hit = np.flatnonzero(texts.in_filter(sought.value, seeds)) if len(seeds) else []
                if not len(hit):
                    continue
                hit = hit[np.argsort(places[hit], kind="stable")]
                # Hits near each other share a stretch, which is cut before it grows long.
                for group in np.split(hit, np.flatnonzero(np.diff(places[hit] // context)) + 1):
                    start = max(0, places[group[0]] - context)
                    rows.append(row)
                    starts.append(start)
                    stretches.append(words[start : places[group[-1]] + SPAN + context])
                    lists.append((seeds[group], places[group] - start))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()), _long_lists(stretches), _seed_lists(lists)],
                ["doc_id", "start", "words", "seeds"],
            )

    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "item_id", "first_word", "item_word", "n_words", "n_changed"]
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            text, item, first = np.array(r["text"]), np.array(r["words"]), r["first"]
            same = text == item[first : first + len(text)]
            for start, end in runs(same, min(LEAST_WORDS, len(item))):
                out.append((r["doc_id"], r["item_id"], r["start"] + start, first + start, end - start, int((~same[start:end]).sum())))
        columns = list(zip(*out)) or [[]] * len(names)
        kinds = [pa.int64()] * 2 + [pa.int32()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def runs(same: np.ndarray, least: int) -> list[tuple[int, int]]:
    """The longest run of at least ``least`` words, and in the same way those before and after it."""
    out, parts = [], [(0, len(same))]
    while parts:
        low, high = parts.pop()
        start, end = longest_run(same[low:high])
        if end - start >= least:
            out.append((low + start, low + end))
            parts += [(low, low + start), (low + end, high)]
    return sorted(out)


def longest_run(same: np.ndarray) -> tuple[int, int]:
    """The longest stretch that begins and ends with an equal word and in which at least
    LEAST_SHARE of the words are equal."""
    lead = np.concatenate([[0.0], np.cumsum(same - LEAST_SHARE)])
    equal = np.flatnonzero(same)
    best = (0, 0)
    # Stretches start where the running sum is lower than at any earlier equal word.
    for start in equal[lead[equal] < np.minimum.accumulate(np.concatenate([[np.inf], lead[equal]]))[:-1]]:
        end = equal[lead[equal + 1] >= lead[start] - 1e-9][-1] + 1
        if end - start > best[1] - best[0]:
            best = (int(start), int(end))
    return best
