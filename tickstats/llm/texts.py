"""Shared text helpers of the corpus operators: slices of bounded size, words, hashes,
shingle sets, fixed-size filters, and checkpoints in the cluster's shared folder."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20
FILTER_BITS, FILTER_SHIFTS = 24, (40, 13)
PRIME = np.uint64(0x9E3779B97F4A7C15)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; where it is unset, one beside the
    tables of the warehouse."""
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints").rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage in the shared folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table of its own in the shared folder. Unlike a checkpoint it is compressed,
    and what reads it reads only the columns it needs."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices whose texts hold about ``limit`` bytes;
    a longer text forms a slice of its own."""
    give_back()
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(size) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            # A copy: some Arrow string functions misread a view that starts inside its buffer.
            yield batch.take(pa.array(np.arange(start, end)))
        give_back()


def give_back() -> None:
    """Return free memory to the system, Arrow's and the C library's. Python workers live on and
    share an executor's memory with the other stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], place: int, limit: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(rows, texts) in slices of about ``limit`` bytes of text, from batches whose column row
    holds the text as its field number ``place``, so that no text is sent twice."""
    for batch in batches:
        rows = batch["row"]
        texts = pa.RecordBatch.from_arrays([pc.struct_field(rows, [place]).cast(pa.string()), pa.array(np.arange(len(rows)))], ["text", "k"])
        for part in slices(iter([texts]), "text", limit):
            yield rows.slice(part["k"][0].as_py(), part.num_rows), part["text"]


def sampled(labelled: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of (text, label), or all if they are fewer, chosen by a hash of all
    columns: with an identifier among them, copies of a text are chosen one by one."""
    share = min(1.0, max_rows / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64(F.lit("fit"), *labelled.columns), F.lit(1 << 20)) < int(share * (1 << 20)))
    return chosen.select(F.col("text").cast("string"), F.col("label").cast("int"))


def text_place(docs: DataFrame) -> int:
    return [c.lower() for c in docs.columns].index("text")


def words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(codes, bounds, vocabulary): text i has the words vocabulary[codes[bounds[i]:bounds[i + 1]]].
    Words are the longest runs without ASCII white space; A-Z are lower-cased if asked."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    empty = pc.index(flat.dictionary, pa.scalar("", flat.dictionary.type)).as_py()
    if empty >= 0:  # white space at either end of a text
        keep = codes != empty
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        codes = codes[keep]
    return codes, bounds, flat.dictionary


def hashed(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's set of ``size``-word shingles as sorted distinct 64-bit hashes. A text of
    fewer words has its whole sequence as its one shingle; one without words has none."""
    codes, bounds, vocabulary = words(texts)
    word = hashed(vocabulary)[codes]
    rolled = np.zeros(max(len(word) - size + 1, 0), np.uint64)
    for j in range(size):
        rolled = mixed(rolled * PRIME + word[j : j + len(rolled)])
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= size:
            yield np.unique(rolled[start : end - size + 1])
        elif end == start:
            yield np.zeros(0, np.uint64)
        else:
            short = np.full(1, end - start, np.uint64)
            for w in word[start:end]:
                short = mixed(short * PRIME + w)
            yield short


def membership_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A Bloom filter of fixed size (2 MB) over the hashes in ``column``: whatever the number
    of keys, ``in_filter`` never misses one of them. It prunes before a join, which decides."""
    places = F.array(*(F.shiftrightunsigned(column, s).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for s in FILTER_SHIFTS))
    cells = keys.select(F.explode(places).alias("place")).select(
        F.shiftright("place", 5).cast("int").alias("cell"),
        F.expr("shiftleft(1L, cast(place & 31 AS int))").alias("bit"),
    )
    table = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bitmap[table["cell"].to_numpy()] = table["bits"].to_numpy().astype(np.uint32)
    return bitmap


def in_filter(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for shift in FILTER_SHIFTS:
        place = (keys.view(np.uint64) >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
        found &= (bitmap[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
    return found


def bounds_of(lists: list) -> np.ndarray:
    """Arrow list offsets of consecutive sequences."""
    return np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))]).astype(np.int32)
