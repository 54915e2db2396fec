"""Language identification by one filter that returns languages as bits.

The filter is a Bloom filter cut into slices, one per language: each place holds one bit for
every language, so a look-up of a letter n-gram combines a few places and gives all languages
that contain it at once. A text's language is the one that contains most of its n-grams,
after taking off what a slice as full as that language's returns by chance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.texts import PRIME, mixed, slices, words

FILTER_BITS, HASH_SHIFTS = 20, (0, 20, 40)
#: Languages in one group of bits; more languages take further groups.
GROUP = 63
#: A language contains an n-gram that its words hold at least this often, and this often
#: against the language that holds it most. The first bounds what a slice takes up.
LEAST_RATE, LEAST_PART, LEAST_COUNT = 5e-5, 0.2, 2
UNKNOWN = "und"
SLICE_BYTES = 2 << 20
CHUNK = 1 << 20


@dataclass
class LanguageModel:
    languages: list[str]
    masks: np.ndarray
    by_chance: np.ndarray


def fit_languages(labelled: DataFrame, per_language: int = 20_000) -> LanguageModel:
    """A model from rows of (text, lang), without those that have no lang. About ``per_language``
    texts of each language are used, chosen by a hash of the row, and all of a rarer one. A
    word counts once per text. The filter has a fixed size, whatever the number of rows."""
    labelled = labelled.where("lang IS NOT NULL")
    shares = labelled.groupBy("lang").agg((F.lit(per_language * 2.0**20) / F.count("*")).alias("share"))
    chosen = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64(F.lit("fit"), *labelled.columns), F.lit(1 << 20)) < F.col("share"))
    labelled = chosen.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = labelled.mapInArrow(_counted, "gram long, lang string, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n")).persist()
    try:
        totals = {r["lang"]: r["n"] for r in counts.where("gram IS NULL").collect()}
        languages = sorted(lang for lang, n in totals.items() if n)
        masks = np.zeros((-(-len(languages) // GROUP), 1 << FILTER_BITS), np.uint64)
        if languages:
            known = labelled.sparkSession.createDataFrame([(lang, i // GROUP, 1 << i % GROUP, totals[lang]) for i, lang in enumerate(languages)],
                                                          "lang string, part int, bit long, words long")
            rated = counts.where("gram IS NOT NULL").join(F.broadcast(known), "lang").withColumn("rate", F.col("n") / F.col("words"))
            highest = rated.groupBy("gram").agg(F.max("rate").alias("highest"))
            held = rated.join(highest, "gram").where(
                (F.col("n") >= LEAST_COUNT) & (F.col("rate") >= LEAST_RATE) & (F.col("rate") >= LEAST_PART * F.col("highest"))
            )
            places = F.array(*(F.shiftrightunsigned("gram", s).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for s in HASH_SHIFTS))
            table = held.select("part", "bit", F.explode(places.cast("array<int>")).alias("place")).groupBy("part", "place").agg(F.bit_or("bit").alias("bits")).toArrow()
            masks[table["part"].to_numpy(), table["place"].to_numpy()] = table["bits"].to_numpy().astype(np.uint64)
    finally:
        counts.unpersist()
    full = np.array([_has(masks[i // GROUP], i).mean() for i in range(len(languages))])
    return LanguageModel(languages, masks, full ** len(HASH_SHIFTS))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(row, lang_pred, score) for every row of ``docs``; row holds its columns.

    ``score``, 0 to 1, is the winner's part of all languages' n-grams. Texts that are null or
    have no letter are ``und`` with score 0, as are all texts if no language was learned. Of
    languages that tie, the first by name wins."""
    given = docs.sparkSession.sparkContext.broadcast((model.languages, model.masks, model.by_chance))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*given.value)
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for part in slices(batches, "text", SLICE_BYTES):
            codes, bounds, vocabulary = words(part["text"], lower=False)
            held, grams = _held(vocabulary, model)
            text = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            n = np.bincount(text, grams[codes], part.num_rows)
            found = np.zeros((len(model.languages) + 1, part.num_rows))
            for i, chance in enumerate(model.by_chance):
                found[i] = (np.bincount(text, held[i][codes], part.num_rows) - n * chance) / max(1 - chance, 1e-9)
            found = np.maximum(found, 0.0)
            best = np.where(n > 0, found[:-1].argmax(axis=0), len(model.languages)) if model.languages else np.zeros(part.num_rows, np.int64)
            score = found[best, np.arange(part.num_rows)] / np.maximum(found.sum(axis=0), 1e-9)
            yield pa.RecordBatch.from_arrays([part["row"], names.take(pa.array(best)), pa.array(score)], ["row", "lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def letter_grams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word number, hash) of the n-grams of all words: three letters in lower case, where the
    edges of a word and what is not a letter count as one mark. Words without a letter have
    none. Long vocabularies come in several parts."""
    plain = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", " ")
    plain = pc.utf8_trim(plain, characters=" ")
    sizes = pc.utf8_length(plain).to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.where(sizes > 0, sizes + 2, 0)
    joined = "  ".join(pc.filter(plain, pc.not_equal(plain, "")).to_pylist())
    letters = np.frombuffer(f" {joined} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(sizes)), sizes)
    for start in range(0, len(word), CHUNK):
        part, own = letters[start : start + CHUNK + 2], word[start : start + CHUNK + 2]
        inside = np.flatnonzero(own[2:] == own[:-2])
        yield own[inside], mixed(((part[:-2] * PRIME + part[1:-1]) * PRIME + part[2:])[inside])


def _held(vocabulary: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """How many n-grams of each word each language contains, and how many there are."""
    held, grams = np.zeros((len(model.languages), len(vocabulary))), np.zeros(len(vocabulary))
    for word, gram in letter_grams(vocabulary):
        grams += np.bincount(word, minlength=len(grams))
        places = [(gram >> np.uint64(s)) & np.uint64((1 << FILTER_BITS) - 1) for s in HASH_SHIFTS]
        for part, masks in enumerate(model.masks):
            bits = np.bitwise_and.reduce([masks[p] for p in places])
            for i in range(part * GROUP, min((part + 1) * GROUP, len(held))):
                held[i] += np.bincount(word, _has(bits, i), len(grams))
    return held, grams


def _has(bits: np.ndarray, language: int) -> np.ndarray:
    return (bits >> np.uint64(language % GROUP)) & np.uint64(1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many (text, word) pairs of each language each n-gram stands, and without an
    n-gram the number of all pairs."""
    for part in slices(batches, "text", SLICE_BYTES):
        codes, bounds, vocabulary = words(part["text"], lower=False)
        if not len(codes):
            continue
        langs = part["lang"].dictionary_encode()
        size = len(vocabulary)
        text = np.repeat(np.arange(part.num_rows), np.diff(bounds))
        once = np.unique(text * size + codes)
        lang = langs.indices.to_numpy(zero_copy_only=False)[once // size]
        per_word = [np.bincount(once[lang == i] % size, minlength=size) for i in range(len(langs.dictionary))]
        for word, gram in letter_grams(vocabulary):
            which, distinct = pd.factorize(gram)
            for i, counts in enumerate(per_word):
                n = np.bincount(which, counts[word], len(distinct)).astype(np.int64)
                yield _rows(distinct[n > 0].view(np.int64), langs.dictionary[i], n[n > 0])
        for i, counts in enumerate(per_word):
            yield _rows(pa.nulls(1, pa.int64()), langs.dictionary[i], np.array([counts.sum()]))


def _rows(gram, lang: pa.Scalar, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(gram, pa.int64()), pa.repeat(lang, len(n)).cast(pa.string()), pa.array(n, pa.int64())], ["gram", "lang", "n"])
