"""Toxic passages as maximum-scoring segments of token log-odds.

A word's log-odds of standing in a toxic text come from document counts with Dirichlet priors:
each stem (first letters) leans on the next shorter one and a word on its longest stem, so rare
and unseen forms score like their kin. Scans find every maximal segment of each text. How
often clean texts reach a score by chance follows the tail of an extreme-value distribution,
which makes segments of texts of any length comparable."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.texts import checkpoint, sampled, slices, text_place, text_slices, words

STEMS = range(3, 8)
PRIOR = 2.0
MOST_CERTAIN = 0.99
#: What a word without toxic leaning costs a segment, and so does one that already stood among
#: the last NEAR words. After more words than that, what lies between outweighs it.
STEP = 1.0
NEAR = 20
SLICE_BYTES = 2 << 20
#: Toxic texts that a word or stem must stand in to count.
SUPPORT = 3
EDGES = ".,;:!?\"'()[]{}<>*_-#$%&|~`"
PASSAGES = "array<struct<first_word:int,last_word:int,score:double>>"


@dataclass
class ToxicityModel:
    scores: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    cut: float = np.inf


def fit_toxicity(labelled: DataFrame, max_rows: int = 100_000) -> ToxicityModel:
    """A model from rows of (text, label): 1 toxic, 0 clean, others ignored. About ``max_rows``
    texts are used, chosen by a hash of the row, which bounds the model on any corpus; more
    rows teach it rarer words and need more of the driver's memory. It is calibrated on
    a quarter of the texts, told apart by a hash so that copies stay together, with counts of
    the others; then all are counted. Without rows of both labels, or without a word that leans
    to toxic texts, no text is toxic."""
    labelled = sampled(labelled.where("label IN (0, 1)"), max_rows)
    held = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    model = ToxicityModel(_log_odds(labelled.where(~held)))
    if not model.scores:
        return ToxicityModel({})

    found = checkpoint(score_toxicity(labelled.where(held), model).select("row.label", "n_words", "passages"))
    tail = found.where("label = 0").agg(
        F.sum("n_words").alias("words"), F.sum(F.size("passages")).alias("n"),
        F.sum(F.aggregate("passages", F.lit(0.0), lambda a, p: a + p["score"])).alias("score"),
    ).first()
    model.decay = (tail["n"] + 1) / ((tail["score"] or 0.0) + 1) if tail["n"] else 1.0
    model.rate = ((tail["n"] or 0) + 1) / ((tail["words"] or 0) + 1)
    rarity = F.round(_rarity(model) * 4) / 4
    seen = found.where(F.size("passages") > 0).select(rarity.alias("x"), "label").groupBy("x").pivot("label", [0, 1]).count().fillna(0).toPandas()
    model.cut = _best_cut(seen.sort_values("x"))
    model.scores = _log_odds(labelled)
    return model


def _log_odds(labelled: DataFrame) -> dict[str, float]:
    """The words and stems (after ^) that lean to toxic texts, against the share of those."""
    totals = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return {}
    share = totals[1] / sum(totals.values())
    counts = labelled.mapInArrow(_counted, "token string, toxic long, held long")
    counts = checkpoint(counts.groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("held").alias("held")))
    leaning = counts.where((F.col("toxic") >= SUPPORT) & (F.col("toxic") > share * F.col("held"))).toPandas()
    known = {t: (a, n) for t, a, n in leaning.itertuples(index=False)}
    chance: dict[str, float] = {}
    for token in sorted(known, key=lambda t: (not t.startswith("^"), len(t))):
        toxic, n = known[token]
        # However toxic its kin, a token is certain only by its own counts.
        kin = min(_of_kin(chance, token.lstrip("^"), share), MOST_CERTAIN)
        chance[token] = (toxic + PRIOR * kin) / (n + PRIOR)
    base = np.log(share / (1 - share))
    scores = {t: float(np.log(p / (1 - p)) - base) for t, p in chance.items()}
    return {t: s for t, s in scores.items() if s > STEP}


def _of_kin(known: dict[str, float], word: str, other: float) -> float:
    """What is known of the longest stem that is shorter than the word."""
    return next((known[stem] for n in reversed(STEMS) if n < len(word) and (stem := "^" + word[:n]) in known), other)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(row, n_words, passages, score) for every row of ``docs``; row holds its columns.

    ``passages`` are the maximal segments of the column text: first and last word, counted
    from 0, and score. ``score`` is 0 to 1; from 0.5 the text is toxic. Texts without passages,
    null and empty ones among them, score 0. A word that comes again within NEAR words is no
    new evidence."""
    place = text_place(docs)
    given = docs.sparkSession.sparkContext.broadcast(model.scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = given.value
        for rows, texts in text_slices(batches, place, SLICE_BYTES):
            codes, bounds, vocabulary = words(texts)
            of_word = np.array([scores.get(w) or _of_kin(scores, w, 0.0) for w in _bare(vocabulary).to_numpy(zero_copy_only=False).tolist()])
            hits = np.flatnonzero(of_word[codes]) if len(codes) else np.zeros(0, np.int64)
            hits = hits[first_places(hits, codes[hits], np.searchsorted(bounds, hits, side="right"))]
            cuts = np.searchsorted(hits, bounds)
            found = [segments(hits[a:b] - start, of_word[codes[hits[a:b]]]) for a, b, start in zip(cuts[:-1], cuts[1:], bounds[:-1])]
            passages = [[{"first_word": a, "last_word": b, "score": s} for a, b, s in x] for x in found]
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([rows, pa.array(np.diff(bounds), pa.int64()), pa.array(passages, kind)], ["row", "n_words", "passages"])

    rows = docs.select(F.struct("*").alias("row"))
    scored = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, n_words long, passages {PASSAGES}")
    chance = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(float(model.cut)) - _rarity(model)))
    return scored.withColumn("score", F.when(F.size("passages") > 0, chance).otherwise(0.0))


def _rarity(model: ToxicityModel):
    """Minus the logarithm of how many segments as good as the text's best one a clean text of
    its length holds by chance."""
    best = F.coalesce(F.array_max(F.transform("passages", lambda p: p["score"])), F.lit(0.0))
    return best * model.decay - F.log((F.col("n_words") + 1) * model.rate)


def _best_cut(seen) -> float:
    """The middle of the range of cuts with the fewest errors."""
    if seen.empty:
        return np.inf
    x, clean, toxic = (seen[c].to_numpy(float) for c in ("x", "0", "1"))
    wrong = np.concatenate([[clean.sum()], clean.sum() - np.cumsum(clean) + np.cumsum(toxic)])
    edges = np.concatenate([[x[0] - 1], x, [x[-1] + 1]])
    best = np.flatnonzero(wrong == wrong.min())
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def first_places(places: np.ndarray, codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which of the words at rising ``places`` don't come again within NEAR words of their text."""
    order = np.lexsort((places, codes))
    place, code, text = places[order], codes[order], texts[order]
    again = np.append(False, (code[1:] == code[:-1]) & (text[1:] == text[:-1]) & (place[1:] - place[:-1] <= NEAR))[: len(place)]
    first = np.ones(len(places), bool)
    first[order[again]] = False
    return first


def segments(places: np.ndarray, values: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments of a text whose words at ``places`` score ``values`` and all
    others -STEP, in one pass: the best segment, and in the same way those before and after it.

    Each candidate knows the text's total before it and with it, and the last earlier candidate
    with a lower total before it. A new one is joined with that candidate if this gives a
    higher total, so every candidate is joined or skipped once."""
    found: list[tuple[int, int, float, float, int]] = []
    passed = 0.0
    for k, (place, value) in enumerate(zip(places.tolist(), values.tolist())):
        first, before, after = place, passed - STEP * (place - k), passed + value - STEP * (place - k)
        passed += value
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= after:
                break
            first, before = found[lower][0], found[lower][2]
            earlier = found[lower][4]
            del found[lower:]
            lower = earlier
        found.append((first, place, before, after, lower))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _bare(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(vocabulary), characters=EDGES)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, and how many toxic ones, hold each word and each stem (after ^)."""
    for part in slices(batches, "text", SLICE_BYTES):
        codes, bounds, vocabulary = words(part["text"])
        bare = _bare(vocabulary)
        mark, nothing = pa.scalar("^", bare.type), pa.scalar("", bare.type)
        stems = [
            pc.if_else(pc.greater(pc.utf8_length(bare), n), pc.binary_join_element_wise(mark, pc.utf8_slice_codeunits(bare, 0, n), nothing), "")
            for n in STEMS
        ]
        text = np.repeat(np.arange(part.num_rows), np.diff(bounds))
        toxic = part["label"].to_numpy(zero_copy_only=False) == 1
        for tokens in (x.dictionary_encode() for x in (bare, *stems)):
            n = len(tokens.dictionary)
            once = np.unique(text * n + tokens.indices.to_numpy(zero_copy_only=False)[codes]) if len(codes) else np.zeros(0, np.int64)
            token, holder = once % max(n, 1), once // max(n, 1)
            yield pa.RecordBatch.from_arrays(
                [tokens.dictionary.cast(pa.string()), pa.array(np.bincount(token[toxic[holder]], minlength=n), pa.int64()),
                 pa.array(np.bincount(token, minlength=n), pa.int64())],
                ["token", "toxic", "held"],
            ).filter(pc.not_equal(tokens.dictionary, ""))
