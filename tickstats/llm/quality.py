"""Text quality by a linear classifier on n-gram indicators (naive Bayes and hinge loss).

Features are a text's distinct words and the n-grams of its word shapes: letter case, digits
and punctuation, with a mark for a word that repeats the one before. Each indicator is scaled
by the logarithm of how much commoner it is in good texts, and dual coordinate descent fits a
hinge-loss model to the scaled indicators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.texts import PRIME, bounds_of, hashed, mixed, sampled, slices, text_place, text_slices, words

FEATURE_BITS = 18
LONGEST = 3
SLICE_BYTES = 2 << 20
SHAPES = ((r"\p{Lu}+", "X"), (r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]+", "x"), (r"\p{N}+", "9"))


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0


def fit_quality(labelled: DataFrame, max_rows: int = 10_000) -> QualityModel:
    """A model from rows of (text, label): 1 good, 0 poor, others ignored. About ``max_rows``
    texts are used, chosen by a hash of the row, so the fit has the same cost on any corpus.
    A fifth of each label's texts turns margins into chances; if a label has fewer than five,
    all texts do. Without rows of both labels every text scores one half."""
    table = sampled(labelled.where("label IN (0, 1)"), max_rows).mapInArrow(_described, "label int, features array<int>").toArrow().combine_chunks()
    label = table["label"].to_numpy() * 2 - 1
    if len(set(label.tolist())) < 2:
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), shift=0.0)
    lists = pa.concat_arrays(table["features"].chunks) if table["features"].num_chunks != 1 else table["features"].chunk(0)
    rows = [lists[k].values.to_numpy() for k in range(len(lists))]
    turn = np.where(label > 0, np.cumsum(label > 0), np.cumsum(label < 0))
    tune = turn % 5 == 0
    ratio = _log_ratio([r for r, t in zip(rows, tune) if not t], label[~tune])
    weights = ratio * hinge_fit([r for r, t in zip(rows, tune) if not t], label[~tune], ratio)
    margin = np.array([weights[r].sum() / np.sqrt(max(len(r), 1)) for r in rows])
    if len(set(label[tune].tolist())) < 2:
        tune = np.ones(len(rows), bool)
    return QualityModel(weights.astype(np.float32), *_sigmoid(margin[tune], label[tune] > 0))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(row, score) for every row of ``docs``; row holds its columns. ``score`` is 0 to 1, the
    chance that the column text is good. Null and empty texts have no features."""
    given = docs.sparkSession.sparkContext.broadcast((model.weights, model.slope, model.shift))
    place = text_place(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, shift = given.value
        for rows, texts in text_slices(batches, place, SLICE_BYTES):
            margin = np.array([weights[f].sum() / np.sqrt(max(len(f), 1)) for f in features(texts)], float)
            score = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -50, 50)))
            yield pa.RecordBatch.from_arrays([rows, pa.array(score)], ["row", "score"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature numbers of each text."""
    codes, bounds, vocabulary = words(texts, lower=False)
    shapes = vocabulary
    for pattern, sign in SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    shape = hashed(shapes)[codes]
    again = np.flatnonzero(codes[1:] == codes[:-1]) + 1
    shape[again[~np.isin(again, bounds)]] = PRIME
    grams = [hashed(pc.utf8_lower(vocabulary))[codes]]
    for n in range(1, LONGEST + 1):
        gram = np.full(len(shape), n, np.uint64)
        for j in range(n):
            gram[: len(shape) - j] = mixed(gram[: len(shape) - j] * PRIME + shape[j:])
        grams.append(gram)
    numbers = [(mixed(g) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for g in grams]
    for start, end in zip(bounds[:-1], bounds[1:]):
        parts = [numbers[0][start:end], *(g[start : max(start, end - n)] for n, g in enumerate(numbers[1:]))]
        yield np.unique(np.concatenate(parts))


def hinge_fit(rows: list[np.ndarray], label: np.ndarray, ratio: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights w that minimise |w|^2 / 2 plus ``cost`` times the hinge losses of the rows,
    whose features have the values ``ratio`` scaled to unit length per text, by dual
    coordinate descent: each step solves for one text's multiplier, kept from 0 to ``cost``."""
    w, alpha = np.zeros(len(ratio)), np.zeros(len(rows))
    values = [ratio[r] / np.sqrt(max(len(r), 1)) for r in rows]
    square = np.array([v @ v for v in values])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for k in order.permutation(len(rows)):
            if square[k]:
                slope = label[k] * (w[rows[k]] @ values[k]) - 1
                new = min(max(alpha[k] - slope / square[k], 0.0), cost)
                w[rows[k]] += (new - alpha[k]) * label[k] * values[k]
                alpha[k] = new
    return w


def _log_ratio(rows: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    good, poor = (np.bincount(np.concatenate([r for r, y in zip(rows, label) if y == sign]), minlength=1 << FEATURE_BITS) + 1.0 for sign in (1, -1))
    return np.log((good / good.sum()) / (poor / poor.sum()))


def _sigmoid(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The slope and shift that turn margins into chances, by Newton steps with a weak pull
    that keeps separable margins finite."""
    x = np.stack([margin / max(margin.std(), 1e-9), np.ones(len(margin))], axis=1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        beta += np.linalg.solve(curve, x.T @ (good - p) - 0.05 * beta)
    return float(beta[0] / max(margin.std(), 1e-9)), float(beta[1])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", SLICE_BYTES):
        found = list(features(part["text"]))
        lists = pa.ListArray.from_arrays(bounds_of(found), np.concatenate(found))
        yield pa.RecordBatch.from_arrays([part["label"], lists], ["label", "features"])
