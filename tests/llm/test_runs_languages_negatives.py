"""Periodic runs and hard negatives against brute force, and languages on held-out texts. All
rows are made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstats.llm.hard_negatives import Block, hard_negatives
from tickstats.llm.language_id import GROUP, fit_languages, identify
from tickstats.llm.periodic_runs import periodic_runs, runs_of


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) by trying every period everywhere."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            end = i
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end - i + q >= max(least, 4 * q):
                found.setdefault((i, end - i + q), q)
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def repeating(random: np.random.Generator) -> np.ndarray:
    """Words of which some stretches repeat, also within the stretches that repeat."""
    parts = [np.zeros(0, np.int64)]
    for _ in range(random.integers(0, 5)):
        block = random.integers(0, random.integers(1, 6), random.integers(1, 60))
        if random.random() < 0.3:
            block = np.tile(block[: random.integers(1, 6)], 12)[: random.integers(8, 60)]
        parts.append(np.tile(block, random.integers(1, 9))[random.integers(0, len(block)) :])
    return np.concatenate(parts)


def test_runs_are_those_of_trying_every_period():
    random, total = np.random.default_rng(5), 0
    for _ in range(150):
        texts = [repeating(random) for _ in range(4)]
        found = runs_of(np.concatenate(texts), np.cumsum([0, *map(len, texts)]), 6)
        for k, words in enumerate(texts):
            wanted = all_runs(words.tolist(), 6)
            assert [r[1:] for r in zip(*(x.tolist() for x in found)) if r[0] == k] == wanted
            total += len(wanted)
    assert total > 500


def test_runs_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a a  a\na a A"), (5, "x " + "b c " * 5), (5, "x " + "b c " * 5), (6, "w " * 200_000), (7, "ä ö " * 6)]
    docs = spark.createDataFrame(rows, "runs long, text string")
    found = sorted((r.row.runs, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert found == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a a a a a A"), *[(5, [(1, 10, 2)], "x b c")] * 2,
                     (6, [(0, 200_000, 1)], "w"), (7, [(0, 6, 1)], "ä ö")]
    assert periodic_runs(docs.limit(0)).count() == 0


def wanted_negatives(rows, anchors):
    """Every row against every anchor."""
    rows = [(i, label, np.floor(np.array(v, float) * 256).astype(int)) for i, label, v in rows]
    out = []
    for i, label, a in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(v @ a), j, other) for j, other, v in rows)
        for s, j, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
            near = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            out += [(i, j, rank + 1, k, -s, -t) for rank, (t, k, _) in enumerate(near)]
    return sorted(out)


def test_hard_negatives_are_those_of_scoring_all_rows(spark):
    random = np.random.default_rng(3)
    # Few directions, so that many scores tie, and some labels with fewer rows than are asked for.
    rows = [(k, int(k % 7 and k % 3), (random.integers(-2, 3, 6) / 4).tolist()) for k in range(700)]
    odd = [(1000, None, [1.0] * 6), (1001, 1, None), (1002, 1, [None] * 6), (1003, 2, [float("nan")] * 6), (1004, 2, [float("inf")] * 6), (None, 1, [1.0] * 6)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<double>, rank int").repartition(5)
    found = sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect()))
    assert found == wanted_negatives(rows, range(0, 700, 50)) and len(found) > 300
    assert hard_negatives(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_rows_far_below_the_window_are_left_unread():
    vectors = np.column_stack([np.arange(5000), np.arange(5000)[::-1] // 1000])
    block = Block(np.arange(5000), np.zeros(5000, int), vectors)
    best = [(np.zeros(0, int), np.zeros(0, int))]
    scored = block.search(-1, 0, np.array([3, 1]), np.array([[0, 1 << 40]]), best, 3, True)
    assert best[0][1].tolist() == [4999, 4998, 4997]
    assert scored < 500


TONGUES = {"aa": "kalo mino tare sulo", "bb": "strun gwelt pfrok schind", "cc": "xiaou zhequ wuyei qianx"}


@pytest.fixture(scope="module")
def spoken(spark):
    """Texts of three invented languages."""
    random = np.random.default_rng(9)

    def text(lang):
        parts = "".join(TONGUES[lang].split())
        return " ".join("".join(parts[i : i + 3] for i in random.integers(0, len(parts) - 3, 2)) for _ in range(random.integers(3, 60)))

    return spark.createDataFrame([(k, text(lang), lang) for k, lang in enumerate(list(TONGUES) * 60)], "score long, text string, lang string")


def test_languages_of_unseen_texts(spark, spoken):
    model = fit_languages(spoken.where("score < 90"))
    found = identify(spoken.where("score >= 90"), model).select("row.*", "lang_pred", F.col("score").alias("sure")).collect()
    assert len(found) == 90 and all(r.lang == r.lang_pred and 0.5 < r.sure <= 1 for r in found)


def test_languages_of_odd_texts(spark, spoken):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- 3!"), (4, "Strungwelt, PFROK"), (5, "strun" * 400_000)], "lang_pred int, text string")
    found = {r.row.lang_pred: r.lang_pred for r in identify(odd, fit_languages(spoken)).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "bb", 5: "bb"}
    nothing = fit_languages(spoken.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in identify(odd, nothing).collect()} == {("und", 0.0)}


def test_more_languages_than_one_group_of_bits(spark):
    alphabet = [chr(0x4E00 + 4 * k) for k in range(GROUP + 5)]
    rows = [(f"{c}{chr(ord(c) + 1)}{chr(ord(c) + 2)} " * 3, f"l{k:03}") for k, c in enumerate(alphabet) for _ in range(3)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    assert identify(texts, fit_languages(texts)).where("row.lang <> lang_pred").count() == 0
