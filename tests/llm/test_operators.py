"""The corpus operators against brute force, exact round trips and held-out labels, on small
rows made up here: nulls, empty and long texts, ties, repeated rows and clashing columns."""

import json
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstats.llm import graph, jaccard_join, queries, subwords
from tickstats.llm.archive import derived_records, digest
from tickstats.llm.decontamination import contaminated
from tickstats.llm.jaccard_join import _across, _sketch, near_duplicates
from tickstats.llm.packing import arranged, pack
from tickstats.llm.quality import fit_quality, score_quality
from tickstats.llm.sharding import planned, ring, shard
from tickstats.llm.subwords import Encoder
from tickstats.llm.texts import sampled
from tickstats.llm.token_counts import token_counts
from tickstats.llm.tool_calls import linked_calls
from tickstats.llm.toxicity import NEAR, ToxicityModel, first_places, fit_toxicity, score_toxicity, segments
from tickstats.llm.vector_index import near_vectors

DOCS = "doc_id long, text string, score double, row string, label int"


def text(start: int, n: int) -> str:
    return " ".join(f"w{k}" for k in range(start, start + n))


@pytest.fixture(scope="module")
def docs(spark):
    base = text(0, 200)
    rows = [(1, base), (2, base.replace("w100 ", "other ")), (3, base.upper()), (4, None), (5, ""), (6, "one two"), (7, "One  two"),
            (8, text(1000, 3000)), (8, text(1000, 3000)), (None, base), (9, " \n\t "), (10, text(150, 200))]
    return spark.createDataFrame([(i, t, 0.5, "x", 1) for i, t in rows], DOCS)


def test_near_duplicates_are_those_of_comparing_all_pairs(spark, docs):
    found = near_duplicates(docs, 3, 90).collect()
    classes = {r.doc_id: r.component_id for r in found}
    assert len(found) == 12
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, None: None, 9: 9, 10: 10}
    assert {r.doc_id: r.n_shingles for r in found} | {None: 198} == {1: 198, 2: 198, 3: 198, 4: 0, 5: 0, 6: 1, 7: 1, 8: 2998, None: 198, 9: 0, 10: 198}
    assert near_duplicates(docs.limit(0)).count() == 0


def classes_by_brute_force(rows, size, percent):
    sets = {}
    for i, t in rows:
        w = t.split()
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: top(i) for i in sets}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 60)])
def test_random_near_copies_form_the_classes_of_brute_force(spark, size, percent):
    # Made-up texts: chains of edits, several templates with own parts of many lengths, short texts.
    chance = random.Random(size)
    rows = []
    for family in range(6):
        shared = [f"f{family}w{k}" for k in range(chance.randint(20, 150))]
        for copy in range(45):
            words = list(shared)
            if copy % 3 == 0:  # a page of the template, with words of its own at the end
                words += [f"own{family}x{copy}x{k}" for k in range(chance.randint(0, len(shared) // 4))]
            else:
                for _ in range(chance.randint(0, 3)):
                    words[chance.randrange(len(words))] = f"new{chance.randint(0, 40)}"
            if copy % 15 == 1:  # later copies start from this one
                shared = words
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + k, " ".join(chance.choices("abc", k=chance.randint(0, 5)))) for k in range(30)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == classes_by_brute_force(rows, size, percent)


def test_template_pages_that_are_not_similar_enough_never_meet(spark):
    # 20000 made-up pages share 92 of 100 members, a similarity of 0.85; two more share 96.
    lists = spark.range(20000).select(F.lit(7).alias("shingle"), F.lit(8).alias("pos"), F.lit(100).alias("n"), F.col("id").alias("node"),
                                      F.lit(0).cast("long").alias("spread"), F.col("id").alias("component"))
    assert _across(lists, 90).count() == 0
    close = spark.range(20000, 20002).select(F.lit(7), F.lit(4), F.lit(100), "id", F.lit(0).cast("long"), "id")
    assert [tuple(r) for r in _across(lists.union(close), 90).collect()] == [(20000, 20001)]


def test_pairs_that_met_in_a_list_of_two_are_not_joined_again(spark, monkeypatch):
    # Made-up pairs of pages share 92 of 100 shingles each, a similarity of 0.85.
    rows = [(2 * k + side, text(1000 * k, 94) + " " + text(1000 * k + 200 + 100 * side, 8)) for k in range(20) for side in (0, 1)]
    given = []
    monkeypatch.setattr(jaccard_join, "_across", lambda lists, percent: given.append(lists.count()) or _across(lists, percent))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert given == [0] and all(r.component_id == r.doc_id for r in found)


def test_counts_and_packed_ids_are_the_tokenizers(spark, docs):
    path = queries.tokenizer("byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    for row in token_counts(docs, path).join(docs, "doc_id").collect():
        assert row.n_tokens == len(exact.encode(row.text or "", add_special_tokens=False).ids)
    path = queries.tokenizer("word_bpe_49k.json")
    exact, pieces = Tokenizer.from_file(path), pack(docs.where("doc_id <> 8"), path, 2, window=256).collect()
    for row in docs.where("doc_id <> 8").collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*exact.encode(row.text or "", add_special_tokens=False).ids, 2]
    for key in {p.sequence_id for p in pieces}:
        places = sorted((p.offset, p.length) for p in pieces if p.sequence_id == key)
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert pack(docs.limit(0), path, 2).count() == 0


def test_windows_are_nearly_full():
    sizes = np.random.default_rng(1).integers(1, 9000, 3000)
    row, start, length, place, offset = arranged(sizes, 4096)
    filled = np.bincount(place, length).astype(int)
    assert (np.bincount(row, length) == sizes).all() and filled.max() <= 4096
    assert (4096 - filled[filled & (filled - 1) != 0]).sum() < 0.005 * sizes.sum()


def test_shards_hold_equal_counts_and_a_new_one_moves_few(spark, docs):
    many = docs.crossJoin(spark.range(9).select("id"))
    rows = shard(many, "doc_id", 5).collect()
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(5)]
    assert len(rows) == 108 and all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    plan = planned([10] * len(ring(4)), [s for _, s in ring(4)], 4)
    assert sum(high - low for _, low, high, _, _ in plan) == 10 * len(ring(4))


def test_vector_links_match_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(60, 16))
    vectors = [*base, *(base[:20] + random.normal(scale=0.05, size=(20, 16))), base[0]]
    rows = [(k, [float(x) for x in v], 1) for k, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [], 1), (904, [None, 1.0], 1)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")).collect()}
    unit = np.array([np.float32(v) for v in vectors], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert sum(found[k].n_links for k in range(len(vectors))) >= 0.9 * links.sum()
    assert all(found[k].n_links <= links[k] for k in range(len(vectors)))
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 905))


def test_benchmark_passages_survive_substitutions(spark):
    item = text(0, 40)
    changed = item.replace("w12 ", "x ").replace("w25 ", "y ")
    rows = [(1, f"{text(500, 90)} {item} {text(700, 90)}"), (2, f"a {changed} b"), (3, text(500, 300)), (4, None), (5, text(0, 9))]
    bench = spark.createDataFrame([(7, item.title()), (8, None), (9, "too short")], "item_id long, text string")
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_changed) for r in found} == {(1, 7, 90, 40, 0), (2, 7, 1, 40, 2)}


def test_passages_are_found_wherever_a_fifth_of_the_words_change(spark):
    items = {n: text(100 * n, n).split() for n in (*range(8, 17), 60)}
    changed = [(n, gone) for n in range(8, 17) for gone in combinations(range(1, n - 1), n // 5)]
    changed += [(60, tuple(range(first, 59, step))) for step in (5, 6) for first in range(1, step)]
    rows = [(k, " ".join("other" if i in gone else w for i, w in enumerate(items[n]))) for k, (n, gone) in enumerate(changed)]
    bench = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.n_words, r.n_changed) for r in found} == {(k, n, n, len(gone)) for k, (n, gone) in enumerate(changed)}


def test_all_passages_of_an_item_are_given_whole(spark):
    item = text(0, 700)
    rows = [(1, f"{text(2000, 30)} {item} {text(3000, 300)} {text(100, 50)} {text(4000, 9)} {text(100, 50)}"), (2, f"{text(0, 20)} {text(5000, 40)} {text(60, 20)}")]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.first_word, r.item_word, r.n_words) for r in found) == [
        (1, 30, 0, 700), (1, 1030, 100, 50), (1, 1089, 100, 50), (2, 0, 0, 20), (2, 60, 60, 20),
    ]


def test_segments_are_maximal():
    assert segments(np.array([3, 4, 30]), np.array([5.0, 4.0, 6.0])) == [(3, 4, 9.0), (30, 30, 6.0)]
    assert segments(np.array([0, 3]), np.array([5.0, 5.0])) == [(0, 3, 8.0)]
    assert segments(np.array([], int), np.array([])) == []


def test_segments_are_those_of_trying_all():
    """A word that comes again within NEAR words costs as much as a neutral one."""

    def best(low, high):
        scored = [(0.0, 0, 0), *((sum(score[i : j + 1]), -j, i) for i in range(low, high) for j in range(i, high))]
        total, last, first = max(scored)
        return [*best(low, first), (first, -last, total), *best(1 - last, high)] if total > 0 else []

    value, rng = np.array([1.375, 2.125, 3.5, 5.25, 7.0]), np.random.default_rng(5)
    for _ in range(200):
        word = rng.integers(0, 25, 60)
        near = [w in word[max(0, k - NEAR) : k] for k, w in enumerate(word)]
        score = [-1.0 if w > 4 or again else float(value[w]) for w, again in zip(word, near)]
        places = np.flatnonzero(word < 5)
        places = places[first_places(places, word[places], np.zeros(len(places), int))]
        assert segments(places, value[word[places]]) == best(0, 60)


def test_a_long_text_of_one_toxic_word_takes_no_time(spark):
    # Words and scores made up for the test.
    words = np.tile([0, 1], 50_000)
    assert len(first_places(np.arange(100_000), words, words * 0)) == 100_000
    rising = segments(np.arange(0, 300_000, 3), np.where(np.arange(100_000) % 2, 2.25, 1.5))
    assert len(rising) == 100_000
    model = ToxicityModel({"bad": 4.0}, cut=8.0)
    row = score_toxicity(spark.createDataFrame([("bad " * 1_000_000,)], "text string"), model).first()
    assert [tuple(p) for p in row.passages] == [(0, 0, 4.0)]


def test_few_toxic_labels_make_no_text_toxic(spark):
    rows = [("bad words", 1), ("good words", 0), ("more good words", 0)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    texts = spark.createDataFrame([(None,), ("",), ("bad words",)], "text string")
    assert {r.score for r in score_toxicity(texts, model).collect()} == {0.0}


def test_quality_is_learned_from_few_labels_too(spark):
    for labels in ([1, 0], [0, 1, 1, 1, 1, 1], [1, 1, 1], []):
        rows = [(k, f"{'fine' if y else 'POOR!!'} text {k}", y) for k, y in enumerate(labels)]
        docs = spark.createDataFrame([*rows, (None, None, None)], "row int, text string, label int")
        scores = {r.row.label: r.score for r in score_quality(docs, fit_quality(docs)).collect()}
        assert all(0 <= x <= 1 for x in scores.values())
        assert scores[1] > scores[0] if len(set(labels)) == 2 else set(scores.values()) == {0.5}


def test_copies_of_a_text_are_sampled_one_by_one(spark):
    rows = spark.range(4000).selectExpr("id", "IF(id % 2 = 0, 'same good text', concat('POOR!! text ', id)) AS text", "cast(id % 2 = 0 AS int) AS label")
    assert 300 < sampled(rows, 1000).where("label = 1").count() < 700


def test_toxic_passages_are_found_after_single_toxic_words(spark):
    # Words and scores made up for the test.
    model = ToxicityModel({f"bad{k}": 4.0 for k in range(5)}, cut=8.0)
    single, dense = " ".join(f"bad{k} {text(0, 20)}" for k in range(5)), " ".join(model.scores)
    rows = [(1, single), (2, f"{single} {dense}"), (3, f"{dense} {text(0, 40)} {dense}")]
    found = {r.row.doc_id: r for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert found[1].score < 0.5 <= min(found[2].score, found[3].score)
    assert [(p.first_word, p.last_word, p.score) for p in found[2].passages][-1] == (105, 109, 20.0)
    assert [(p.first_word, p.last_word, p.score) for p in found[3].passages] == [(0, 4, 20.0), (45, 49, 20.0)]


def test_rare_toxic_words_count_in_a_large_corpus(spark):
    # Texts made up for the test; three toxic ones hold a word of their own.
    common = F.concat_ws(" ", F.transform(F.sequence(F.lit(100), F.lit(799)), lambda k: F.concat(F.lit("w"), k)))
    rare = F.when(F.col("id").isin(1, 3, 5), "rareword").otherwise("")
    labelled = spark.range(12_000).select(F.concat_ws(" ", "id", common, rare).alias("text"), (F.col("id") % 2).alias("label"))
    assert "rareword" in fit_toxicity(labelled).scores


@pytest.mark.parametrize("job, label, bar", [(queries.document_quality, "quality", 0.95), (queries.document_toxicity, "toxic", 0.9)])
def test_held_out_labels(spark, medium, job, label, bar):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = job(spark, medium).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert sum(a == b for a, b in rows) >= bar * len(rows)


def test_archive_records_refer_to_their_source(spark):
    page = "<html><head><title>A &amp; B</title></head><body><script>x='</p>'</script><p>One<p>Two <a href='/c'>c</a></body></html>"
    rows = [("<urn:1>", "http://h/x", "2025", "HTTP/1.1 200 OK\r\nServer: s\r\n\r\n", page, 1), (None, None, None, None, None, 2)]
    source = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_header string, text string, block int")
    about, plain, *empty = sorted(derived_records(source).collect(), key=lambda r: (r.row.block, r.record_type == "conversion"))
    assert plain.block == "One\nTwo c" and plain.block_digest == digest("One\nTwo c") and plain.source_digest == digest(page)
    assert json.loads(about.block)["links"] == ["http://h/c"] and json.loads(about.block)["title"] == "A & B"
    assert about.refers_to == plain.refers_to == "<urn:1>" and len(empty) == 2 and empty[1].block == ""


def test_archive_records_of_broken_pages(spark):
    """Made-up pages of a megabyte whose tags, comments and quotes never end."""
    parts = ["<a ", "<script ", "<!--", '<a href="', "<title>", "<", "&#99999"]
    pages = [(part * (1_000_000 // len(part)), None) for part in parts] + [("&#" + "9" * 5000 + "; <p>x", "sha1:KNOWN")]
    rows = [(f"<urn:{k}>", "http://h/", None, None, page, known) for k, (page, known) in enumerate(pages)]
    source = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_header string, text string, payload_digest string")
    found = {(r.refers_to, r.record_type): r for r in derived_records(source).collect()}
    assert len(found) == 16 and found["<urn:0>", "conversion"].block.startswith("<a <a")
    assert found["<urn:7>", "conversion"].block == "\ufffd\nx"
    assert found["<urn:7>", "metadata"].source_digest == "sha1:KNOWN"


SCHEMAS = {"f": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}}}
CALLS = "conv_id long, call_id string, name string, arguments string, needs array<string>"
RESULTS = "conv_id long, call_id string, content string"


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Calls made up for the test.
    calls = [(1, "a", "f", '{"q": "x"}', []), (1, "b", "f", '{"q": "y", "z": 1}', ["a"]), (1, "c", "g", "{}", ["b"]), (1, "d", "f", "{", None),
             (2, "a", "f", '{"q": 1}', ["b"]), (2, "b", "f", '{"q": "x"}', ["a"]), (3, "a", "f", '{"q": "x"}', ["gone"]), (None, "a", "f", "{}", [])]
    results = spark.createDataFrame([(1, "a", "r"), (1, "a", "s"), (1, "b", "r")], RESULTS)
    found = {(r.conv_id, r.call_id): r for r in linked_calls(spark.createDataFrame(calls, CALLS), results, SCHEMAS).collect()}
    assert {k: (r.level, r.problem) for k, r in found.items()} == {
        (1, "a"): (0, None), (1, "b"): (1, None), (1, "c"): (2, "unknown tool"), (1, "d"): (0, "not JSON"),
        (2, "a"): (None, "arguments.q: not of type string"), (2, "b"): (None, "circle"), (3, "a"): (0, "missing need"),
    }
    assert found[1, "a"].line == '{"arguments":{"q":"x"},"id":"a","name":"f","result":"r"}'


def test_odd_tool_calls_are_reported_and_none_is_lost(spark):
    # Calls made up for the test, some of them deliberately broken.
    odd = ['{"q": "x", "n": 1e999}', '{"q": "x", "m": 1e999}', r'{"q": "\ud800"}', '{"q": "x", "n": 1.5}', '{"q": "x", "n": 2.0}', "[" * 100_000, None]
    calls = [(1, f"c{k}", "f", text, []) for k, text in enumerate(odd)]
    calls += [(2, "a", "f", '{"q": "x"}', []), (2, "a", "f", '{"q": "y"}', []), (2, "b", "f", '{"q": "x"}', []), (2, "b", "f", '{"q": "x"}', [])]
    results = [(2, "b", None), (2, "b", "r"), (2, "z", "s"), (2, "z", "t"), (3, "a", None), (None, "a", "r")]
    found = linked_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    assert sorted((r.conv_id, r.call_id, r.problem or "") for r in found) == [
        (1, "c0", "not JSON"), (1, "c1", "not JSON"), (1, "c2", "not JSON"), (1, "c3", "arguments.n: not of type integer"), (1, "c4", "no result"),
        (1, "c5", "not JSON"), (1, "c6", "not JSON"), (2, "a", "repeated identifier"), (2, "a", "repeated identifier"), (2, "b", ""),
        (2, "z", "no call"), (2, "z", "no call"), (3, "a", "no call"),
    ]
    assert [json.loads(r.line)["result"] for r in found if r.call_id == "b"] == ["r"]


def test_a_chain_of_calls_may_run_through_its_conversation(spark):
    calls = spark.range(3000).selectExpr("id % 2 AS conv_id", "concat('c', id) AS call_id", "'f' AS name", "'{\"q\": \"x\"}' AS arguments", "array(concat('c', id - 2)) AS needs")
    calls = calls.withColumn("needs", F.when(F.substring("call_id", 2, 9).cast("int") < 2, F.array().cast("array<string>")).otherwise(F.col("needs")))
    found = linked_calls(calls, spark.createDataFrame([], RESULTS), SCHEMAS).collect()
    assert len(found) == 3000 and all(r.level == int(r.call_id[1:]) // 2 for r in found)


def test_both_ends_of_a_link_count_it(spark):
    """Pairs of made-up vectors at about the least cosine, which need not seek each other's cells."""
    random = np.random.default_rng(1)
    one, other = (v / np.linalg.norm(v, axis=1)[:, None] for v in random.normal(size=(2, 1500, 16)))
    other -= (one * other).sum(axis=1)[:, None] * one
    other = 0.905 * one + np.sqrt(1 - 0.905**2) * other / np.linalg.norm(other, axis=1)[:, None]
    both = np.concatenate([one, other])
    found = near_vectors(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(both)], "vec_id long, embedding array<double>")).collect()
    wanted = (both @ both.T >= 0.9).sum(axis=1) - 1
    exact = sum(r.n_links == wanted[r.vec_id] for r in found)
    assert exact >= 0.97 * len(found)
    size = {c: sum(r.component_id == c for r in found) for c in {r.component_id for r in found}}
    assert all((r.n_links > 0) == (size[r.component_id] > 1) for r in found)


def test_sketches_never_differ_more_than_the_sets():
    """Random hashes; the longer sketch is folded to the length of the shorter."""
    rng = np.random.default_rng(3)
    for n, gone, new in [(1, 0, 0), (30, 2, 5), (32, 0, 1), (300, 20, 20), (1000, 0, 40), (5000, 400, 100)]:
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        b = np.unique(np.concatenate([a[gone:], rng.integers(0, 1 << 63, new).astype(np.uint64)]))
        x, y = sorted((_sketch(a), _sketch(b)), key=len)
        y = y if len(x) == len(y) else y[: len(x)] ^ y[len(x) :]
        apart = int(np.bitwise_count((x ^ y).view(np.uint64)).sum())
        assert 0.8 * (gone + new) - 1 <= apart <= gone + new


def test_components_end_with_the_round_that_leaves_only_stars(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "checkpoint", lambda df, keep=graph.checkpoint: rounds.append(1) or keep(df))

    def found(edges):
        rounds.clear()
        return {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}

    assert found([(k, 1) for k in range(1, 9)] + [(20, 30), (30, 20)]) == {**dict.fromkeys(range(1, 9), 1), 20: 20, 30: 20}
    assert len(rounds) == 1
    assert found([]) == {}
    chain = [3 * k % 41 for k in range(41)]
    assert found(list(zip(chain, chain[1:]))) == dict.fromkeys(range(41), 0)


def test_an_encoder_keeps_its_known_words_small():
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("abcdefgh", k=8)) for _ in range(20000)})
    encoder = Encoder(queries.tokenizer("word_bpe_49k.json"))
    tracemalloc.start()
    try:
        first, _ = encoder.ids(pa.array([" ".join(words)]))
        first = first.tolist()
        again, _ = encoder.ids(pa.array([" ".join(words)]))
        assert again.tolist() == first == encoder.tokenizer.encode(" ".join(words), add_special_tokens=False).ids
        del first, again
        assert tracemalloc.get_traced_memory()[0] < 80 * len(words)
    finally:
        tracemalloc.stop()


def test_an_encoder_forgets_the_words_that_did_not_come_again(monkeypatch):
    monkeypatch.setattr(subwords, "KNOWN_WORDS", 100)
    encode, encoded = Encoder._encode, []
    monkeypatch.setattr(Encoder, "_encode", lambda self, word: encoded.append(word) or encode(self, word))
    draw = random.Random(6)
    encoder = Encoder(queries.tokenizer("word_bpe_49k.json"))
    for _ in range(6):
        text = "often, " + " ".join("".join(draw.choices("abcdefgh", k=8)) + draw.choice(["", ".", "?!"]) for _ in range(60)) + " often."
        ids, _ = encoder.ids(pa.array([text, None, text]))
        exact = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == exact * 2
        assert len(encoder.known) <= 200
    assert encoded.count("often") == 1


def test_linking_documents_takes_few_shuffles(spark):
    rows = [(k, text(100 * (k // 3), 60) + f" end{k % 3}") for k in range(30)]
    before = spark.sparkContext._jsc.sc().newShuffleId()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert all(r.component_id == r.doc_id // 3 * 3 for r in found)
    assert spark.sparkContext._jsc.sc().newShuffleId() - before < 40
