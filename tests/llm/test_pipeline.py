"""Each stage of the corpus pipeline on documents made up here, and all of them in a row."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, _row string, key int"


def text(start: int, n: int) -> str:
    return " ".join(f"w{k}" for k in range(start, start + n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels for 400 documents, every fourth toxic and every other poor, and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.range(400).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS quality", "cast(id % 4 = 0 AS int) AS toxic").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, text(90_000, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, rows):
    return spark.createDataFrame([(k, t, f"r{k}", 1) for k, t in rows], COLUMNS)


def left(stage, spark, docs, tables):
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns
    return sorted((r.doc_id, r._row) for r in out.collect())


def test_toxic_documents_go(spark, tables):
    # Invented insults stand for toxic words.
    rows = [(k, f"{text(k * 50, 40)} {'vileword grimword foulword' if k % 4 == 0 else text(k, 3)}") for k in range(400)]
    odd = [(1000, None), (1001, "")]
    assert left(pipeline.drop_toxic, spark, documents(spark, rows + odd), tables) == [(k, f"r{k}") for k, _ in rows + odd if k % 4 or k == 1000]


def test_poor_documents_go(spark, tables):
    rows = [(k, " ".join(f"{'Good' if k % 2 else 'BAD##'} {w}" for w in text(k * 7, 20).split())) for k in range(400)]
    assert left(pipeline.drop_poor, spark, documents(spark, rows), tables) == [(k, f"r{k}") for k, _ in rows if k % 2]


def test_one_document_of_each_group_stays(spark, tables):
    rows = [(1, text(0, 200)), (2, text(0, 199)), (3, text(0, 200)), (4, text(500, 9)), (5, None), (6, None)]
    kept = [k for k, _ in left(pipeline.drop_copies, spark, documents(spark, rows), tables)]
    assert len(kept) == 4 and {4, 5, 6} < set(kept)


def test_documents_with_benchmark_passages_go(spark, tables):
    rows = [(1, f"{text(0, 50)} {text(90_000, 40)}"), (2, text(0, 50)), (3, None)]
    assert left(pipeline.drop_benchmark, spark, documents(spark, rows), tables) == [(2, "r2"), (3, "r3")]


def test_all_stages_in_a_row(spark, tables):
    rows = [(k, f"{text(k * 50, 40)} {'vileword grimword foulword' if k % 4 == 0 else text(k, 3)}") for k in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tables}/documents.parquet")
    packed = pipeline.run(spark, tables)
    assert packed.where(F.col("doc_id") % 4 == 0).count() == 0 < packed.count()
