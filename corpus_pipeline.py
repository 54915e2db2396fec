"""From raw documents to packed training windows.

Each stage of STAGES takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes
what it returns to the shared checkpoint folder and hands the written rows to the next. All but
the last return the columns of ``documents``. Labels for the classifiers come from the
``labels`` table, joined to the stage's own documents; a stage that finds none keeps all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm import queries
from tickstats.llm.decontamination import contaminated
from tickstats.llm.jaccard_join import near_duplicates
from tickstats.llm.packing import pack
from tickstats.llm.quality import fit_quality, score_quality
from tickstats.llm.texts import shared_folder
from tickstats.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a significant toxic passage."""
    model = fit_toxicity(queries.labelled(docs, queries.table(spark, tables_dir, "labels"), "toxic"))
    return score_toxicity(docs, model).where("score < 0.5").select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely good than not, by the bar of the quality scores."""
    model = fit_quality(queries.labelled(docs, queries.table(spark, tables_dir, "labels"), "quality"))
    return score_quality(docs, model).where("score >= 0.3").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates; documents without words stay, once each."""
    keyed = docs.select(F.struct("*").alias("row"), _identity().alias("key"))
    found = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    keyed = docs.select(F.struct("*").alias("row"), _identity().alias("key"))
    found = contaminated(keyed.select(F.col("key").alias("doc_id"), "row.text"), queries.table(spark, tables_dir, "benchmark"))
    return keyed.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in windows of 4096."""
    return pack(docs, queries.tokenizer("word_bpe_49k.json"), end_id=2)


def _identity():
    """A number for a row that only its full repeats share."""
    return F.xxhash64(F.lit("row"), "doc_id", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = queries.table(spark, tables_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
