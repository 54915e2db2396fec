"""The corpus operators applied to whole standard tables: jobs of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.decontamination import contaminated
from tickstats.llm.jaccard_join import near_duplicates
from tickstats.llm.language_id import fit_languages, identify
from tickstats.llm.packing import pack
from tickstats.llm.quality import fit_quality, score_quality
from tickstats.llm.sharding import shard
from tickstats.llm.token_counts import token_counts
from tickstats.llm.toxicity import fit_toxicity, score_toxicity
from tickstats.llm.vector_index import near_vectors

#: About 50 MB of identifiers and labels.
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out():
    """A fifth of all documents, whose labels no fit reads."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, text, label) of the documents that a fit may learn from. Labels are narrow and texts
    long, so up to BROADCAST_ROWS labels are sent to the texts; more are joined by a shuffle."""
    known = labels.where(~held_out()).select("doc_id", F.col(label).alias("label"))
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    return docs.select("doc_id", "text").join(known, "doc_id").select("doc_id", "text", "label")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose three-word shingles agree to nine tenths."""
    return near_duplicates(table(spark, tables_dir, "documents"), size=3, percent=90)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, marked where they exceed a context of 1024."""
    return token_counts(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training windows of 4096 tokens."""
    pieces = pack(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = table(spark, tables_dir, "documents")
    model = fit_quality(labelled(docs, table(spark, tables_dir, "labels"), "quality"))
    scored = score_quality(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, and the passages that it rests on."""
    docs = table(spark, tables_dir, "documents")
    model = fit_toxicity(labelled(docs, table(spark, tables_dir, "labels"), "toxic"))
    scored = score_toxicity(docs, model).select("row.doc_id", "score", "passages")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 40 shards of equal row counts."""
    docs = table(spark, tables_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = docs.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    dealt = shard(rows, "doc_id", 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of all embeddings from a cosine of 0.9 on."""
    return near_vectors(table(spark, tables_dir, "embeddings"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a benchmark item in a training document."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is known."""
    docs = table(spark, tables_dir, "documents")
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    found = identify(docs.select("doc_id", "text"), fit_languages(docs.where(~held).select("doc_id", "text", "lang"))).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")
