"""Token counts of documents: only lengths leave the Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.texts import slices


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id long, text).

    ``tokenizer`` is the path of a tokenizers .json or a sentencepiece .model file that every
    executor can open. Whole texts count, without begin or end tokens; a null text is empty.
    Rows are read in slices of equal bytes, so long texts don't crowd a worker's memory, and
    repeated rows stay repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer)
        for part in slices(batches, "text"):
            size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part["doc_id"], size, pa.array(count(part["text"]), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _counter(path: str):
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in pieces.encode([t or "" for t in texts.to_pylist()], num_threads=1)]
    from tickstats.llm.subwords import Encoder

    return Encoder(path).counts
