"""Progress records of streaming jobs: how far each job trails its feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import MICROS, is_json_object_text, is_json_string, json_type, micros, variant_field

PROGRESS_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
PROGRESS = (
    "name string, numInputRows bigint, eventTime struct<watermark: string>, "
    "stateOperators array<struct<numRowsTotal: bigint, numRowsDroppedByWatermark: bigint>>"
)


def stream_lag(records: DataFrame) -> DataFrame:
    """One row per job and micro-batch: job_id, job, batch_id, started_at, watermark, lag_s,
    input_rows, late_rows, state_rows.

    ``records`` are landed progress records (record_id, landed_at, value). A usable one is a JSON
    object with a text id, a whole batchId and a timestamp. Of several records of one
    micro-batch, which a job writes while idle and when it runs a batch again, the last
    started counts, then the last landed. A watermark at the epoch means that there is none yet."""
    parsed = F.try_parse_json("value")
    typed = records.select("record_id", "landed_at", "value", parsed.alias("v"))
    started = F.try_variant_get("v", "$.timestamp", "string")
    usable = typed.where(
        is_json_object_text(F.col("value"), F.col("v"))
        & is_json_string(variant_field(F.col("v"), "id"))
        & F.coalesce(json_type(variant_field(F.col("v"), "batchId")) == "BIGINT", F.lit(False))
        & is_json_string(variant_field(F.col("v"), "timestamp"))
    ).select(
        F.try_variant_get("v", "$.id", "string").alias("job_id"),
        F.try_variant_get("v", "$.batchId", "bigint").alias("batch_id"),
        F.when(started.rlike(PROGRESS_TIME), started.try_cast("timestamp")).alias("started_at"),
        "landed_at", "record_id", F.from_json("value", PROGRESS).alias("p"),
    )
    latest = F.max(F.struct("started_at", "landed_at", "record_id", "p")).alias("r")
    batches = usable.where("started_at IS NOT NULL").groupBy("job_id", "batch_id").agg(latest)

    def total(field: str):
        operators = F.coalesce("r.p.stateOperators", F.array().cast("array<struct<numRowsTotal: bigint, numRowsDroppedByWatermark: bigint>>"))
        return F.aggregate(operators, F.lit(0).cast("long"), lambda n, op: n + F.coalesce(op[field], F.lit(0)))

    mark = F.col("r.p.eventTime.watermark").try_cast("timestamp")
    watermark = F.when(micros(mark) != 0, mark)
    return batches.select(
        "job_id", F.col("r.p.name").alias("job"), "batch_id", F.col("r.started_at").alias("started_at"), watermark.alias("watermark"),
        ((micros("r.started_at") - micros(watermark)) / MICROS).alias("lag_s"), F.col("r.p.numInputRows").alias("input_rows"),
        total("numRowsDroppedByWatermark").alias("late_rows"), total("numRowsTotal").alias("state_rows"),
    )
