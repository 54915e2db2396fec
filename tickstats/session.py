"""Session helpers: time zone and the shared folder used for checkpoints and stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: window boundaries, hour and day buckets and the
    text forms of times in messages are all defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, replayed topics and keyed stores live below it, so they survive
    the loss of any executor or of the machine that started the job."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc_root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = sc_root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    if not sc_root:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
