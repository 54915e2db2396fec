"""tickstats: multi-resolution statistics, z-scores and look-ahead analytics for keyed
price-tick streams, written as Spark DataFrame operators that run on tables and streams.

Layout:
  sources/    read landed tables with declared schemas; file-backed topics and stores
  functions/  column-level helpers (window arithmetic, z-score, JSON typing, formats)
  operators/  DataFrame -> DataFrame operators (ingest, windows, z-scores, look-ahead, ...)
  plans/      ready-made jobs of the form job(spark, tables_dir) -> DataFrame
  streaming/  Structured Streaming versions of the jobs with checkpointed state
"""

from tickstats.schemas import DEFAULT_WINDOWS

__all__ = ["DEFAULT_WINDOWS"]
