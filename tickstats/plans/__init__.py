"""Ready-made jobs: each takes (spark, tables_dir) -> DataFrame, reads the landed tables it
needs with declared schemas and composes the operators. Jobs return lazy DataFrames;
jobs whose purpose includes writing (topics, stores, quarantines) have a ``*_to`` twin that
writes to an explicit location."""
