"""Ship Python task code by value.

Functions that run inside Python workers (the look-ahead kernel) are serialised with
their module's code, so executors need neither this package installed nor a shared
working directory: only numpy and pandas, which PySpark's Arrow path already needs."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
