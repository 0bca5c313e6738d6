"""Job entry points. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

`data_dir` holds one Parquet table per source or store, named `<table>.parquet`. These tables are
read-only: jobs write any output to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.queries import analysis, audits, ingestion, loads, steps, streams

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (ingestion, loads, streams, audits, analysis, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
