"""All jobs and reports, exposed as functions that take a SparkSession and a directory of input tables.

Queries that write data use a new warehouse under `spark.checkpoint.dir` and return the written data. Input
tables are never modified. To work with a persistent warehouse, use `plans` and `streaming`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import downloads, learning, loads, metadata, reports
from skyledger.sources.tables import Inputs

Query = Callable[[SparkSession, Inputs], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (loads, metadata, downloads, reports, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
