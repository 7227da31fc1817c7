"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the plans and jobs with default parameters. Those that persist tables write to a new
directory under ``spark.checkpoint.dir``; call the job directly to set the path or the parameters.

Companion ``<module>_sql`` modules hold reference implementations in plain DuckDB SQL, written for
clarity rather than speed. The tests compare the Spark and DuckDB results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "reports",
    "weekly",
    "hourly",
    "series",
    "breakdowns",
    "responses",
    "history",
    "adoption",
    "usage",
    "upkeep",
    "estimates",
    "streams",
)


def get_query_catalog() -> dict[str, Query]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
