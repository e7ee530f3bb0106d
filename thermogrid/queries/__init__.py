"""Entry points for running each job and analysis on a directory of input tables.

A query is a function that takes a SparkSession and the input directory and returns a DataFrame. Queries
that write data use a new lake under the cluster's shared directory. If a query can be expressed in SQL,
a `.sql` file with the same name is stored alongside it, and the tests check that their results match.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingest",
    "backfill",
    "storage",
    "curation",
    "quality",
    "reports",
    "runs",
    "analysis",
    "hourly",
    "models",
    "streams",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    module = importlib.import_module(f"{__name__}.{topic}")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
