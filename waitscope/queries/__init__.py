"""Predefined queries that take a SparkSession and a directory of Parquet tables.

Each query runs one operator or job with its typical parameters. Queries that write data use a
new warehouse under `spark.checkpoint.dir` and do not modify their input.

A `<NAME>_SQL` constant defines the expected result of the corresponding query in plain DuckDB
SQL, excluding columns whose values are unspecified, such as message text. It is a reference
implementation, written for clarity rather than scale, and only the tests run it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waitscope.queries import (
    charts,
    comparison,
    compliance,
    deliveries,
    facts,
    inference,
    insights,
    loads,
    publishing,
    quality,
    scorecards,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    deliveries,
    loads,
    streams,
    quality,
    facts,
    scorecards,
    comparison,
    compliance,
    charts,
    trends,
    inference,
    insights,
    publishing,
)


def catalog() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
