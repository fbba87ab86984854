"""Run an ordered list of parameterized SQL statements."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Statement:
    """A named SQL statement, where `:name` is a parameter and `{name}` is an input or an earlier statement's result."""

    name: str
    sql: str


def run_statements(
    spark: SparkSession,
    statements: Sequence[Statement],
    parameters: Mapping[str, Any] | None = None,
    inputs: Mapping[str, DataFrame] | None = None,
    store_result: Callable[[str, DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Run each statement once, in order, stopping at the first failure.

    Commands execute eagerly. Each result is passed to `store_result`, if given, and later statements read
    the DataFrame it returns. Parameters are bound by Spark, never interpolated into the SQL.
    """
    results = dict(inputs or {})
    for index, statement in enumerate(statements, 1):
        log.info("statement %d of %d: %s", index, len(statements), statement.name)
        tables = {
            name: df for name, df in results.items() if f"{{{name}}}" in statement.sql
        }
        df = spark.sql(statement.sql, dict(parameters or {}), **tables)
        results[statement.name] = (
            store_result(statement.name, df) if store_result else df
        )
    return results
