"""The data quality gate, which fails a run when a table is empty."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.frames import union_all

log = logging.getLogger(__name__)


class EmptyTableError(ValueError):
    """Raised when a table that must contain rows is empty."""

    def __init__(self, table: str) -> None:
        super().__init__(f"the table {table} is empty")
        self.table = table


def row_count_report(
    spark: SparkSession, tables: Sequence[str], condition: Column | str = "true"
) -> DataFrame:
    """Count rows of catalog tables in one query: unqualified `table_name`, `position`, `row_count`, `passed`."""
    counts = union_all(
        spark.table(name)
        .filter(condition)
        .select(F.lit(name.rpartition(".")[2]), F.lit(position), F.count("*"))
        .toDF("table_name", "position", "row_count")
        for position, name in enumerate(tables, 1)
    )
    return counts.withColumn("passed", F.col("row_count") > 0)


def empty_tables(
    spark: SparkSession, tables: Sequence[str], condition: Column | str = "true"
) -> list[str]:
    """Return the tables that have no row matching `condition`, in input order. All counts are logged."""
    report = sorted(
        row_count_report(spark, tables, condition).collect(),
        key=lambda row: row.position,
    )
    counts = {name: row.row_count for name, row in zip(tables, report)}
    log.info("row counts: %s", counts)
    return [name for name, count in counts.items() if not count]


def require_rows(
    spark: SparkSession, tables: Sequence[str], condition: Column | str = "true"
) -> None:
    """Raise EmptyTableError for the first listed table that has no row matching `condition`."""
    empty_names = empty_tables(spark, tables, condition)
    if empty_names:
        raise EmptyTableError(empty_names[0])
