"""Table profiling statistics, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.entities import DOUBLE, STRING
from stackroom.frames import union_with_label


def measure_column_sizes(df: DataFrame) -> DataFrame:
    """Return each column's 1-based `position`, row count, null count and total string size in UTF-8 bytes."""
    metric_exprs = []
    for position, field in enumerate(df.schema, 1):
        total_bytes = (
            f"coalesce(sum(octet_length(`{field.name}`)), 0)"
            if field.dataType == STRING
            else "0L"
        )
        metric_exprs.append(
            f"struct('{field.name}' AS column_name, {position} AS position, count(*) AS row_count, "
            f"count(*) - count(`{field.name}`) AS null_count, {total_bytes} AS total_bytes)"
        )
    return df.selectExpr(f"array({', '.join(metric_exprs)}) AS measures").select(
        F.inline("measures")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, empty string and exact distinct counts per `entity` and column.

    Counts are aggregated by value first. This combines a skewed value on the map side and distributes
    the values of a column across all tasks.
    """
    cells = union_with_label(
        {name: _unpivot_cells(df) for name, df in tables.items()}, "entity"
    )
    value_counts = cells.groupBy("entity", "column_name", "value").count()
    # Add a zero-count null row for every column, so that empty tables are also profiled.
    placeholders = union_with_label(
        {name: _zero_count_placeholders(df) for name, df in tables.items()}, "entity"
    )
    return (
        value_counts.union(placeholders)
        .groupBy("entity", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(IF(value = '', count, 0)) AS empty_count"),
            F.count("value").alias("distinct_count"),
        )
    )


def summarize_ids(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the distinct count and range of its first column. Includes empty tables."""
    ids = union_with_label(
        {name: df.select(df[0].alias("id")) for name, df in tables.items()},
        "table_name",
    )
    summary = ids.groupBy("table_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("id_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    table_names = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    full_summary = table_names.join(summary, "table_name", "left").fillna(
        0, ["row_count", "id_count"]
    )
    return full_summary.withColumn("passed", F.col("row_count") > 0)


def _zero_count_placeholders(df: DataFrame) -> DataFrame:
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return column_names.selectExpr(
        "column_name", "CAST(NULL AS STRING) AS value", "0L AS count"
    )


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot all columns as strings. Adding zero normalizes -0.0 to 0.0, so equal values cast to the same string."""
    cast_exprs = (
        f"CAST(`{c.name}`{' + 0' if c.dataType == DOUBLE else ''} AS STRING) AS `{c.name}`"
        for c in df.schema
    )
    return df.selectExpr(*cast_exprs).unpivot([], df.columns, "column_name", "value")
