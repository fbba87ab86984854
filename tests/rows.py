"""Helpers for building test DataFrames by specifying only the relevant columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stackroom.entities import DATE, RECORD_TIME, Entity, extend_schema


def may_datetime(day: int, *time_parts: int) -> datetime:
    return datetime(2024, 5, day, *time_parts)


def may_date(day: int) -> date:
    return date(2024, 5, day)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema)
    return _create_df_from_dicts(
        spark,
        parsed_schema,
        [dict(zip(parsed_schema.names, row, strict=True)) for row in rows],
    )


def versions(
    spark: SparkSession, entity: Entity, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame of raw entity records, with unspecified columns set to null.

    `columns` is a space-separated list of names, in which `time` is an alias for `RECORD_TIME`.
    """
    column_names = [RECORD_TIME if name == "time" else name for name in columns.split()]
    schema = extend_schema(entity.schema, batch_date=DATE)
    return _create_df_from_dicts(
        spark, schema, [dict(zip(column_names, row, strict=True)) for row in rows]
    )


def _create_df_from_dicts(
    spark: SparkSession, schema: StructType, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
