"""Protect stateful operators from skew caused by heavily duplicated rows.

Streaming joins and deduplication have no map-side aggregation, and adaptive query execution cannot split
their partitions, so all duplicates of a row would otherwise be shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.entities import BIGINT, extend_schema
from stackroom.frames import repartition_for_compute

DUPLICATE_COUNT_COLUMN = "copies"


def collapse_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch and add the key's row count as `copies`."""

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min"), ("row", "count")]
            )
            first_rows = batch.take(groups["row_min"].combine_chunks())
            yield first_rows.append_column(
                DUPLICATE_COUNT_COLUMN, groups["row_count"].combine_chunks()
            )

    return df.mapInArrow(
        deduplicate_batches,
        extend_schema(df.schema, **{DUPLICATE_COUNT_COLUMN: BIGINT}),
    )


def expand_duplicates(df: DataFrame, *count_cols: str) -> DataFrame:
    """Repeat each row by the product of its `count_cols`, repartitioning first to spread the work across tasks."""
    df = repartition_for_compute(df)
    for count_col in count_cols:
        df = df.withColumn(count_col, F.explode(F.sequence(F.lit(1), count_col)))
    return df.drop(*count_cols)
