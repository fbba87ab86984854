"""Window functions for groups that are too large for one task.

A standard window sends a whole group to one task. Here the rows are range-partitioned into evenly
sized slices, the window is evaluated within each slice, and one summary row per group and slice
carries the state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stackroom.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregation over the preceding rows, or over the following rows if `backwards` is set.

    `fold` aggregates values over an ordered frame, and `summarize` over a whole slice, given each
    row's sort key. `combine` merges the slice-local result with the state carried from other slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def running_total(value: Column, backwards: bool = False) -> Scan:
    """Build a scan that sums `value`, which must be non-null, up to and including the current row."""
    return Scan(
        value,
        fold=F.sum,
        summarize=lambda _sort_key: F.sum(value),
        combine=lambda local_sum, carried_sum: F.zeroifnull(local_sum)
        + F.zeroifnull(carried_sum)
        + value,
        backwards=backwards,
    )


def position() -> Scan:
    """Build a scan for the 1-based row number within each group."""
    return running_total(F.lit(1))


def previous_non_null(value: Column) -> Scan:
    """Build a scan for the last non-null `value` before the current row."""
    return Scan(
        value,
        _last_non_null,
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        F.coalesce,
    )


def next_non_null(value: Column) -> Scan:
    """Build a scan for the first non-null `value` after the current row."""
    return Scan(
        value,
        _last_non_null,
        lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        F.coalesce,
        backwards=True,
    )


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into evenly sized, numbered slices, regardless of group size.

    Range bounds are sampled, so the result is materialized: every consumer must see the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def scan_slices(
    sliced_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan to rows that already have a slice number.

    Keys must be non-null. Within a group, `order_by` must be unique and slice numbers must increase with it.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    summaries = sliced_df.groupBy(*slice_keys).agg(
        *(
            scan.summarize(F.struct(*order_by)).alias(name)
            for name, scan in scans.items()
        )
    )
    carried_state = summaries.select(
        *slice_keys,
        *(
            scan.fold(F.col(name))
            .over(_preceding_rows_window(keys, [SLICE_COLUMN], scan.backwards))
            .alias(f"_carried_{name}")
            for name, scan in scans.items()
        ),
    )
    result_cols = (
        scan.combine(
            scan.fold(scan.value).over(
                _preceding_rows_window(slice_keys, order_by, scan.backwards)
            ),
            F.col(f"_carried_{name}"),
        ).alias(name)
        for name, scan in scans.items()
    )
    return sliced_df.join(carried_state, slice_keys).select(
        *sliced_df.columns, *result_cols
    )


def scan_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, evaluated over each group sorted ascending by `order_by`."""
    return scan_slices(
        assign_range_slices(df, keys, order_by), keys, order_by, **scans
    ).drop(SLICE_COLUMN)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
