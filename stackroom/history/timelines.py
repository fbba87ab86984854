"""Timelines of versioned records, tolerant of arbitrary key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.entities import RECORD_TIME
from stackroom.operators.joins import skew_join
from stackroom.operators.sequences import (
    assign_range_slices,
    next_non_null,
    position,
    previous_non_null,
    scan_groups,
    scan_slices,
)
from stackroom.operators.versions import filter_valid_versions
from stackroom.scratch import self_contained


def build_state_history(
    versions: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Return one `state` struct per key and record time. Ties resolve to each column's maximum non-null value."""
    grouped = filter_valid_versions(versions, key).groupBy(key, RECORD_TIME)
    return grouped.agg(
        F.struct(*(F.max(column).alias(column) for column in tracked)).alias("state")
    )


@self_contained
def validity_periods(
    versions: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 table with one numbered validity period per run of equal states, without gaps."""
    sliced = assign_range_slices(
        build_state_history(versions, key, tracked), [key], [RECORD_TIME]
    )
    with_previous = scan_slices(
        sliced, [key], [RECORD_TIME], before=previous_non_null(F.col("state"))
    )
    period_starts = with_previous.filter("NOT state <=> before").drop("before")
    periods = scan_slices(
        period_starts,
        [key],
        [RECORD_TIME],
        version=position(),
        valid_to=next_non_null(F.col(RECORD_TIME)),
    )
    return periods.selectExpr(
        key,
        "CAST(version AS INT)",
        "state.*",
        f"{RECORD_TIME} AS valid_from",
        "valid_to",
    )


@self_contained
def change_log(versions: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Return one row per tracked column changed since the previous version, with old and new values as strings."""
    with_previous = scan_groups(
        build_state_history(versions, key, tracked),
        [key],
        [RECORD_TIME],
        before=previous_non_null(F.col("state")),
    )
    stack_args = ", ".join(
        f"'{name}', CAST(before.`{name}` AS STRING), CAST(state.`{name}` AS STRING)"
        for name in tracked
    )
    changes = with_previous.filter("before IS NOT NULL").selectExpr(
        key,
        f"{RECORD_TIME} AS changed_at",
        f"stack({len(tracked)}, {stack_args}) AS (column_name, old_value, new_value)",
    )
    return changes.filter("NOT old_value <=> new_value")


@self_contained
def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Join each event to its key's `state` and `state_time` as of the event's record time.

    Events and versions are unioned into one timeline rather than joined pairwise, so cost scales with the sum of
    their sizes, not the product. Each event appears exactly once; both columns are null if no version matches.
    """
    join_keys = [key, RECORD_TIME]
    timestamped_state = F.struct(F.col(RECORD_TIME).alias("state_time"), "state")
    states = build_state_history(versions, key, tracked).select(
        *join_keys, F.lit(False).alias("is_event"), timestamped_state.alias("known")
    )
    event_keys = (
        filter_valid_versions(events, key)
        .select(*join_keys)
        .distinct()
        .withColumn("is_event", F.lit(True))
    )
    timeline = states.unionByName(event_keys, allowMissingColumns=True)
    forward_filled = scan_groups(
        timeline,
        [key],
        [RECORD_TIME, "is_event"],
        answer=previous_non_null(F.col("known")),
    )
    return skew_join(
        events,
        forward_filled.filter("is_event").select(*join_keys, "answer.*"),
        join_keys,
        "left",
    )
