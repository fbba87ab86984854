"""Merge record versions into a table, keeping the latest per key regardless of arrival order.

Versions are selected by key and record time only. Their rows are appended and supersede older rows with the same
key at read time. A merge therefore writes only new rows, and a stale or replayed delivery writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stackroom.entities import RECORD_TIME
from stackroom.functions.dates import cast_to_date
from stackroom.operators.joins import skew_join
from stackroom.operators.versions import get_latest_versions, filter_valid_versions
from stackroom.scratch import Workspace
from stackroom.session import preferring
from stackroom.storage.table import TableLayout, by_month
from stackroom.warehouse.keyed import MOST_LOADS, KeyedTable

_SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def open_merge_table(
    spark: SparkSession, path: str, schema: StructType, key: str
) -> KeyedTable:
    """Open a merge target table, partitioned by record month."""
    return KeyedTable(
        spark,
        path,
        schema,
        key,
        TableLayout(by_month(RECORD_TIME)),
        precedence=RECORD_TIME,
    )


@dataclass(frozen=True)
class MergePlan:
    """A planned merge: the rows to insert (`added`) and the stored rows they supersede (`removed`)."""

    table: KeyedTable
    removed: DataFrame
    added: DataFrame

    def commit(self, sequence: int | None = None, rebalance: bool = True) -> None:
        """Upsert the added rows. Compact inline at `MOST_LOADS` loads, since a stream is its table's only writer."""
        self.table.upsert(self.added, sequence, rebalance)
        if len(self.table.loads) >= MOST_LOADS:
            self.table.compact()


def merge_latest(
    table: KeyedTable,
    incoming_df: DataFrame,
    *,
    keep_repeats: bool = False,
    sequence: int | None = None,
) -> None:
    """Atomically merge incoming rows, keeping those with the latest record time seen for each key.

    Identical rows are deduplicated, which makes the merge idempotent. With `keep_repeats`,
    duplicates are preserved and replay protection relies on `sequence`.
    """
    if not table.has_applied(sequence):
        with Workspace(table.spark) as workspace, preferring(
            table.spark, _SKEW_JOIN_SETTINGS
        ):
            # Deduplication already distributes the rows evenly, so rebalance only when it is skipped.
            plan_merge(workspace, table, incoming_df, keep_repeats).commit(
                sequence, rebalance=keep_repeats
            )


def plan_merge(
    workspace: Workspace, table: KeyedTable, incoming_df: DataFrame, keep_repeats: bool
) -> MergePlan:
    """Compute the changes that `merge_latest` would make, without applying them."""
    key = table.key
    stored_df = table.read()
    incoming_df = incoming_df.select(*table.schema.fieldNames())
    if keep_repeats and not table.partitions:
        return MergePlan(table, stored_df, get_latest_versions(incoming_df, key))

    # Superseded rows predate their key's latest record time, so they are harmless and filtering them would cost a join.
    all_versions_df = table.read_with_replaced()
    times_df = workspace.table(
        _get_stored_and_latest_times(all_versions_df, incoming_df, key)
    )
    if keep_repeats:
        added_df = skew_join(
            incoming_df, _select_latest_times(times_df, key), [key, RECORD_TIME], "semi"
        )
    else:
        added_df = _distinct_new_rows(all_versions_df, incoming_df, times_df, key)
    return MergePlan(
        table,
        skew_join(
            stored_df,
            times_df.filter(F.col(RECORD_TIME) < F.col("newest")),
            key,
            "semi",
        ),
        added_df,
    )


def _distinct_new_rows(
    stored_df: DataFrame, incoming_df: DataFrame, times_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct incoming rows that have their key's latest record time and are not already stored.

    Full rows are shuffled only once, because the join co-locates identical rows for the aggregation. Stored rows are
    compared only for dates on which an incoming row ties with a stored row.
    """
    tied_dates_df = (
        times_df.filter("is_tied")
        .select(cast_to_date(RECORD_TIME).alias("_day"))
        .distinct()
    )
    candidates_df = stored_df.join(
        F.broadcast(tied_dates_df), cast_to_date(RECORD_TIME) == F.col("_day"), "semi"
    )
    combined_df = incoming_df.withColumn("_is_new", F.lit(True)).unionByName(
        candidates_df.withColumn("_is_new", F.lit(False))
    )
    duplicate_groups = combined_df.join(
        _select_latest_times(times_df, key), [key, RECORD_TIME]
    ).groupBy(*incoming_df.columns)
    return (
        duplicate_groups.agg(F.bool_and("_is_new").alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _select_latest_times(times_df: DataFrame, key: str) -> DataFrame:
    return times_df.select(key, F.col("newest").alias(RECORD_TIME))


def _get_stored_and_latest_times(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Compare the latest stored and incoming record times for each incoming key.

    Return the stored time (if any), whether the two are equal (`is_tied`), and the later of the two (`newest`).
    """
    incoming_times_df = filter_valid_versions(incoming_df, key).select(
        key, F.col(RECORD_TIME).alias("offered")
    )
    stored_times_df = skew_join(
        stored_df.select(key, RECORD_TIME),
        incoming_times_df.select(key).distinct(),
        key,
        "semi",
    )
    combined_df = stored_times_df.unionByName(
        incoming_times_df, allowMissingColumns=True
    )
    stored_time = F.max(RECORD_TIME)
    incoming_time = F.max("offered")
    return combined_df.groupBy(key).agg(
        stored_time.alias(RECORD_TIME),
        (stored_time == incoming_time).alias("is_tied"),
        F.greatest(stored_time, incoming_time).alias("newest"),
    )
