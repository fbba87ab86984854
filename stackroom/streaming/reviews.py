"""Jobs that incrementally maintain review tables from a stream of review versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stackroom.entities import RECORD_TIME, REVIEWS
from stackroom.functions.dates import ReportWindow, timestamp_ntz_lit
from stackroom.operators.ranking import top_n_overall
from stackroom.scratch import Workspace
from stackroom.storage.table import Table
from stackroom.streaming.copies import DUPLICATE_COUNT_COLUMN, collapse_duplicates
from stackroom.streaming.job import StreamJob
from stackroom.streaming.lateness import (
    EVENT_TIME,
    is_on_time,
    with_event_time_watermark,
)
from stackroom.warehouse.keyed import KeyedTable
from stackroom.warehouse.merge import merge_latest, open_merge_table, plan_merge
from stackroom.warehouse.totals import ReviewTotals


class CurrentReviews(StreamJob):
    """Upserts each review's latest version, keeping duplicates. The table holds the state, so there is no lateness limit."""

    def sinks(self, reviews_df: DataFrame) -> list[DataStreamWriter]:
        return [self._each_batch("reviews", reviews_df, self._merge)]

    def table(self) -> KeyedTable:
        return open_merge_table(
            self.spark, self._output("reviews"), REVIEWS.schema, REVIEWS.key
        )

    def result(self) -> DataFrame:
        return self.table().read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_latest(self.table(), batch_df, keep_repeats=True, sequence=batch_id)


class DeduplicatedReviews(StreamJob):
    """Emits each review version once. Rows that are late or have a null ID go to the `set_aside` output."""

    def sinks(self, reviews_df: DataFrame) -> list[DataStreamWriter]:
        is_valid = is_on_time() & F.col(REVIEWS.key).isNotNull()
        collapsed_df = collapse_duplicates(
            reviews_df.filter(is_valid), [REVIEWS.key, RECORD_TIME]
        ).drop(DUPLICATE_COUNT_COLUMN)
        deduped_df = (
            with_event_time_watermark(collapsed_df)
            .dropDuplicates([REVIEWS.key, EVENT_TIME])
            .drop(EVENT_TIME)
        )
        return [
            self._append("passed", deduped_df),
            self._append("set_aside", reviews_df.filter(~is_valid)),
        ]

    def result(self) -> DataFrame:
        return self.appended("passed")


class PopularBooks(StreamJob):
    """Publishes a window's most reviewed books after every trigger. A revised review retracts its previous version."""

    _TRACKED = StructType(
        [
            REVIEWS.schema[name]
            for name in (REVIEWS.key, "book_id", "review_rating", RECORD_TIME)
        ]
    )

    def __init__(
        self, spark: SparkSession, path: str, window: ReportWindow, size: int = 10
    ) -> None:
        super().__init__(spark, path)
        self.window = window
        self.size = size

    def sinks(self, reviews_df: DataFrame) -> list[DataStreamWriter]:
        # Versions from before the window are not counted and cannot supersede a version inside it.
        filtered_df = reviews_df.filter(
            F.col(RECORD_TIME) > timestamp_ntz_lit(self.window.start)
        ).select(*self._TRACKED.names)
        return [self._each_batch("list", filtered_df, self._update)]

    def result(self) -> DataFrame:
        return self._list().read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch and refresh the ranking. Totals commit first, while superseded versions are still readable."""
        versions = open_merge_table(
            self.spark, self._output("versions"), self._TRACKED, REVIEWS.key
        )
        totals = ReviewTotals(self.spark, self._output("totals"), "book_id")
        if not versions.has_applied(batch_id):
            with Workspace(self.spark) as workspace:
                merge_plan = plan_merge(
                    workspace, versions, batch_df, keep_repeats=True
                )
                in_window = self.window.contains(RECORD_TIME)
                totals.apply(
                    merge_plan.removed.filter(in_window),
                    merge_plan.added.filter(in_window),
                    batch_id,
                )
                merge_plan.commit(batch_id)
        self._list().overwrite(
            top_n_overall(totals.read(), [F.desc("review_count"), "book_id"], self.size)
        )

    def _list(self) -> Table:
        schema = StructType.fromDDL(
            "rank INT, book_id BIGINT, review_count BIGINT, mean_rating DOUBLE"
        )
        return Table(self.spark, self._output("list"), schema)
