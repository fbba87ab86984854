"""Streaming aggregates of review activity. Output tables are complete after every trigger, including the latest days."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stackroom.entities import (
    BIGINT,
    DATE,
    DOUBLE,
    RECORD_TIME,
    TIMESTAMP,
    build_schema,
)
from stackroom.functions.dates import cast_to_date
from stackroom.functions.ratings import valid_rating
from stackroom.scratch import Workspace
from stackroom.storage.table import TableLayout, Table, by_week
from stackroom.streaming.job import StreamJob
from stackroom.streaming.lateness import (
    EVENT_TIME,
    is_on_time,
    with_event_time_watermark,
)

SESSION_GAP = timedelta(minutes=30)


class AuthorDailyTotals(StreamJob):
    """Computes event counts and mean rating per author and record date. Late rows go to the `set_aside` output."""

    _SCHEMA = build_schema(
        author_id=BIGINT,
        day=DATE,
        event_count=BIGINT,
        rated_count=BIGINT,
        mean_rating=DOUBLE,
    )

    def sinks(self, reviews_df: DataFrame) -> list[DataStreamWriter]:
        events_df = with_event_time_watermark(
            reviews_df.filter(is_on_time() & F.col("author_id").isNotNull())
        )
        totals_df = events_df.groupBy(
            "author_id",
            cast_to_date(RECORD_TIME).alias("day"),
            F.window(EVENT_TIME, "1 day"),
        ).agg(
            F.count("*").alias("event_count"),
            F.count(valid_rating()).alias("rated_count"),
            F.avg(valid_rating()).alias("mean_rating"),
        )
        return [
            self._each_batch("totals", totals_df.drop("window"), self._store),
            self._append("set_aside", reviews_df.filter(~is_on_time())),
        ]

    def table(self) -> Table:
        return Table(
            self.spark,
            self._output("totals"),
            self._SCHEMA,
            TableLayout(by_week("day")),
        )

    def result(self) -> DataFrame:
        return self.table().read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table()
        with Workspace(self.spark) as workspace:
            # Spark only updates its state store when the batch is evaluated, so materialize it even on a retry.
            updates_df = workspace.table(batch_df)
            if not table.has_applied(batch_id) and (
                weeks := table.partitions_of(updates_df)
            ):
                unchanged_df = table.read(weeks).join(
                    updates_df, ["author_id", "day"], "anti"
                )
                table.replace(
                    unchanged_df.unionByName(updates_df), weeks, sequence=batch_id
                )


class ReviewSessions(StreamJob):
    """Sessionizes each user's on-time events. Consecutive events at most `gap` apart share a session.

    Spark's session windows emit a session only after the watermark passes it, which takes eight days
    here. Merging each batch into the stored sessions makes open sessions visible too.
    """

    _SCHEMA = build_schema(
        user_id=BIGINT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        event_count=BIGINT,
        spoiler_count=BIGINT,
    )

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, path)
        self.gap = gap

    def sinks(self, reviews_df: DataFrame) -> list[DataStreamWriter]:
        events_df = reviews_df.filter(is_on_time() & F.col("user_id").isNotNull())
        return [
            self._each_batch(
                "sessions",
                events_df.select("user_id", RECORD_TIME, "spoiler_flag"),
                self._store,
            )
        ]

    def table(self) -> Table:
        return Table(
            self.spark,
            self._output("sessions"),
            self._SCHEMA,
            TableLayout(by_week("session_end")),
        )

    def result(self) -> DataFrame:
        return self.table().read()

    def _store(self, events_df: DataFrame, batch_id: int) -> None:
        table = self.table()
        lookback_weeks = table.partitions_of(
            events_df.select((F.col(RECORD_TIME) - self.gap).alias("session_end"))
        )
        if lookback_weeks and not table.has_applied(batch_id):
            weeks = [week for week in table.partitions if week >= min(lookback_weeks)]
            table.replace(
                self._merge(table.read(weeks).unionByName(self._spans(events_df))),
                weeks,
                sequence=batch_id,
            )

    def _spans(self, events_df: DataFrame) -> DataFrame:
        """Pre-aggregate events into tumbling windows of length `gap`.

        A user's events in one window always share a session, so this caps each user at one row per window.
        """
        tumbling_window = F.window(
            RECORD_TIME, f"{self.gap // timedelta(microseconds=1)} microseconds"
        )
        intervals_df = events_df.groupBy("user_id", tumbling_window).agg(
            F.min(RECORD_TIME).alias("session_start"),
            F.max(RECORD_TIME).alias("session_end"),
            F.count("*").alias("event_count"),
            F.count_if("spoiler_flag").alias("spoiler_count"),
        )
        return intervals_df.drop("window")

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("session_start")
        previous_max_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = intervals_df.withColumn(
            "is_new", F.col("session_start") > previous_max_end + self.gap
        )
        sessions = flagged_df.withColumn(
            "session", F.count_if("is_new").over(user_window)
        ).groupBy("user_id", "session")
        return sessions.agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("spoiler_count").alias("spoiler_count"),
        )
