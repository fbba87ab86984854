"""Backfill the streaming jobs from an archive over several triggers, restarting before each trigger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stackroom.concurrency import run_concurrently
from stackroom.entities import (
    AUTHORS,
    BATCH_DATE,
    BOOKS,
    ENTITIES,
    RECORD_TIME,
    REVIEWS,
    USERS,
)
from stackroom.frames import union_with_label
from stackroom.functions.dates import ReportWindow
from stackroom.scratch import scratch_path
from stackroom.sources.archive import NEXT_DELIVERY, REPORT_WINDOW, Archive
from stackroom.sources.landing import FileZone
from stackroom.streaming.activity import AuthorDailyTotals, ReviewSessions
from stackroom.streaming.enrich import HighRatedReviews, ReviewUserMatch
from stackroom.streaming.landing import LandingIngest
from stackroom.streaming.replay import DEFAULT_REPLAY_STEPS, replay, replay_step
from stackroom.streaming.reviews import (
    CurrentReviews,
    DeduplicatedReviews,
    PopularBooks,
)

_REVIEW_FACT_COLUMNS = (
    "user_id",
    "book_id",
    "author_id",
    "review_rating",
    "review_votes",
)
_TIME_COLUMNS = (RECORD_TIME, BATCH_DATE)
_MAIN_TEXT_COLUMNS = {
    AUTHORS: "name",
    REVIEWS: "review_text",
    BOOKS: "description",
    USERS: "location",
}


def stream_landing_files(
    spark: SparkSession, data_dir: str, steps: int = DEFAULT_REPLAY_STEPS
) -> DataFrame:
    """Ingest each entity file exactly once as it lands, and count accepted and rejected records by day."""
    files_df = Archive(spark, data_dir).landing_files()
    landing = FileZone(spark, scratch_path(spark, "landing"))
    job = LandingIngest(spark, scratch_path(spark, "landing_ingest"), landing)
    step_expr = replay_step([files_df], steps)
    for step in range(steps):
        landing.restore(files_df.filter(step_expr == step))
        job.run_available(landing.arrivals())
    return job.result()


def ingest_plain_files(
    spark: SparkSession, data_dir: str, delivered_on: date = NEXT_DELIVERY
) -> DataFrame:
    """Write one plain CSV file per entity to the landing zone root, ingest them, and return the stored rows."""
    archive = Archive(spark, data_dir)
    landing = FileZone(spark, scratch_path(spark, "landing"))
    run_concurrently(
        spark,
        lambda entity: landing.deliver_plain(archive.raw(entity), entity),
        ENTITIES,
    )
    job = LandingIngest(
        spark,
        scratch_path(spark, "landing_ingest"),
        landing,
        delivered_on,
        allow_non_finite=True,
    )
    job.run_available(landing.arrivals())
    dfs_by_entity = {
        entity.name: job.table(entity)
        .read()
        .selectExpr(f"{entity.key} AS id", f"{text_col} AS text_value", *_TIME_COLUMNS)
        for entity, text_col in _MAIN_TEXT_COLUMNS.items()
    }
    return union_with_label(dfs_by_entity, "entity")


def stream_upsert_reviews(
    spark: SparkSession, data_dir: str, steps: int = DEFAULT_REPLAY_STEPS
) -> DataFrame:
    """Upsert a stream of review versions into the review table and return its current rows."""
    job = CurrentReviews(spark, scratch_path(spark, "current_reviews"))
    current_df = replay(job, Archive(spark, data_dir).raw(REVIEWS), steps=steps)
    return current_df.select("review_id", *_REVIEW_FACT_COLUMNS, RECORD_TIME)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, steps: int = DEFAULT_REPLAY_STEPS
) -> DataFrame:
    """Deduplicate the review stream, returning each on-time review version once."""
    job = DeduplicatedReviews(spark, scratch_path(spark, "first_deliveries"))
    deduped_df = replay(job, Archive(spark, data_dir).raw(REVIEWS), steps=steps)
    return deduped_df.select("review_id", RECORD_TIME, *_REVIEW_FACT_COLUMNS)


def stream_author_daily_totals(
    spark: SparkSession, data_dir: str, steps: int = DEFAULT_REPLAY_STEPS
) -> DataFrame:
    """Aggregate review activity per author and record date, allowing rows to arrive up to a week late."""
    job = AuthorDailyTotals(spark, scratch_path(spark, "author_daily_totals"))
    return replay(job, Archive(spark, data_dir).raw(REVIEWS), steps=steps)


def stream_popular_books(
    spark: SparkSession,
    data_dir: str,
    steps: int = DEFAULT_REPLAY_STEPS,
    window: ReportWindow = REPORT_WINDOW,
) -> DataFrame:
    """Rank the ten most reviewed books in `window`, updating the ranking as reviews are revised."""
    job = PopularBooks(spark, scratch_path(spark, "popular_books"), window)
    return replay(job, _read_ratings(Archive(spark, data_dir)), steps=steps)


def stream_high_rated_reviews(
    spark: SparkSession, data_dir: str, steps: int = DEFAULT_REPLAY_STEPS
) -> DataFrame:
    """Return incoming reviews of recommended books, enriched from the current book and author records."""
    archive = Archive(spark, data_dir)
    path = scratch_path(spark, "high_rated_reviews")
    job = HighRatedReviews(
        spark, path, archive.current(BOOKS), archive.current(AUTHORS)
    )
    return replay(job, _read_ratings(archive), steps=steps)


def stream_review_user_match(
    spark: SparkSession, data_dir: str, steps: int = DEFAULT_REPLAY_STEPS
) -> DataFrame:
    """Match each review to its user's profile records within one hour, using a stream-stream join."""
    archive = Archive(spark, data_dir)
    reviews_df = archive.raw(REVIEWS).select("review_id", "user_id", *_TIME_COLUMNS)
    users_df = archive.raw(USERS).select("user_id", "location", *_TIME_COLUMNS)
    return replay(
        ReviewUserMatch(spark, scratch_path(spark, "review_user_match")),
        reviews_df,
        users_df,
        steps=steps,
    )


def stream_review_sessions(
    spark: SparkSession, data_dir: str, steps: int = DEFAULT_REPLAY_STEPS
) -> DataFrame:
    """Group each user's review activity into sessions that end after 30 minutes of inactivity."""
    events_df = (
        Archive(spark, data_dir)
        .raw(REVIEWS)
        .select("user_id", "spoiler_flag", *_TIME_COLUMNS)
    )
    return replay(
        ReviewSessions(spark, scratch_path(spark, "review_sessions")),
        events_df,
        steps=steps,
    )


def _read_ratings(archive: Archive) -> DataFrame:
    """Read only the review columns that the rating jobs need, since a replay copies its input."""
    return archive.raw(REVIEWS).select(
        "review_id", "book_id", "review_rating", *_TIME_COLUMNS
    )
