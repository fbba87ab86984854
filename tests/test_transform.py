"""Tests for the processed zone and the feed splitter."""

from stackroom.entities import AUTHORS, ENTITIES, REVIEWS
from stackroom.sources.archive import Archive
from stackroom.transform.feed import FeedFiles
from stackroom.transform.processed import ProcessedZone, TransformReport
from tests.comparison import assert_same_rows
from tests.rows import may_datetime, versions

VALID_TIMESTAMP = "Mon Mar 04 09:15:00 -0700 2024"


def test_counts_unparseable_dates_in_retained_rows(spark, zones):
    rows = [
        (1, may_datetime(2), VALID_TIMESTAMP, "unknown"),
        (1, may_datetime(1), "old", "old"),
        (2, may_datetime(1), "", None),
        (3, may_datetime(1), " ", "?"),
    ]
    raw_df = versions(
        spark, REVIEWS, "review_id time review_added_date review_updated_date", rows
    )
    assert ProcessedZone(spark, zones.processed).transform(
        REVIEWS, raw_df
    ) == TransformReport(3, 3)


def test_delivery_without_valid_rows_empties_output(spark, zones):
    processed = ProcessedZone(spark, zones.processed)
    processed.transform(
        AUTHORS, versions(spark, AUTHORS, "author_id time", [(1, may_datetime(1))])
    )
    assert processed.transform(
        AUTHORS, versions(spark, AUTHORS, "author_id", [(1,)])
    ) == TransformReport(0, 0)
    assert processed.table(AUTHORS).read().isEmpty()


def test_transform_is_idempotent(spark, zones, awkward_archive):
    processed = ProcessedZone(spark, zones.processed)
    for entity in ENTITIES:
        processed.transform(entity, Archive(spark, awkward_archive).raw(entity))
        first_pass_df = processed.table(entity).read()
        processed.transform(entity, first_pass_df)
        assert_same_rows(processed.table(entity).read(), first_pass_df)


def test_feed_append_is_idempotent_and_preserves_existing_files(
    spark, tmp_path, awkward_archive
):
    feed_df = Archive(spark, awkward_archive).review_feed()
    feed_files = FeedFiles(spark, str(tmp_path))
    feed_files.append(feed_df, 1)
    initial_files = set(feed_files.read(REVIEWS).inputFiles())
    feed_files.append(feed_df, 2)
    feed_files.append(feed_df, 2)
    assert initial_files < set(feed_files.read(REVIEWS).inputFiles())
    assert [feed_files.read(entity).count() for entity in ENTITIES] == [
        2 * feed_df.count()
    ] * 4
