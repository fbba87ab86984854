"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F

from stackroom.entities import AUTHORS, ENTITIES, REVIEWS
from stackroom.operators.joins import skew_join
from stackroom.operators.neighbours import find_nearest_neighbours
from stackroom.operators.versions import get_latest_versions
from stackroom.reports import queries as reports
from stackroom.sources.archive import Archive
from stackroom.sources.csv_files import write_csv
from stackroom.transform.cleaning import clean, get_current_records
from stackroom.transform.processed import ProcessedZone
from stackroom.warehouse.by_author import HOT_KEY_PARTITION, AuthorStore
from tests.rows import versions

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def create_skewed_df(spark):
    """Return a DataFrame in which a third of the rows share key 0 and the same time value."""
    ids_df = spark.range(300_000, numPartitions=8)
    return ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id % 3 AS time", "rand(1) AS x"
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure({**NO_BROADCAST, **SMALL_PARTITIONS})
    skewed_df = create_skewed_df(spark)
    per_key_df = (
        skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.expr("sum(x * count) AS y"))
    )
    result_df = per_key_df.agg(F.max("y"))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_get_latest_versions_splits_partition_skewed_by_duplicates(
    spark, configure, plan_of
):
    configure({**NO_BROADCAST, **SMALL_PARTITIONS})
    result_df = get_latest_versions(create_skewed_df(spark), "key", time="time").agg(
        F.count("*"), F.max("x")
    )
    assert result_df.collect()[0][0] == 300_000
    assert "skew=true" in plan_of(result_df)


def test_cleaning_uses_no_python_udfs(spark, small_archive, plan_of):
    for entity in ENTITIES:
        cleaned_df = get_current_records(
            Archive(spark, small_archive).raw(entity), entity
        )
        assert not re.search("Python|Arrow", plan_of(cleaned_df))


def test_ranked_report_prunes_columns_pushes_down_filters_and_limits_before_shuffle(
    spark, small_archive, plan_of
):
    plan = plan_of(reports.top_books_per_author(spark, small_archive))
    assert "review_text" not in plan and "IsNotNull(review_id)" in plan
    assert re.search(r"WindowGroupLimit .*, 3, Partial", plan)


def test_most_voted_reviews_are_ranked_without_review_text(
    spark, small_archive, plan_of
):
    plan_lines = plan_of(
        reports.most_voted_reviews_per_book(spark, small_archive)
    ).splitlines()
    ranking_lines = plan_lines[
        next(index for index, line in enumerate(plan_lines) if "Window " in line) :
    ]
    assert not any(
        re.search("(Exchange|Sort|Aggregate).*review_text", line)
        for line in ranking_lines
    )


def test_neighbours_are_limited_in_same_stage_as_pair_generation(spark, plan_of):
    interactions_df = (
        spark.range(100).selectExpr("id % 7 AS reader", "id % 11 AS book").distinct()
    )
    plan = plan_of(
        find_nearest_neighbours(interactions_df, "reader", "book", 2, 3, F.lit(1))
    )
    window_offset = re.search(r"windowspecdefinition\(bucket", plan).start()
    assert "Exchange" not in plan[window_offset : plan.index("inline(owners")]


def test_transform_parses_csv_once(spark, zones, tmp_path, monkeypatch, plan_of):
    plans = []
    monkeypatch.setattr(
        ProcessedZone, "write", lambda _zone, _entity, df: plans.append(plan_of(df))
    )
    write_csv(
        versions(spark, AUTHORS, "author_id", [(1,)]).select(AUTHORS.columns),
        f"{tmp_path}/delivery",
    )
    ProcessedZone(spark, zones.processed).transform_file(
        AUTHORS, f"{tmp_path}/delivery"
    )
    assert "FileScan csv" not in plans[0]


def test_non_skewed_authors_join_without_shuffle(spark, zones, configure, plan_of):
    configure(NO_BROADCAST)
    author_rows = [(author_id,) for author_id in range(100)]
    authors_df = versions(spark, AUTHORS, "author_id", author_rows)
    store = AuthorStore(spark, zones.warehouse)
    store.write(
        clean(versions(spark, REVIEWS, "author_id", [*author_rows, (None,)]), REVIEWS),
        authors_df,
    )
    assert (
        "Exchange" not in plan_of(store.rating_gaps())
        and store.rating_gaps().count() == 100
    )

    store.write(
        clean(
            versions(spark, REVIEWS, "author_id", author_rows + [(7,)] * 50), REVIEWS
        ),
        authors_df,
    )
    assert (
        store.table(REVIEWS).read([HOT_KEY_PARTITION]).count() == 51
        and store.rating_gaps().count() == 150
    )
