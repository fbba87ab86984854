"""Tests for the CLI, run against a warehouse loaded from four flat files."""

import json
from pathlib import Path

import pytest

from stackroom.cli import main
from stackroom.entities import REVIEWS
from stackroom.quality.gate import EmptyTableError
from stackroom.sources.archive import Archive
from stackroom.sources.csv_files import read_csv
from stackroom.transform.feed import FeedFiles
from tests.comparison import assert_same_rows
from tests.landed import drop, one_line_per_entity
from tests.rows import may_datetime

PAIR = ("A title", "Ann Other", 4.5, 4.0, None)


@pytest.fixture(scope="module")
def place(spark, tmp_path_factory):
    """Run the daily pipeline once and return the CLI options for the resulting warehouse."""
    root_dir = tmp_path_factory.mktemp("root")
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, line in one_line_per_entity(may_datetime(2)).items():
        drop(landing_dir, 2, name, "header", line)
    options = ["--root", str(root_dir), "--prefix", "shell"]
    main(
        [
            "daily",
            *options,
            "--landing",
            str(landing_dir),
            "--window",
            "2024-05-01",
            "2024-05-31",
        ]
    )
    return options


def test_check_passes_only_after_load(place, tmp_path):
    main(["check", *place])
    with pytest.raises(EmptyTableError, match="authors"):
        main(["check", "--root", str(tmp_path), "--prefix", "never_loaded"])


def test_refresh_fails_on_empty_window(place):
    with pytest.raises(EmptyTableError, match="popular_authors_review_count"):
        main(["refresh", *place, "--window", "2020-01-01", "2020-02-01"])


def test_retired_lists_only_superseded_directories(place, capsys):
    main(["refresh", *place, "--window", "2024-05-01", "2024-05-31"])
    main(["retired", *place, "--keep", "1"])
    retired_paths = capsys.readouterr().out.split()
    assert len(retired_paths) == 6 and all(
        "/analytics/" in path and "/data/1-" in path for path in retired_paths
    )


def test_sql_files_can_reference_tables_and_earlier_results(spark, place, tmp_path):
    sql_files = {
        tmp_path
        / "best.sql": "SELECT * FROM shell_analytics.best_authors WHERE window_start = :start;",
        tmp_path
        / "titles.sql": "SELECT name, title FROM {best} JOIN shell_warehouse.books ON authors = author_id",
    }
    for path, sql in sql_files.items():
        path.write_text(sql)
    main(
        [
            "sql",
            *place,
            *map(str, sql_files),
            "--set",
            "start",
            "2024-05-01",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), [("Ann Other", "A title")]
    )


def test_high_rated_pairs_match_between_warehouse_and_published_database(
    spark, place, tmp_path
):
    config_path = tmp_path / "database.json"
    config_path.write_text(
        json.dumps({"url": "jdbc:derby:memory:published;create=true", "connections": 2})
    )
    main(["publish", *place, "--database", str(config_path)])
    for name, source_options in (
        ("own", place),
        ("external", ["--database", str(config_path)]),
    ):
        main(["high-rated", *source_options, "--output", f"{tmp_path}/{name}"])
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), [PAIR])


def test_export_prints_output_path(spark, place, tmp_path, capsys):
    main(["export", "reviews", *place, "--files", "1", "--output", str(tmp_path)])
    exported_df = read_csv(
        spark, capsys.readouterr().out.strip(), REVIEWS.stored_schema
    )
    assert_same_rows(exported_df.select("review_id", "review_text"), [(1, "fine")])


def test_split_feed_output_can_be_loaded(spark, tmp_path, small_archive):
    feed_path = str(Path(small_archive, "review_feed.parquet"))
    options = ["--root", str(tmp_path), "--prefix", "fed"]
    main(
        [
            "split-feed",
            "--feed",
            feed_path,
            "--number",
            "1",
            "--output",
            f"{tmp_path}/landing",
        ]
    )
    reviews_df = FeedFiles(spark, f"{tmp_path}/landing").read(REVIEWS)
    assert reviews_df.count() == Archive(spark, small_archive).review_feed().count()
    for command in ("load", "compact", "check"):
        main([command, *options])


def test_named_query_writes_result(spark, tmp_path, small_archive):
    main(
        [
            "query",
            "top_books_per_author",
            "--archive",
            small_archive,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0
