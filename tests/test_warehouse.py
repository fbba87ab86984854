"""Tests for staging, upserts, restart recovery and catch-up loads."""

from datetime import datetime

import pytest

from stackroom.entities import AUTHORS, BOOKS, ENTITIES, RECORD_TIME, REVIEWS, USERS
from stackroom.functions.dates import ReportWindow
from stackroom.storage.snapshots import VersionedFolder
from stackroom.storage.table import TableLayout, Table, by_day
from stackroom.transform.cleaning import clean
from stackroom.transform.processed import ProcessedZone
from stackroom.warehouse import keyed, merge
from stackroom.warehouse.batches import catch_up
from stackroom.warehouse.keyed import KeyedTable
from stackroom.warehouse.loads import Loader
from stackroom.warehouse.merge import merge_latest, open_merge_table
from stackroom.warehouse.staging import Staging
from stackroom.warehouse.tables import Warehouse
from stackroom.warehouse.totals import ReviewTotals, upsert_with_totals
from stackroom.warehouse.upsert import upsert
from tests.comparison import assert_same_rows
from tests.rows import may_datetime, may_date, versions
from tests.work import work_done


@pytest.fixture
def staging(spark, zones):
    return Staging(spark, zones.staging)


@pytest.fixture
def warehouse(spark, zones):
    return Warehouse(spark, zones.warehouse)


@pytest.fixture
def daily_table(spark, tmp_path):
    return Table(
        spark, f"{tmp_path}/reviews", REVIEWS.schema, TableLayout(by_day(RECORD_TIME))
    )


@pytest.fixture
def merged_table(spark, tmp_path):
    return open_merge_table(spark, f"{tmp_path}/reviews", REVIEWS.schema, "review_id")


def reviews(spark, *rows):
    return versions(spark, REVIEWS, "review_id time review_text", rows)


def read_review_texts(table):
    return sorted(row.review_text for row in table.read().collect())


def test_bulk_load_requires_input_and_is_idempotent(spark, zones, staging):
    processed = ProcessedZone(spark, zones.processed)
    with pytest.raises(FileNotFoundError, match="users"):
        staging.bulk_load(USERS, processed)
    rows = [
        (1, may_datetime(1), "\0"),
        (2, may_datetime(1), ""),
        (3, may_datetime(1), "a\0"),
    ]
    processed.transform(USERS, versions(spark, USERS, "user_id time location", rows))
    staging.bulk_load(USERS, processed)
    staged_df = staging.bulk_load(USERS, processed)
    assert staged_df.dtypes == processed.table(USERS).read().dtypes
    assert_same_rows(
        staged_df.select("user_id", "location"), [(1, None), (2, None), (3, "a\0")]
    )


def test_upsert_deletes_matching_keys_and_inserts_all_staged_rows(spark, daily_table):
    upsert(
        daily_table,
        reviews(
            spark,
            (1, may_datetime(5), "kept"),
            (2, may_datetime(5), "gone"),
            (None, may_datetime(5), "no id"),
        ),
        "review_id",
    )
    staged_df = reviews(
        spark,
        (2, may_datetime(1), "older"),
        (2, may_datetime(1), "older"),
        (3, None, "new"),
        (None, may_datetime(5), "no id"),
    )
    upsert(daily_table, staged_df, "review_id")
    assert read_review_texts(daily_table) == [
        "kept",
        "new",
        "no id",
        "no id",
        "older",
        "older",
    ]


def test_upsert_rewrites_only_partitions_with_deleted_rows(spark, daily_table):
    upsert(
        daily_table,
        reviews(
            spark,
            (1, may_datetime(1), "a"),
            (2, may_datetime(2), "b"),
            (3, may_datetime(3), "c"),
        ),
        "review_id",
    )
    untouched_files = set(daily_table.read(["2024-05-01", "2024-05-03"]).inputFiles())
    for _ in range(2):
        upsert(daily_table, reviews(spark, (2, may_datetime(3), "moved")), "review_id")
        assert daily_table.partitions == [
            "2024-05-01",
            "2024-05-03",
        ] and read_review_texts(daily_table) == ["a", "c", "moved"]
        assert untouched_files <= set(daily_table.read().inputFiles())
        untouched_files = set(daily_table.read(["2024-05-01"]).inputFiles())


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 1, 0)])
def test_merge_is_independent_of_load_order(spark, merged_table, order):
    loads = [
        reviews(
            spark,
            (1, may_datetime(2), "newest"),
            (2, may_datetime(1), "old"),
            (3, may_datetime(1), "tie a"),
            (3, may_datetime(1), "tie a"),
        ),
        reviews(
            spark,
            (1, may_datetime(1), "late"),
            (2, may_datetime(2), "new"),
            (3, may_datetime(1), "tie b"),
            (4, None, "untimed"),
        ),
    ]
    for index in order:
        merge_latest(merged_table, loads[index])
    assert read_review_texts(merged_table) == ["new", "newest", "tie a", "tie b"]


def test_late_and_replayed_rows_do_not_rewrite_files(spark, merged_table):
    merge_latest(
        merged_table,
        reviews(spark, (1, may_datetime(2), "newest"), (2, may_datetime(3), None)),
    )
    initial_files = merged_table.read().inputFiles()
    merge_latest(
        merged_table,
        reviews(spark, (1, may_datetime(1), "late"), (2, may_datetime(3), None)),
    )
    assert merged_table.read().inputFiles() == initial_files


def test_merge_shuffles_incoming_text_column_once(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text_expr = "array_join(transform(sequence(1, 16), part -> sha2(concat(id, '-', part), 512)), '') AS text"
    first_df, second_df = (
        spark.range(900 * day, 900 * day + 1000).selectExpr(
            "id", text_expr, f"TIMESTAMP_NTZ '{may_datetime(day)}' AS {RECORD_TIME}"
        )
        for day in (1, 2)
    )
    table = open_merge_table(spark, str(tmp_path), first_df.schema, "id")
    merge_latest(table, first_df)
    with work_done(spark) as metrics:
        merge_latest(table, second_df)
    assert metrics["shuffled_bytes"] < 1.5 * 1000 * 16 * 128
    assert_same_rows(table.read(), first_df.filter("id < 1800").union(second_df))


def test_merge_compacts_accumulated_loads(spark, merged_table, monkeypatch):
    monkeypatch.setattr(merge, "MOST_LOADS", 2)
    for day, text in ((1, "old"), (2, "tie a"), (2, "tie b")):
        merge_latest(merged_table, reviews(spark, (1, may_datetime(day), text)))
    assert not merged_table.loads and read_review_texts(merged_table) == [
        "tie a",
        "tie b",
    ]


def test_load_writes_only_incoming_rows_and_compaction_preserves_results(
    spark, warehouse
):
    table = warehouse.table(REVIEWS)
    initial_rows = [
        (review_id, datetime(2024, 1 + review_id % 5, 1), "stored")
        for review_id in range(500)
    ]
    table.upsert(
        clean(reviews(spark, *initial_rows, (None, may_datetime(1), "no id")), REVIEWS)
    )
    initial_files = set(table.read().inputFiles())
    january_paths = table.paths(["2024-01"])
    loads = [
        [(1, may_datetime(9), "gone"), *[(2, may_datetime(9), "twice")] * 2],
        [(1, may_datetime(2), "older"), (None, None, "no id")],
    ]
    for load in loads:
        table.upsert(clean(reviews(spark, *load), REVIEWS))
    assert (
        spark.read.parquet(
            *(set(table.read().inputFiles()) - initial_files), recursiveFileLookup=True
        ).count()
        == 5
    )

    expected = sorted(["stored"] * 498 + ["no id", "no id", "older", "twice", "twice"])
    for _ in range(3):
        assert read_review_texts(table) == expected
        assert_same_rows(spark.table(table.name), table.read())
        assert (
            warehouse.reviews_during(
                ReportWindow(may_datetime(1), may_datetime(31))
            ).count()
            == 3
        )
        table.compact()
    assert (
        not table.loads
        and table.snapshot.version == 4
        and table.paths(["2024-01"]) == january_paths
    )


def test_compaction_writes_files_near_target_size(spark, tmp_path):
    df = spark.range(4000, numPartitions=1).selectExpr(
        "id", "sha2(CAST(id AS STRING), 256) AS text"
    )
    table = KeyedTable(spark, str(tmp_path), df.schema, "id", TableLayout(even=True))
    table.append_loads(df, df.id % 4)
    table.compact(file_bytes=table.root.size_in_bytes() // 3)
    by_file = spark.read.parquet(*table.paths()).groupBy("_metadata.file_name")
    row_counts = [row["count"] for row in by_file.count().collect()]
    assert (
        len(row_counts) in (3, 4)
        and sum(row_counts) == 4000
        and max(row_counts) < 1.05 * min(row_counts)
    )


def test_compaction_writes_one_file_per_core_unless_target_size_is_set(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "LEAST_FILE_BYTES", 1)
    df = spark.range(4000, numPartitions=1).selectExpr(
        "id", "sha2(CAST(id AS STRING), 256) AS text"
    )
    for target_bytes, expected_file_count in (
        (None, spark.sparkContext.defaultParallelism),
        (keyed.TARGET_FILE_BYTES, 1),
    ):
        table = KeyedTable(
            spark, f"{tmp_path}/{target_bytes}", df.schema, "id", TableLayout(even=True)
        )
        table.append_loads(df, df.id % 4)
        table.compact(target_bytes)
        assert len(table.read().inputFiles()) == expected_file_count
        assert_same_rows(table.read(), df)


def test_interrupted_load_is_atomic_per_table_and_resumes(
    spark, zones, staging, warehouse
):
    def build_load(*rows):
        return {
            entity: versions(spark, entity, f"{entity.key} time", rows)
            for entity in ENTITIES
        }

    def get_row_counts():
        return [spark.table(name).count() for name in warehouse.table_names]

    loader = Loader(staging, warehouse)
    second_load = build_load(
        (1, may_datetime(2)), (1, may_datetime(2)), (2, may_datetime(2))
    )
    loader.load(1, build_load((1, may_datetime(1))))
    pending_commits = loader.prepare(2, second_load)
    pending_commits[AUTHORS].commit()
    pending_commits[REVIEWS].commit()
    assert get_row_counts() == [3, 3, 1, 1] and warehouse.read(BOOKS).count() == 1

    restarted_loader = Loader(
        Staging(spark, zones.staging), Warehouse(spark, zones.warehouse)
    )
    restarted_loader.load(2, second_load)
    restarted_loader.load(2, second_load)
    assert get_row_counts() == [3, 3, 3, 3]
    expected = [
        row
        for entity in ENTITIES
        for row in ((1, entity.name, 1, 0, 1), (2, entity.name, 3, 1, 3))
    ]
    assert_same_rows(restarted_loader.audit(), expected)


def test_restart_publishes_commit_missing_from_catalog(spark, staging, warehouse):
    loader = Loader(staging, warehouse)
    delivery = {USERS: versions(spark, USERS, "user_id time", [(1, may_datetime(1))])}
    pending_commit = loader.prepare(1, delivery)[USERS]
    VersionedFolder.commit(pending_commit.table, pending_commit.draft)
    assert not spark.catalog.tableExists(pending_commit.table.name)
    loader.load(1, delivery)
    assert spark.table(pending_commit.table.name).count() == 1


def test_catch_up_applies_each_batch_once_and_respects_batch_order(
    spark, staging, warehouse
):
    def run_catch_up(*rows):
        deliveries = {
            AUTHORS: versions(spark, AUTHORS, "author_id time batch_date name", rows)
        }
        return catch_up(staging, warehouse, deliveries)[AUTHORS]

    on_time_rows = [
        (1, may_datetime(9), may_date(1), "newer"),
        (1, may_datetime(2), may_date(3), "last"),
        (2, may_datetime(1), may_date(1), "first"),
    ]
    late_rows = [
        (1, may_datetime(5), may_date(2), "overtaken"),
        (2, may_datetime(1), may_date(2), "second"),
    ]
    assert run_catch_up(*on_time_rows) == [may_date(1), may_date(3)]
    assert run_catch_up(*on_time_rows, *late_rows) == [may_date(2)]
    assert (
        run_catch_up(*on_time_rows, *late_rows) == []
        and warehouse.table(AUTHORS).snapshot.version == 2
    )
    assert_same_rows(
        warehouse.read(AUTHORS).select("author_id", "name"),
        [(1, "last"), (2, "second")],
    )


def test_rebuild_clears_existing_rows_and_batch_history(spark, staging, warehouse):
    catch_up(
        staging,
        warehouse,
        {
            BOOKS: versions(
                spark,
                BOOKS,
                "book_id time batch_date",
                [(1, may_datetime(9), may_date(9))],
            )
        },
    )
    warehouse.rebuild(
        {BOOKS: versions(spark, BOOKS, "book_id time", [(2, may_datetime(1))])}
    )
    assert_same_rows(warehouse.read(BOOKS).select("book_id"), [(2,)])
    assert not warehouse.history(BOOKS).batches
    assert_same_rows(warehouse.history(BOOKS).lineage().select("book_id"), [(2,)])


def test_rebuild_records_input_batches_as_applied(spark, staging, warehouse):
    rows = [
        (1, may_datetime(9), may_date(1), "newest"),
        (1, may_datetime(2), may_date(3), "late and old"),
    ]
    deliveries = {
        AUTHORS: versions(spark, AUTHORS, "author_id time batch_date name", rows)
    }
    catch_up(staging, warehouse, deliveries)
    warehouse.rebuild(deliveries)
    assert catch_up(staging, warehouse, deliveries) == {AUTHORS: []}
    assert_same_rows(warehouse.read(AUTHORS).select("name"), [("newest",)])
    assert_same_rows(
        warehouse.history(AUTHORS).lineage(),
        [(1, may_date(1), may_date(3), may_datetime(9))],
    )


def test_report_window_prunes_month_partitions(spark, warehouse):
    rows = [
        (1, datetime(2024, 4, 30), "april"),
        (2, may_datetime(1), "bound"),
        (3, may_datetime(2), "inside"),
    ]
    warehouse.rebuild({REVIEWS: reviews(spark, *rows)})
    in_window_df = warehouse.reviews_during(
        ReportWindow(may_datetime(1), may_datetime(31))
    )
    assert_same_rows(in_window_df.select("review_text"), [("inside",)])
    assert all("part=2024-05" in file for file in in_window_df.inputFiles())


def test_totals_reflect_author_change_after_interrupted_load(
    spark, tmp_path, warehouse
):
    def build_staged_reviews(*rows):
        return clean(
            versions(spark, REVIEWS, "review_id time author_id review_rating", rows),
            REVIEWS,
        )

    table = warehouse.table(REVIEWS)
    totals = ReviewTotals(spark, f"{tmp_path}/totals", "author_id")
    upsert_with_totals(
        table,
        totals,
        build_staged_reviews(
            (1, may_datetime(1), 7, 0.1),
            (2, may_datetime(1), 8, 0.7),
            (3, may_datetime(1), 8, 9.0),
        ),
        1,
    )
    updates_df = build_staged_reviews(
        (1, may_datetime(2), 9, 4.0), (2, may_datetime(2), None, 1.0)
    )
    totals.apply(table.read().filter("review_id < 3"), updates_df, 2)
    for load_no in (2, 2, 3):
        upsert_with_totals(table, totals, updates_df, load_no)
        assert_same_rows(totals.read(), [(8, 1, 0, None), (9, 1, 1, 4.0)])
