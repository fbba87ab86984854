"""Tests for atomic table commits, catalog registration, and scratch storage."""

import time
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from stackroom.entities import BIGINT, STRING, build_schema
from stackroom.scratch import (
    Workspace,
    materialize,
    scratch_path,
    self_contained,
    shared_root,
)
from stackroom.session import preferring
from stackroom.storage.files import Folder
from stackroom.storage.snapshots import ConcurrentWriteError, Snapshot, VersionedFolder
from stackroom.storage.table import (
    MAX_BUCKETS,
    MIN_BUCKETS,
    TableLayout,
    Table,
    estimate_bucket_count,
)
from tests.comparison import assert_same_rows
from tests.rows import create_df

SCHEMA = build_schema(id=BIGINT, shelf=STRING)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "id bigint, shelf string", values)


@pytest.fixture
def open_table(spark, zones):
    zones.warehouse.create(spark)
    path = zones.warehouse.path_of("items")
    name = zones.warehouse.name_of("items")
    return lambda layout=TableLayout("shelf"): Table(spark, path, SCHEMA, layout, name)


def test_new_table_is_empty_with_declared_schema(open_table):
    assert open_table().read().schema == SCHEMA and open_table().read().isEmpty()


def test_prepared_rows_are_invisible_until_committed(spark, open_table, rows):
    table = open_table()
    table.overwrite(rows((1, "a")))
    pending_snapshot = table.prepare(rows((2, "a"), (3, None)), table.partitions)
    pre_commit_df = spark.table(table.name)
    assert_same_rows(open_table().read(), [(1, "a")])
    table.commit(pending_snapshot)
    assert_same_rows(open_table().read(), [(2, "a"), (3, None)])
    assert_same_rows(spark.table(table.name), [(2, "a"), (3, None)])
    assert_same_rows(pre_commit_df, [(1, "a")])


def test_catalog_name_resolves_to_new_table_location(spark, tmp_path, open_table, rows):
    original_table = open_table()
    original_table.overwrite(rows((1, "a")))
    Table(
        spark,
        f"{tmp_path}/elsewhere",
        SCHEMA,
        original_table.layout,
        original_table.name,
    ).overwrite(rows((2, "a")))
    assert_same_rows(spark.table(original_table.name), [(2, "a")])


def test_even_layout_splits_single_partition_into_equal_files(
    spark, configure, open_table
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = open_table(TableLayout(even=True))
    table.overwrite(spark.range(80, numPartitions=1).selectExpr("id", "'a' AS shelf"))
    assert_same_rows(
        table.read().groupBy("_metadata.file_name").count().select("count"), [(10,)] * 8
    )


def test_failed_write_leaves_table_unchanged(spark, open_table, rows):
    open_table().overwrite(rows((1, "a")))
    with pytest.raises(PySparkException):
        open_table().overwrite(
            spark.range(100).selectExpr(
                "id", "IF(id = 99, raise_error('lost'), 'a') AS shelf"
            )
        )
    assert_same_rows(open_table().read(), [(1, "a")])


def test_replace_does_not_rewrite_other_partitions(open_table, rows):
    table = open_table()
    table.overwrite(rows((1, "a"), (2, "b"), (3, "c")))
    untouched_paths = table.paths(["c"])
    table.replace(rows((4, "b"), (5, "d")), ["a"])
    assert_same_rows(table.read(), [(2, "b"), (4, "b"), (3, "c"), (5, "d")])
    assert table.partitions == ["b", "c", "d"] and table.paths(["c"]) == untouched_paths


def test_stale_writer_raises_concurrent_write_error(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows((1, "a")))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(rows((2, "a")))
    assert_same_rows(open_table().read(), [(1, "a")])


def test_commit_without_sequence_preserves_last_sequence(open_table, rows):
    assert not open_table().has_applied(0)
    open_table().append(rows((1, "a")), sequence=0)
    open_table().append(rows((2, "a")))
    assert [open_table().has_applied(sequence) for sequence in (0, 1, None)] == [
        True,
        False,
        False,
    ]


def test_bucket_count_changes_only_on_full_rewrite(open_table, rows):
    open_table(TableLayout("shelf", "id", 2)).overwrite(rows((1, "a")))
    table = open_table(TableLayout("shelf", "id", 4))
    table.append(rows((2, "b")))
    assert table.snapshot.buckets == 2
    table.overwrite(table.read())
    assert table.snapshot.buckets == 4


def test_retired_paths_are_listed_but_not_deleted(spark, open_table, rows):
    table = open_table()
    table.overwrite(rows((1, "a"), (2, "b")))
    replaced_paths = table.paths(["a"])
    table.replace(rows((3, "a")), ["a"])
    assert table.retired_paths(keep_versions=2) == []
    assert (
        table.retired_paths(keep_versions=1) == replaced_paths
        and Folder(spark, replaced_paths[0]).exists()
    )


def test_uncommitted_write_is_retired_once_superseded(open_table, rows):
    table = open_table()
    table.prepare(rows((1, "a")), [])
    uncommitted_paths = table.stored_paths()
    assert table.retired_paths() == []
    table.append(rows((2, "a")))
    assert table.retired_paths() == uncommitted_paths


def test_versioned_folder_opens_latest_snapshot(spark, tmp_path):
    for version in range(18):
        folder = VersionedFolder(spark, str(tmp_path))
        assert folder.snapshot.version == version
        folder.commit(Snapshot(version + 1))


def test_preferred_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxMetadataStringLength"
    with preferring(spark, {configured_key: "3", unset_key: "50"}):
        with preferring(spark, {unset_key: "50"}):
            assert spark.conf.get(configured_key) == "8"
        assert spark.conf.get(unset_key) == "50"
    assert (
        spark.conf.get(unset_key, None) is None
        and spark.conf.get(configured_key) == "8"
    )


def test_bucket_count_scales_with_size_within_bounds():
    assert [estimate_bucket_count(size) for size in (0, 100 * 2**30, 2**60)] == [
        MIN_BUCKETS,
        128,
        MAX_BUCKETS,
    ]


def test_scratch_paths_are_unique_and_on_shared_storage(spark):
    first_path = scratch_path(spark, "x")
    second_path = scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    )


def test_workspace_deletes_files_and_unpersists_on_exit(spark):
    with Workspace(spark) as workspace:
        file = workspace.table(spark.range(1)).inputFiles()[0]
        cached_df = workspace.cache(spark.range(2))
        assert Folder(spark, file).exists()
    assert not Folder(spark, file).exists() and not cached_df.storageLevel.useMemory


def test_self_contained_job_deletes_intermediate_files_and_keeps_result(spark):
    intermediate_files = []

    @self_contained
    def inner(df):
        intermediate_files.extend(materialize(df).inputFiles())
        return df

    @self_contained
    def outer(session):
        intermediate_files.extend(inner(session.range(3)).inputFiles())
        return inner(session.range(3))

    assert outer(spark).count() == 3
    assert intermediate_files and not any(
        Folder(spark, file).exists() for file in intermediate_files
    )


def test_self_contained_job_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        folders = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file for folder in folders for file in Path(folder).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    self_contained(lambda session: session.range(1000).repartition(4))(spark)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files:
        assert time.monotonic() < deadline


def test_discard_preserves_preexisting_folder(spark, tmp_path: Path):
    folder = Folder(spark, str(tmp_path))
    folder.create()
    folder.discard()
    assert tmp_path.exists()
