"""Warehouse jobs that run on an archive. Each job starts from an empty warehouse in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.concurrency import run_concurrently
from stackroom.entities import (
    AUTHORS,
    BATCH_DATE,
    BOOKS,
    ENTITIES,
    RECORD_TIME,
    REVIEWS,
    USERS,
    Entity,
)
from stackroom.frames import union_with_label, union_all
from stackroom.functions.dates import cast_to_date
from stackroom.operators.versions import get_latest_versions, filter_valid_versions
from stackroom.quality.profile import measure_column_sizes
from stackroom.scratch import scratch_path
from stackroom.sources.archive import (
    LAST_DELIVERY,
    SECOND_LOAD_FROM,
    Archive,
    split_loads,
)
from stackroom.storage.catalog import PARTITION
from stackroom.storage.table import TableLayout, Table, estimate_bucket_count, by_day
from stackroom.transform.cleaning import get_current_records
from stackroom.transform.processed import ProcessedZone
from stackroom.warehouse.batches import catch_up, summarize_stored_ids
from stackroom.warehouse.by_author import AuthorStore
from stackroom.warehouse.keyed import KeyedTable
from stackroom.warehouse.loads import Loader
from stackroom.warehouse.merge import merge_latest, open_merge_table
from stackroom.warehouse.staging import Staging
from stackroom.warehouse.tables import Warehouse
from stackroom.warehouse.totals import ReviewTotals, upsert_with_totals
from stackroom.warehouse.upsert import upsert, read_upsert_log
from stackroom.zones import Zones

Deliveries = dict[Entity, DataFrame]


def open_warehouse(archive: Archive, zones: Zones) -> Warehouse:
    """Open the warehouse in `zones`, with a bucket count estimated from the size of the archive's reviews."""
    return Warehouse(
        archive.spark,
        zones.warehouse,
        estimate_bucket_count(archive.size_in_bytes(REVIEWS)),
    )


def load_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the processed CSV files into recreated staging tables, and measure the size of each loaded column."""
    archive = Archive(spark, data_dir)
    zones = Zones.scratch(spark)
    processed_zone = ProcessedZone(spark, zones.processed)
    staging = Staging(spark, zones.staging)

    def load_and_profile(entity: Entity) -> tuple[str, DataFrame]:
        processed_zone.transform(entity, archive.raw(entity))
        return entity.name, measure_column_sizes(
            staging.bulk_load(entity, processed_zone)
        )

    return union_with_label(
        dict(run_concurrently(spark, load_and_profile, ENTITIES)), "table_name"
    )


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Rebuild a partially loaded warehouse from the full archive, and count rows and distinct ids by record date."""
    archive = Archive(spark, data_dir)
    warehouse = open_warehouse(archive, Zones.scratch(spark))
    first_load, _ = _split_deliveries(archive, ENTITIES, split_date)
    warehouse.rebuild(first_load)
    warehouse.rebuild(archive.all_raw())
    record_date = cast_to_date(RECORD_TIME).alias("record_date")
    id_dfs = {
        e.name: warehouse.read(e).select(record_date, F.col(e.key).alias("id"))
        for e in ENTITIES
    }
    daily_groups = union_with_label(id_dfs, "table_name").groupBy(
        "table_name", "record_date"
    )
    return daily_groups.agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("id_count")
    )


def upsert_authors(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert two loads using delete-and-insert semantics and return the author table."""
    return _upsert_in_two_loads(Archive(spark, data_dir), AUTHORS, split_date)


def upsert_reviews(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert two loads using delete-and-insert semantics and return the review table."""
    return _upsert_in_two_loads(Archive(spark, data_dir), REVIEWS, split_date)


def upsert_books(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert two loads using delete-and-insert semantics and return the book table."""
    return _upsert_in_two_loads(Archive(spark, data_dir), BOOKS, split_date)


def upsert_users(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert two loads using delete-and-insert semantics and return the user table."""
    return _upsert_in_two_loads(Archive(spark, data_dir), USERS, split_date)


def daily_catch_up(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Backfill missed daily batches, and return each stored id with the first and last batch that staged it."""
    archive = Archive(spark, data_dir)
    zones = Zones.scratch(spark)
    staging = Staging(spark, zones.staging)
    warehouse = open_warehouse(archive, zones)
    pre_outage_deliveries, _ = _split_deliveries(archive, ENTITIES, split_date)
    catch_up(staging, warehouse, pre_outage_deliveries)
    catch_up(staging, warehouse, archive.all_raw())
    return summarize_stored_ids(warehouse)


def resume_stopped_load(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Simulate a load failing with its books written but uncommitted, then rerun it and audit both loads."""
    archive = Archive(spark, data_dir)
    zones = Zones.scratch(spark)
    first_load, second_load = _split_deliveries(archive, ENTITIES, split_date)
    interrupted_loader = _create_loader(archive, zones)
    interrupted_loader.load(1, first_load)
    pending_upserts = interrupted_loader.prepare(2, second_load)
    pending_upserts[AUTHORS].commit()
    pending_upserts[REVIEWS].commit()

    restarted_loader = _create_loader(archive, zones)
    restarted_loader.load(2, second_load)
    return restarted_loader.audit()


def merge_reviews_newest_wins(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Merge two loads, replay the first, and return the review table. Older rows never overwrite newer ones."""
    first_df, second_df = split_loads(Archive(spark, data_dir).raw(REVIEWS), split_date)
    table = open_merge_table(
        spark, scratch_path(spark, "reviews"), REVIEWS.schema, REVIEWS.key
    )
    for load_df in (first_df, second_df, first_df):
        merge_latest(table, load_df)
    return table.read()


def compact_review_table(
    spark: SparkSession, data_dir: str, file_bytes: int | None = None
) -> DataFrame:
    """Append each daily review batch as a load, compact the loads into evenly sized files, and read the result."""
    raw_df = Archive(spark, data_dir).raw(REVIEWS)
    path = scratch_path(spark, "reviews")
    keyed_df = filter_valid_versions(raw_df, REVIEWS.key).withColumn(
        "id_in_batch", F.struct(REVIEWS.key, BATCH_DATE)
    )
    staged_df = get_latest_versions(keyed_df, "id_in_batch")
    KeyedTable(spark, path, raw_df.schema, REVIEWS.key).append_loads(
        staged_df, F.unix_date(BATCH_DATE)
    )
    table = KeyedTable(spark, path, raw_df.schema, REVIEWS.key, TableLayout(even=True))
    table.compact(file_bytes)
    return table.read()


def reviews_stored_by_day(
    spark: SparkSession, data_dir: str, split_date: date = LAST_DELIVERY
) -> DataFrame:
    """Upsert a new delivery into reviews partitioned by record date, and report rows removed and added per date."""
    zones = Zones.scratch(spark)
    staging = Staging(spark, zones.staging)
    table = Table(
        spark,
        zones.warehouse.path_of("reviews_by_day"),
        REVIEWS.stored_schema,
        TableLayout(by_day(RECORD_TIME)),
    )
    for load_df in split_loads(Archive(spark, data_dir).raw(REVIEWS), split_date):
        upsert(
            table,
            staging.load(REVIEWS, get_current_records(load_df, REVIEWS)),
            REVIEWS.key,
        )
    last_upsert_df = read_upsert_log(table).filter(
        (F.col("version") == table.snapshot.version) & F.col(PARTITION).isNotNull()
    )
    changes_df = last_upsert_df.select(
        cast_to_date(PARTITION).alias("record_date"),
        "rows_before",
        "rows_removed",
        "rows_added",
    )
    counts_df = (
        table.read()
        .groupBy(cast_to_date(RECORD_TIME).alias("record_date"))
        .agg(F.count("*").alias("row_count"))
    )
    return changes_df.join(counts_df, "record_date", "left").fillna(0, ["row_count"])


def incremental_author_totals(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Return per-author review totals after each of two loads, updated incrementally from removed and added rows."""
    archive = Archive(spark, data_dir)
    zones = Zones.scratch(spark)
    staging = Staging(spark, zones.staging)
    reviews_table = open_warehouse(archive, zones).table(REVIEWS)
    totals = ReviewTotals(spark, zones.warehouse.path_of("author_totals"), "author_id")
    snapshot_dfs = []
    for load_no, load_df in enumerate(split_loads(archive.raw(REVIEWS), split_date), 1):
        upsert_with_totals(
            reviews_table,
            totals,
            staging.load(REVIEWS, get_current_records(load_df, REVIEWS)),
            load_no,
        )
        snapshot_dfs.append(totals.read().select(F.lit(load_no).alias("load_no"), "*"))
    return union_all(snapshot_dfs)


def reviews_stored_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store reviews and authors bucketed by author, and compare each review's rating with its author's."""
    archive = Archive(spark, data_dir)
    store = AuthorStore(
        spark,
        Zones.scratch(spark).warehouse,
        estimate_bucket_count(archive.size_in_bytes(REVIEWS)),
    )
    store.write(
        get_current_records(archive.raw(REVIEWS), REVIEWS),
        get_current_records(archive.raw(AUTHORS), AUTHORS),
    )
    return store.rating_gaps()


def _create_loader(archive: Archive, zones: Zones) -> Loader:
    return Loader(Staging(archive.spark, zones.staging), open_warehouse(archive, zones))


def _split_deliveries(
    archive: Archive, entities: Sequence[Entity], split_date: date
) -> tuple[Deliveries, Deliveries]:
    first_dfs, second_dfs = zip(
        *(split_loads(archive.raw(entity), split_date) for entity in entities)
    )
    return dict(zip(entities, first_dfs)), dict(zip(entities, second_dfs))


def _upsert_in_two_loads(
    archive: Archive, entity: Entity, split_date: date
) -> DataFrame:
    loader = _create_loader(archive, Zones.scratch(archive.spark))
    for load_no, deliveries in enumerate(
        _split_deliveries(archive, [entity], split_date), 1
    ):
        loader.load(load_no, deliveries)
    return loader.warehouse.read(entity)
