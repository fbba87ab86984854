"""End-to-end jobs that run against an archive. Each starts from empty zones in the shared scratch folder."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stackroom.concurrency import run_concurrently
from stackroom.entities import BATCH_DATE, ENTITIES, REVIEWS, Entity
from stackroom.functions.dates import ReportWindow
from stackroom.plans.daily import run_daily
from stackroom.plans.load import LoadOptions, load_warehouse
from stackroom.plans.retention import delete_superseded_copies, count_stored_records
from stackroom.quality.gate import require_rows
from stackroom.sources.archive import (
    LAST_DELIVERY,
    REPORT_WINDOW,
    SECOND_LOAD_FROM,
    Archive,
    split_loads,
)
from stackroom.sources.landing import FileZone
from stackroom.sources.queries import restore_landing_zone
from stackroom.storage.table import estimate_bucket_count
from stackroom.transform.feed import FeedFiles
from stackroom.transform.queries import union_entities
from stackroom.warehouse.batches import summarize_stored_ids
from stackroom.zones import Zones


def daily_warehouse_run(
    spark: SparkSession, data_dir: str, window: ReportWindow = REPORT_WINDOW
) -> DataFrame:
    """Land each raw table as one CSV delivery, run the daily pipeline, and summarize the ten tables."""
    archive = Archive(spark, data_dir)
    zones = Zones.scratch(spark)
    landing = FileZone(spark, zones.landing)
    run_concurrently(
        spark,
        lambda entity: landing.deliver(archive.raw(entity), entity, window.end.date()),
        ENTITIES,
    )
    options = LoadOptions(
        allow_non_finite=True,
        buckets=estimate_bucket_count(archive.size_in_bytes(REVIEWS)),
    )
    return run_daily(spark, zones, window, options)


def landing_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files into the warehouse, and return each stored id with its source batch."""
    archive = Archive(spark, data_dir)
    zones = Zones.scratch(spark)
    restore_landing_zone(archive, zones)
    warehouse = load_warehouse(
        spark,
        zones,
        LoadOptions(buckets=estimate_bucket_count(archive.landed_size_in_bytes())),
    )
    return (
        summarize_stored_ids(warehouse)
        .drop("first_batch")
        .withColumnRenamed("last_batch", BATCH_DATE)
    )


def feed_to_warehouse(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Land two deliveries of the wide feed split by entity, load after each, and return the stored rows."""
    zones = Zones.scratch(spark)
    files = FeedFiles(spark, zones.landing, day=LAST_DELIVERY)
    for delivery_no, delivery in enumerate(
        split_loads(Archive(spark, data_dir).review_feed(), split_date), 1
    ):
        files.append(delivery, delivery_no)
        warehouse = load_warehouse(spark, zones, LoadOptions(allow_non_finite=True))
    require_rows(spark, warehouse.table_names)
    return union_entities(warehouse.read)


def zone_cleanup(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Run two loads, delete the first load's transient copies, and count the records remaining in each zone."""
    archive = Archive(spark, data_dir)
    zones = Zones.scratch(spark)

    def deliver_batch(load_index: int, entity: Entity) -> None:
        batch_df = split_loads(archive.raw(entity), split_date)[load_index]
        FileZone(spark, zones.landing).deliver(
            batch_df, entity, split_date + timedelta(days=load_index - 1)
        )

    for load_index in (0, 1):
        run_concurrently(spark, partial(deliver_batch, load_index), ENTITIES)
        load_warehouse(spark, zones, LoadOptions(allow_non_finite=True))
    delete_superseded_copies(spark, zones)
    return count_stored_records(spark, zones)
