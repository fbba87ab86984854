"""Load data from the landing zone through the working, processed and staging zones into the warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackroom.concurrency import run_concurrently
from stackroom.entities import BATCH_DATE, ENTITIES
from stackroom.frames import union_all
from stackroom.scratch import Workspace
from stackroom.sources.intake import validate_and_quarantine
from stackroom.sources.landing import FileZone, full_path, rebuild_working_zone
from stackroom.sources.records import accepted
from stackroom.storage.table import MIN_BUCKETS
from stackroom.transform.processed import ProcessedZone
from stackroom.warehouse.history import LoadHistory
from stackroom.warehouse.staging import Staging
from stackroom.warehouse.tables import Warehouse
from stackroom.zones import Zones


@dataclass(frozen=True)
class LoadOptions:
    """Options for a warehouse load.

    `since` skips files that landed before that date, and `allow_non_finite` accepts NaN and Infinity.
    An entity whose fraction of rejected records exceeds `max_rejected_share` is not loaded, and fails the job.
    """

    since: date | None = None
    allow_non_finite: bool = False
    max_rejected_share: float = 1.0
    buckets: int = MIN_BUCKETS


def load_warehouse(
    spark: SparkSession, zones: Zones, options: LoadOptions = LoadOptions()
) -> Warehouse:
    """Incrementally load pending files into the warehouse, as if all batches were loaded in date order.

    The four entities load concurrently and each table commits independently. A failure in any step is
    raised. The job is idempotent: rerunning it after a failure or a success produces the same tables.
    """
    landing = FileZone(spark, zones.landing)
    processed = ProcessedZone(spark, zones.processed)
    staging = Staging(spark, zones.staging)
    warehouse = Warehouse(spark, zones.warehouse, options.buckets)
    histories = [warehouse.history(entity) for entity in ENTITIES]

    with Workspace(spark) as workspace:
        loaded_files = union_all(history.files() for history in histories)
        pending_files = workspace.table(
            _find_pending_files(landing.listing(options.since), loaded_files)
        )
        batches = (
            pending_files.select("entity", BATCH_DATE, "continues").distinct().collect()
        )
        working = rebuild_working_zone(landing, zones.working, pending_files)

        def load_entity(history: LoadHistory) -> None:
            entity = history.entity
            entity_batches = [batch for batch in batches if batch.entity == entity.name]
            if history.table.is_written and not entity_batches:
                history.table.publish()
                return
            files = pending_files.filter(F.col("entity") == entity.name)
            validated_df = validate_and_quarantine(
                working,
                entity,
                zones.quarantine,
                files=files.withColumn("path", full_path()),
                allow_non_finite=options.allow_non_finite,
                max_rejected_share=options.max_rejected_share,
                checked_path=workspace.new_path(),
            )
            continued_dates = [
                batch[BATCH_DATE] for batch in entity_batches if batch.continues
            ]
            first_batch_date = min(
                (batch[BATCH_DATE] for batch in entity_batches if batch[BATCH_DATE]),
                default=None,
            )
            processed.write(
                entity,
                *history.claim(
                    accepted(validated_df), continued_dates, first_batch_date
                ),
            )
            history.commit(staging.bulk_load(entity, processed), files=files)

        run_concurrently(spark, load_entity, histories)
    return warehouse


def _find_pending_files(listing: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return the files to load, with `continues` set for those that extend a partially loaded batch.

    If a loaded file has been modified, all files for that entity and date are reloaded as one complete batch.
    """
    batch_keys = ["entity", BATCH_DATE]
    fingerprint = F.struct("size_bytes", "written_at")
    loaded_fingerprints = loaded_files.groupBy(*batch_keys, "path").agg(
        F.collect_set(fingerprint).alias("loaded_as")
    )
    started_batches = loaded_files.select(
        *batch_keys, F.lit(True).alias("is_begun")
    ).distinct()
    files = (
        listing.filter("entity IS NOT NULL")
        .join(loaded_fingerprints, [*batch_keys, "path"], "left")
        .join(started_batches, batch_keys, "left")
    )
    has_changed = F.coalesce(~F.array_contains("loaded_as", fingerprint), F.lit(False))
    flagged_files = files.withColumn(
        "is_redone", F.bool_or(has_changed).over(Window.partitionBy(*batch_keys))
    )
    pending_files = flagged_files.filter("loaded_as IS NULL OR is_redone")
    return pending_files.selectExpr(
        *listing.columns, "is_begun IS TRUE AND NOT is_redone AS continues"
    )
