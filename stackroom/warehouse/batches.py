"""Apply any number of archived daily batches in one pass."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.concurrency import run_concurrently
from stackroom.entities import BATCH_DATE, ENTITIES, RECORD_TIME, Entity
from stackroom.frames import union_with_label
from stackroom.transform.cleaning import clean
from stackroom.warehouse.history import collect_batch_dates
from stackroom.warehouse.staging import Staging
from stackroom.warehouse.tables import Warehouse


def catch_up(
    staging: Staging, warehouse: Warehouse, deliveries: Mapping[Entity, DataFrame]
) -> dict[Entity, list[date]]:
    """Apply each table's pending batches and return their dates.

    Applied batch dates are committed atomically with the data, so the two stay consistent.
    """

    def catch_up_table(entity: Entity) -> list[date]:
        history = warehouse.history(entity)
        pending_dates = sorted(
            collect_batch_dates(deliveries[entity]) - history.batches
        )
        if pending_dates:
            latest_df, _ = history.claim(
                deliveries[entity].filter(F.col(BATCH_DATE).isin(pending_dates)),
                first_day=pending_dates[0],
            )
            history.commit(
                staging.load(entity, clean(latest_df, entity)), batches=pending_dates
            )
        else:
            history.table.publish()
        return pending_dates

    return dict(
        zip(
            deliveries,
            run_concurrently(warehouse.spark, catch_up_table, list(deliveries)),
        )
    )


def summarize_stored_ids(warehouse: Warehouse) -> DataFrame:
    """Return the record time, row count, and first and last batch for each entity and stored id."""

    def summarize_entity(entity: Entity) -> DataFrame:
        grouped_by_key = warehouse.read(entity).groupBy(entity.key)
        stats_df = grouped_by_key.agg(
            F.max(RECORD_TIME).alias(RECORD_TIME), F.count("*").alias("row_count")
        )
        lineage_df = warehouse.history(entity).lineage().drop(RECORD_TIME)
        return stats_df.join(lineage_df, entity.key, "left").withColumnRenamed(
            entity.key, "id"
        )

    return union_with_label(
        {entity.name: summarize_entity(entity) for entity in ENTITIES}, "entity"
    )
