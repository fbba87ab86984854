"""Validate an entity's landed records and quarantine the invalid ones for inspection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stackroom.entities import BATCH_DATE, Entity
from stackroom.operators.joins import skew_join
from stackroom.scratch import materialize
from stackroom.sources.landing import FileZone
from stackroom.sources.records import (
    SOURCE_COLUMNS,
    QUARANTINE_SCHEMA,
    validate_records,
    read_records,
    filter_rejected,
)
from stackroom.storage.table import TableLayout, Table, by_month

log = logging.getLogger(__name__)


class BadDeliveryError(ValueError):
    """Raised when a delivery's share of rejected records exceeds the allowed threshold."""


def quarantine_table(
    spark: SparkSession, quarantine_path: str, entity: Entity
) -> Table:
    """Return the table of an entity's rejected records, with their source file, rejection reason and raw text."""
    return Table(
        spark,
        f"{quarantine_path}/{entity.name}",
        QUARANTINE_SCHEMA,
        TableLayout(by_month(BATCH_DATE)),
    )


def validate_and_quarantine(
    zone: FileZone,
    entity: Entity,
    quarantine_path: str,
    *,
    files: DataFrame | None = None,
    allow_non_finite: bool = False,
    max_rejected_share: float = 1.0,
    checked_path: str | None = None,
) -> DataFrame:
    """Validate the entity's files, quarantine invalid records, and return all records with their validation results.

    `files` restricts the read to a subset of the zone's listing. The CSV is parsed once and materialized as
    Parquet at `checked_path` or in scratch space. Existing quarantine rows for these files are replaced, so reruns
    are idempotent. If the share of rejected records exceeds `max_rejected_share`, BadDeliveryError is raised
    after they have been quarantined, so they can still be inspected.
    """
    files = zone.listing() if files is None else files
    observation = Observation()
    parsed_df = validate_records(
        read_records(zone.spark, zone.path, entity, files=files),
        entity,
        allow_non_finite,
    )
    validated_df = materialize(
        parsed_df.observe(observation, F.count("*"), F.count("reason")),
        checked_path,
        compression="zstd",
    )
    total_count, rejected_count = observation.get.values()
    entity_files = files.filter(F.col("entity") == entity.name).select(*SOURCE_COLUMNS)
    # Skip the scan for rejected records when the observed count is zero.
    rejected_df = filter_rejected(
        validated_df if rejected_count else validated_df.limit(0)
    )
    _replace_quarantined_records(
        quarantine_table(zone.spark, quarantine_path, entity), rejected_df, entity_files
    )

    message = f"{rejected_count} of {total_count} records of {entity.name} went to {quarantine_path}"
    if rejected_count > max_rejected_share * total_count:
        raise BadDeliveryError(message)
    log.info(message)
    return validated_df


def count_validation_results(files: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Count records by validation result for each file (`file_id`, `entity`). Files without records get zeros."""
    predicates = {
        "records": "true",
        "wrong_width": "reason = 'wrong_width'",
        "bad_value": "reason = 'bad_value'",
        "accepted": "reason IS NULL",
    }
    counts = validated_df.groupBy("file_id").agg(
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in predicates.items()
        )
    )
    return (
        files.select("file_id", "entity")
        .join(counts, "file_id", "left")
        .fillna(0, list(predicates))
    )


def _replace_quarantined_records(
    table: Table, rejected_df: DataFrame, files: DataFrame
) -> None:
    """Replace the quarantine rows for `files`, rewriting only the monthly partitions that already contain some."""
    existing_df = skew_join(table.read(), files, SOURCE_COLUMNS, "semi")
    months = table.partitions_of(existing_df) if table.partitions else []
    table.replace(
        skew_join(table.read(months), files, SOURCE_COLUMNS, "anti").unionByName(
            rejected_df
        ),
        months,
    )
