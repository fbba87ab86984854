"""The processed zone: each entity's cleaned, current records as gzip CSV, ready for bulk loading."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stackroom.entities import Entity
from stackroom.operators.versions import get_latest_versions
from stackroom.scratch import Workspace
from stackroom.sources.csv_files import GZIP_OPTIONS, CsvTable, read_csv
from stackroom.transform.cleaning import cleaned_columns

log = logging.getLogger(__name__)

# A bulk load treats both an empty field and a single NUL character as null.
NULL_MARKER = "\0"


@dataclass(frozen=True)
class TransformReport:
    """Metrics for the written rows. `unreadable_dates` counts non-empty date strings that parsed to null."""

    rows: int
    unreadable_dates: int


class ProcessedZone:
    """One CSV output per entity. Each output is overwritten atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def table(self, entity: Entity) -> CsvTable:
        return CsvTable(
            self.spark,
            f"{self.path}/{entity.name}",
            entity.stored_schema,
            **GZIP_OPTIONS,
        )

    def read(self, entity: Entity) -> DataFrame:
        """Read the entity's output with bulk-load null handling. Raises FileNotFoundError if it is missing."""
        csv_table = self.table(entity)
        if not csv_table.is_written:
            raise FileNotFoundError(
                f"{self.path} has no processed output for {entity.name}"
            )
        return read_csv(
            self.spark, csv_table.paths(), entity.stored_schema, NULL_MARKER
        )

    def transform_file(self, entity: Entity, path: str) -> TransformReport:
        """Run `transform` on a trusted CSV delivery, materialized as Parquet to avoid parsing it in both passes."""
        with Workspace(self.spark) as workspace:
            return self.transform(
                entity, workspace.table(read_csv(self.spark, path, entity.schema))
            )

    def transform(self, entity: Entity, raw_df: DataFrame) -> TransformReport:
        """Clean the latest version of each record and overwrite the entity's output."""
        return self.write(entity, get_latest_versions(raw_df, entity.key))

    def write(
        self,
        entity: Entity,
        current_df: DataFrame,
        precleaned_df: DataFrame | None = None,
    ) -> TransformReport:
        """Clean `current_df`, union it with `precleaned_df` if given, and overwrite the entity's output.

        Metrics for `current_df` are observed during the write, so they need no extra pass.
        """
        date_count_sql = " + ".join(
            [
                "0",
                *(
                    f"IF(octet_length({name}) > 0, 1, 0)"
                    for name in entity.date_columns
                ),
            ]
        )
        invalid_dates_sql = " - ".join(
            [
                "coalesce(sum(date_texts), 0)",
                *(f"count({name})" for name in entity.date_columns),
            ]
        )
        cleaned_df = current_df.select(
            *cleaned_columns(current_df, entity),
            F.expr(date_count_sql).alias("date_texts"),
        )
        metrics = Observation()
        output_df = cleaned_df.observe(
            metrics,
            F.count("*").alias("rows"),
            F.expr(invalid_dates_sql).alias("unreadable_dates"),
        )
        if precleaned_df is not None:
            output_df = output_df.drop("date_texts").unionByName(precleaned_df)
        self.table(entity).overwrite(output_df)
        report = TransformReport(**metrics.get)
        log.info(
            "processed %s: %d rows, %d unreadable dates",
            entity.name,
            report.rows,
            report.unreadable_dates,
        )
        return report
