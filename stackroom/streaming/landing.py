"""Continuous ingestion from the landing zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stackroom.concurrency import run_concurrently
from stackroom.entities import BATCH_DATE, BIGINT, DATE, ENTITIES, Entity, extend_schema
from stackroom.frames import union_with_label
from stackroom.scratch import Workspace
from stackroom.sources.landing import FileZone
from stackroom.sources.records import (
    QUARANTINE_SCHEMA,
    accepted,
    validate_records,
    read_records,
    filter_rejected,
)
from stackroom.storage.table import Table
from stackroom.streaming.job import StreamJob

FOLDERS_PER_FOLD = 32


class LandingIngest(StreamJob):
    """Appends each landed file's valid records to its entity's table and quarantines the invalid ones.

    The stream contains only file names, so a large file can be parsed by many tasks. Each path is ingested once.
    If a supplier reuses the same plain file names every day, run one job per day with `delivered_on` set.
    Such a job ingests only files that have no date partition in their path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        landing: FileZone,
        delivered_on: date | None = None,
        allow_non_finite: bool = False,
    ) -> None:
        super().__init__(spark, path)
        self.landing = landing
        self.delivered_on = delivered_on
        self.allow_non_finite = allow_non_finite
        self._source = f"files-{delivered_on}" if delivered_on else "files"

    def sinks(self, files_df: DataFrame) -> list[DataStreamWriter]:
        if self.delivered_on:
            undated_df = files_df.filter(~F.col("path").startswith(f"{BATCH_DATE}="))
            files_df = undated_df.withColumn(BATCH_DATE, F.lit(self.delivered_on))
        return [self._each_batch(self._source, files_df, self._store)]

    def table(self, entity: Entity) -> Table:
        return Table(
            self.spark,
            self._output(entity.name),
            extend_schema(entity.schema, batch_date=DATE, file_id=BIGINT),
        )

    def quarantine(self, entity: Entity) -> Table:
        return Table(
            self.spark, self._output(f"quarantine/{entity.name}"), QUARANTINE_SCHEMA
        )

    def result(self) -> DataFrame:
        """Count accepted records, rejected records and distinct accepted IDs per entity and batch date."""

        def read_outcomes(entity: Entity) -> DataFrame:
            accepted_df = (
                self.table(entity)
                .read()
                .selectExpr(BATCH_DATE, f"{entity.key} AS id", "true AS is_good")
            )
            return accepted_df.union(
                self.quarantine(entity).read().selectExpr(BATCH_DATE, "NULL", "false")
            )

        grouped = union_with_label(
            {entity.name: read_outcomes(entity) for entity in ENTITIES}, "entity"
        ).groupBy("entity", BATCH_DATE)
        return grouped.agg(
            F.expr("count_if(is_good) AS accepted"),
            F.expr("count_if(NOT is_good) AS rejected"),
            F.count_distinct("id").alias("id_count"),
        )

    def _store(self, files_df: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark) as workspace:
            # Reload the file list in the job's session; the stream's session would parse without adaptive execution.
            files_df.write.parquet(file_list_path := workspace.new_path())
            files_df = self.spark.read.schema(files_df.schema).parquet(file_list_path)

            def ingest_entity(entity: Entity) -> None:
                records_df = read_records(
                    self.spark, self.landing.path, entity, files=files_df
                )
                validated_df = workspace.table(
                    validate_records(records_df, entity, self.allow_non_finite)
                )
                self._append_once(self.table(entity), accepted(validated_df), batch_id)
                self._append_once(
                    self.quarantine(entity), filter_rejected(validated_df), batch_id
                )

            run_concurrently(self.spark, ingest_entity, ENTITIES)

    def _append_once(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, then compact each full tier into a single directory in the next tier."""
        if table.snapshot.notes.get(self._source, -1) < batch_id:
            table.append(
                df, into="0", notes={**table.snapshot.notes, self._source: batch_id}
            )
        tier = 0
        while len(table.paths([str(tier)])) >= FOLDERS_PER_FOLD:
            table.replace(
                table.read([str(tier)]),
                [str(tier)],
                into=str(tier + 1),
                notes=table.snapshot.notes,
            )
            tier += 1
