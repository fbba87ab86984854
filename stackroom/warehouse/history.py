"""Load history of a warehouse table: applied batches, loaded files, and per-id batch lineage.

Applied in daily order, each batch would replace all rows for the ids it stages, so each id ends up with the rows of
the last batch that staged it. Tracking this lineage lets one upsert apply any number of batches, including late ones.

A run only appends history entries for its own input, and they are committed atomically with the table's data. The
history and the data therefore stay consistent even if a run is interrupted.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.concurrency import run_concurrently
from stackroom.entities import (
    BATCH_DATE,
    BIGINT,
    DATE,
    RECORD_TIME,
    STRING,
    TIMESTAMP,
    Entity,
    build_schema,
)
from stackroom.operators.joins import skew_join
from stackroom.operators.versions import filter_valid_versions
from stackroom.scratch import materialize
from stackroom.transform.cleaning import get_current_records
from stackroom.warehouse.keyed import KeyedTable

FILE_SCHEMA = build_schema(
    entity=STRING, batch_date=DATE, path=STRING, size_bytes=BIGINT, written_at=BIGINT
)

_LINEAGE = "lineage"
_FILES = "files"
_BATCHES = "batches"


class LoadHistory:
    """The load history of an entity's table, as seen by one run. New entries take effect on `commit`."""

    def __init__(self, table: KeyedTable, entity: Entity) -> None:
        self.table = table
        self.entity = entity
        self._attached = {
            name: list(table.snapshot.attached.get(name, []))
            for name in (_LINEAGE, _FILES)
        }

    @property
    def batches(self) -> set[date]:
        """The dates of the archived batches that have been applied."""
        return set(map(date.fromisoformat, self.table.snapshot.notes.get(_BATCHES, [])))

    def files(self) -> DataFrame:
        """Return the loaded landing files, with their metadata as of load time."""
        return self.table.read_folders(self._attached[_FILES], FILE_SCHEMA)

    def lineage(self) -> DataFrame:
        """Return the `first_batch` and `last_batch` that staged each id, and the record time of its stored rows."""
        return self._spans(self._entries())

    def claim(
        self,
        incoming_df: DataFrame,
        partial_batch_dates: Collection[date] = (),
        first_day: date | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Record incoming lineage. Return the latest incoming rows of each id's last batch, and stored rows to retain.

        A late-arriving batch changes only what it would have changed if applied in order. Rows for
        `partial_batch_dates` extend partially loaded batches, so stored rows that tie with them are retained.

        Entries before the delivery's `first_day` can neither supersede nor tie with its rows, so the scan
        skips them. An in-order delivery reads no existing entries.
        """
        key = self.entity.key
        join_keys = [self.entity.key, "last_batch", RECORD_TIME]
        existing_entries_df = (
            self._entries().filter(F.col("last_batch") >= first_day)
            if first_day
            else self._entries()
        )
        new_entries_df = self._attach(_LINEAGE, self._spans(self._seen(incoming_df)))
        precedence = F.struct("last_batch", RECORD_TIME)
        existing_precedence_df = existing_entries_df.select(
            F.col(key).alias("_key"), precedence.alias("_place")
        )
        latest_entries_df = new_entries_df.join(
            existing_precedence_df,
            (F.col(key) == F.col("_key")) & (precedence < F.col("_place")),
            "anti",
        )
        latest_keys_df = latest_entries_df.withColumnRenamed("last_batch", BATCH_DATE)
        latest_df = skew_join(
            incoming_df, latest_keys_df, [key, BATCH_DATE, RECORD_TIME], "semi"
        )
        tied_df = latest_entries_df.filter(
            F.col("last_batch").isin(*partial_batch_dates)
        ).join(existing_entries_df, join_keys, "semi")
        return latest_df, skew_join(self.table.read(), tied_df, key, "semi")

    def commit(
        self,
        staged_df: DataFrame,
        batches: Collection[date] = (),
        files: DataFrame | None = None,
    ) -> None:
        """Upsert the staged rows and record their source `batches` or `files`."""
        if files is not None:
            self._attach(_FILES, files.select(*FILE_SCHEMA.names))
        notes = {_BATCHES: sorted(map(str, {*self.batches, *batches}))}
        self.table.commit(
            replace(
                self.table.prepare_load(staged_df), notes=notes, attached=self._attached
            )
        )

    def rebuild(self, incoming_df: DataFrame) -> None:
        """Overwrite the table with the latest version of each incoming record, and mark the batches as applied.

        Files from other batch dates are no longer considered loaded.
        """
        key, table = self.entity.key, self.table
        grouped_by_key = self._seen(incoming_df).groupBy(key)
        lineage_df = grouped_by_key.agg(
            F.min("first_batch"), F.max("last_batch"), F.max(RECORD_TIME)
        ).toDF(*self._entries().columns)
        files_df = self.files()
        had_files = bool(self._attached[_FILES])
        self._attached = {_LINEAGE: [], _FILES: []}
        steps = [
            lambda: table.prepare(
                get_current_records(incoming_df, self.entity), table.partitions
            ),
            lambda: collect_batch_dates(incoming_df),
            lambda: self._attach(_LINEAGE, lineage_df),
        ]
        pending_snapshot, batch_dates, _ = run_concurrently(
            table.spark, lambda step: step(), steps
        )
        if had_files:
            self._attach(_FILES, files_df.filter(F.col(BATCH_DATE).isin(*batch_dates)))
        table.commit(
            replace(
                pending_snapshot,
                notes={_BATCHES: sorted(map(str, batch_dates))},
                attached=self._attached,
            )
        )

    def compact(self, file_bytes: int | None = None) -> None:
        """Compact the table's loads, and consolidate the lineage and file entries into one folder each."""
        self.table.compact(file_bytes)
        for name, entries_df in ((_LINEAGE, self.lineage()), (_FILES, self.files())):
            if len(self._attached[name]) > 1:
                self._attached = {**self._attached, name: []}
                self._attach(name, entries_df)
                snapshot = self.table.snapshot
                self.table.commit(
                    replace(
                        snapshot, version=snapshot.version + 1, attached=self._attached
                    )
                )

    def _seen(self, incoming_df: DataFrame) -> DataFrame:
        columns = [
            self.entity.key,
            f"{BATCH_DATE} AS first_batch",
            f"{BATCH_DATE} AS last_batch",
            RECORD_TIME,
        ]
        return filter_valid_versions(incoming_df, self.entity.key).selectExpr(*columns)

    def _entries(self) -> DataFrame:
        schema = build_schema(
            **{
                self.entity.key: BIGINT,
                "first_batch": DATE,
                "last_batch": DATE,
                RECORD_TIME: TIMESTAMP,
            }
        )
        return self.table.read_folders(self._attached[_LINEAGE], schema)

    def _spans(self, entries_df: DataFrame) -> DataFrame:
        first_batch = F.min("first_batch").alias("first_batch")
        latest_entry = F.max(F.struct("last_batch", RECORD_TIME))
        batch_ranges_df = entries_df.groupBy(self.entity.key).agg(
            first_batch, latest_entry.alias("last")
        )
        return batch_ranges_df.select(self.entity.key, "first_batch", "last.*")

    def _attach(self, name: str, df: DataFrame) -> DataFrame:
        folder = self.table.new_folder()
        materialized_df = materialize(df, self.table.root.child(folder))
        self._attached = {**self._attached, name: [*self._attached[name], folder]}
        return materialized_df


def collect_batch_dates(df: DataFrame) -> set[date]:
    return {
        row[BATCH_DATE] for row in df.select(BATCH_DATE).dropna().distinct().collect()
    }
