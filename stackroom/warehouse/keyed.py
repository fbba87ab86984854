"""A merge-on-read table, where an upsert writes only the incoming rows.

Updates touch nearly every month, so deleting superseded rows eagerly would rewrite most of the table each day.
Instead, each load is appended as its own partition, and readers filter out superseded rows with an anti join on the
loads' keys. A separate job compacts the loads.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stackroom.entities import BIGINT, extend_schema
from stackroom.storage import catalog
from stackroom.storage.catalog import PARTITION
from stackroom.storage.snapshots import Snapshot
from stackroom.storage.table import TableLayout, Table

TARGET_FILE_BYTES = 512 * 2**20
LEAST_FILE_BYTES = 32 * 2**20
MOST_LOADS = 32

_LOAD_COLUMN = "_load"
_LOAD_PREFIX = "load-"


class KeyedTable(Table):
    """A table that hides a row when a load has the same `key` with a higher `precedence` (default: the load number).

    A load must not contain rows that are already superseded, so that the latest load can be read without a join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        layout: TableLayout = TableLayout(),
        name: str | None = None,
        precedence: str = f"coalesce({_LOAD_COLUMN}, {-(2**62)})",
    ) -> None:
        partition_by = f"coalesce(concat('{_LOAD_PREFIX}', {_LOAD_COLUMN}), {layout.partition_by or 'NULL'})"
        super().__init__(
            spark, path, schema, replace(layout, partition_by=partition_by), name
        )
        self.file_schema = extend_schema(schema, **{_LOAD_COLUMN: BIGINT})
        self.key = key
        self.precedence = precedence

    @property
    def loads(self) -> list[str]:
        """The load partitions that have not been compacted yet."""
        return [
            partition
            for partition in self.partitions
            if partition.startswith(_LOAD_PREFIX)
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        if not self.loads:
            return self.read_with_replaced(partitions)
        requested = set(self.partitions if partitions is None else partitions)
        latest_load = {f"{_LOAD_PREFIX}{self._last_load}"}
        earlier_df = self._against_loads(super().read(requested - latest_load), "anti")
        return earlier_df.unionByName(super().read(requested & latest_load)).drop(
            _LOAD_COLUMN
        )

    def read_with_replaced(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all rows in the table's files, including those superseded by a load."""
        return super().read(partitions).drop(_LOAD_COLUMN)

    def upsert(
        self, staged: DataFrame, sequence: int | None = None, rebalance: bool = True
    ) -> None:
        """Atomically insert all staged rows, replacing any stored rows with matching keys.

        Staged rows take precedence even if they are older, duplicates are preserved, and null keys never match.
        Replaying a `sequence` only updates the catalog, in case the previous run was interrupted before doing so.
        """
        if self.has_applied(sequence):
            self.publish()
        else:
            self.commit(self.prepare_load(staged, sequence, rebalance))

    def prepare_load(
        self, staged: DataFrame, sequence: int | None = None, rebalance: bool = True
    ) -> Snapshot:
        """Write an uncommitted load without reading the table. The first replaces nothing, so it becomes the base data.

        Each later load is a single partition, so `rebalance` is unnecessary if its rows are already evenly distributed.
        """
        if not self.partitions:
            return self.prepare(
                staged, [], sequence=sequence, notes=self.snapshot.notes
            )
        load_df = staged.withColumn(_LOAD_COLUMN, F.lit(self._last_load + 1))
        return self.prepare(
            load_df,
            [],
            sequence=sequence,
            notes=self.snapshot.notes,
            rebalance=rebalance,
        )

    def append_loads(self, staged: DataFrame, number: Column) -> None:
        """Append multiple loads in one pass. Each load's `number` must exceed all existing load numbers."""
        self.append(staged.withColumn(_LOAD_COLUMN, number), notes=self.snapshot.notes)

    def compact(self, file_bytes: int | None = None) -> None:
        """Rewrite the loads and any partitions with superseded rows into files of about `file_bytes`.

        One task writes each file, so the default size targets one file per core, clamped between
        `LEAST_FILE_BYTES` and `TARGET_FILE_BYTES`.
        """
        if not self.loads:
            return
        base_df = super().read(set(self.partitions) - set(self.loads))
        affected_partitions = [
            *self.partitions_of(self._against_loads(base_df, "semi")),
            *self.loads,
        ]
        total_bytes = sum(
            self.root.size_in_bytes(folder)
            for partition in affected_partitions
            for folder in self.snapshot.folders[partition]
        )
        if file_bytes is None:
            bytes_per_core = math.ceil(
                total_bytes / self.spark.sparkContext.defaultParallelism
            )
            file_bytes = min(max(bytes_per_core, LEAST_FILE_BYTES), TARGET_FILE_BYTES)
        self.replace(
            self.read(affected_partitions),
            affected_partitions,
            notes=self.snapshot.notes,
            files=math.ceil(total_bytes / file_bytes),
        )

    def publish(self) -> None:
        if self.name:
            view_sql = f"SELECT {', '.join(f'`{name}`' for name in self.schema.names)} FROM {{table}}"
            if self.loads:
                loads_sql = f"(SELECT * FROM {{table}} WHERE {PARTITION} LIKE '{_LOAD_PREFIX}%')"
                view_sql += f" ANTI JOIN ({self._leading_keys(loads_sql)}) ON {self._is_replaced}"
            catalog.publish(
                self, self.name, self.file_schema, self.layout.bucket_by, view_sql
            )

    @property
    def _last_load(self) -> int:
        return max(
            (int(load.removeprefix(_LOAD_PREFIX)) for load in self.loads), default=0
        )

    @property
    def _is_replaced(self) -> str:
        """The join condition for superseded rows. Null-safe equality lets AQE split the join, as in `skew_join`."""
        return f"{self.key} <=> _key AND {self.precedence} < _leading"

    def _leading_keys(self, loads: str) -> str:
        columns = f"{self.key} AS _key, max({self.precedence}) AS _leading"
        return f"SELECT {columns} FROM {loads} WHERE {self.key} IS NOT NULL GROUP BY {self.key}"

    def _against_loads(self, df: DataFrame, how: str) -> DataFrame:
        max_precedence_df = self.spark.sql(
            self._leading_keys("{loads}"), loads=super().read(self.loads)
        )
        return df.join(max_precedence_df, F.expr(self._is_replaced), how)

    def _conform(self, df: DataFrame) -> DataFrame:
        return super()._conform(
            df
            if _LOAD_COLUMN in df.columns
            else df.withColumn(_LOAD_COLUMN, F.lit(None))
        )
