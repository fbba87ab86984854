"""A Parquet table with a declared schema and atomic commits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from copy import copy
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stackroom.frames import empty_frame
from stackroom.session import parallel_file_listing
from stackroom.storage import catalog
from stackroom.storage.catalog import PARTITION
from stackroom.storage.files import Folder
from stackroom.storage.snapshots import DEFAULT_PARTITION, Snapshot, VersionedFolder

MIN_BUCKETS = 8
MAX_BUCKETS = 65_536
BYTES_PER_BUCKET = 2**30


def estimate_bucket_count(size_in_bytes: int) -> int:
    """Return a power-of-two bucket count targeting about 1 GiB per bucket."""
    return min(
        max(MIN_BUCKETS, 1 << (size_in_bytes // BYTES_PER_BUCKET).bit_length()),
        MAX_BUCKETS,
    )


def by_month(column: str) -> str:
    """Return a monthly partition expression with values like `2024-05`."""
    return f"left(CAST({column} AS STRING), 7)"


def month_of(day: date) -> str:
    """Return the `by_month` partition value for a date."""
    return day.isoformat()[:7]


def by_week(column: str) -> str:
    """Return a weekly partition expression whose values are Mondays, like `2024-05-13`."""
    return f"CAST(trunc(CAST({column} AS DATE), 'week') AS STRING)"


def by_day(column: str) -> str:
    """Return a daily partition expression with values like `2024-05-17`."""
    return f"left(CAST({column} AS STRING), 10)"


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and bucketing settings for a table.

    `partition_by` is a low-cardinality SQL expression whose values are valid directory names. Rewrites
    replace whole partitions. Within a partition, rows are hashed by `bucket_by` if it is set. If neither is set,
    `even` rebalances rows into equally sized files; otherwise each task writes its rows without a shuffle.
    """

    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int = MIN_BUCKETS
    even: bool = False


class Table(VersionedFolder):
    """A versioned table with a declared schema. If `name` is set, every commit is also published to the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: TableLayout = TableLayout(),
        name: str | None = None,
    ) -> None:
        if layout.bucket_by and not name:
            raise ValueError(
                "Spark keeps bucketing in the catalog, so a bucketed table needs a name"
            )
        super().__init__(spark, path)
        self.schema = self.file_schema = schema
        self.layout = layout
        self.name = name

    @property
    def partition_column(self) -> Column:
        """The expression that computes each row's partition value."""
        return F.expr(
            f"coalesce({self.layout.partition_by or 'NULL'}, '{DEFAULT_PARTITION}')"
        ).alias(PARTITION)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        return [
            row[PARTITION]
            for row in df.select(self.partition_column).distinct().collect()
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        paths = self.paths(partitions)
        if not paths:
            return empty_frame(self.spark, self.file_schema)
        with parallel_file_listing(self.spark):
            return self._scan(paths)

    def read_folders(self, names: list[str], schema: StructType) -> DataFrame:
        """Read specific Parquet directories of the table, such as those in `Snapshot.attached`."""
        if not names:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self.root.child, names))

    def at_version(self, version: int) -> Table:
        """Return the table as of `version` (time travel). It is readable while that version's data is retained."""
        historical_table = copy(self)
        historical_table.snapshot = self.snapshot_at(version)
        return historical_table

    def overwrite(self, df: DataFrame, **options: Any) -> None:
        self.commit(self.prepare(df, self.partitions, **options))

    def append(self, df: DataFrame, **options: Any) -> None:
        self.commit(self.prepare(df, [], **options))

    def replace(self, df: DataFrame, partitions: Iterable[str], **options: Any) -> None:
        """Drop `partitions` and append `df`, which may also contain rows for other partitions."""
        self.commit(self.prepare(df, partitions, **options))

    def prepare(
        self,
        df: DataFrame,
        replaced_partitions: Iterable[str],
        *,
        into: str = DEFAULT_PARTITION,
        sequence: int | None = None,
        notes: Mapping[str, Any] | None = None,
        files: int | None = None,
        rebalance: bool = True,
    ) -> Snapshot:
        """Stage `df` and return the uncommitted snapshot to pass to `commit`.

        `into` is the target partition when the layout has no partition expression. If `files` is set, the data
        is repartitioned into that many even parts, split further only at partition or bucket boundaries. If
        neither `files` nor `rebalance` is set, each task writes its rows without a shuffle.
        """
        replaced_partitions = set(replaced_partitions)
        folders = {
            part: list(names)
            for part, names in self.snapshot.folders.items()
            if part not in replaced_partitions
        }
        num_buckets = None
        if self.layout.bucket_by:
            num_buckets = (
                self.snapshot.buckets if folders or files else self.layout.buckets
            )
        folder = self.new_folder()
        self._write(
            self._conform(df), self.root.child(folder), num_buckets, files, rebalance
        )
        written_partitions = self._written_partitions(folder, into)
        if not written_partitions:
            Folder(self.spark, self.root.child(folder)).discard()
        for partition, name in written_partitions.items():
            folders.setdefault(partition, []).append(name)
        sequence = self.snapshot.sequence if sequence is None else sequence
        version = self.snapshot.version + 1
        attached = self.snapshot.attached
        return Snapshot(
            version, folders, sequence, num_buckets, dict(notes or {}), attached
        )

    def commit(self, snapshot: Snapshot) -> None:
        super().commit(snapshot)
        self.publish()

    def publish(self) -> None:
        """Point the table's catalog entry, if it has one, at the current snapshot."""
        if self.name:
            catalog.publish(self, self.name, self.schema, self.layout.bucket_by)

    def _conform(self, df: DataFrame) -> DataFrame:
        casts = (
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in self.file_schema
        )
        return df.selectExpr(*casts)

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.file_schema).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        path: str,
        num_buckets: int | None,
        files: int | None,
        rebalance: bool,
    ) -> None:
        partition_cols = [PARTITION] if self.layout.partition_by else []
        shuffle_cols = [] if self.layout.even else list(partition_cols)
        if partition_cols:
            df = df.select("*", self.partition_column)
        if num_buckets:
            df = df.withColumn(
                "_bucket", F.expr(f"pmod(hash({self.layout.bucket_by}), {num_buckets})")
            )
            shuffle_cols.append("_bucket")
        if files:
            df = (
                df.repartitionByRange(files, *shuffle_cols, df.columns[0])
                if shuffle_cols
                else df.repartition(files)
            )
        elif rebalance and (shuffle_cols or self.layout.even):
            # Rebalancing co-locates each file's rows while still splitting skewed partitions or buckets by size.
            df = df.hint("rebalance", *shuffle_cols)
        writer = df.drop("_bucket").write.format("parquet").partitionBy(*partition_cols)
        if num_buckets:
            catalog.write_bucketed(
                self.spark,
                writer.bucketBy(num_buckets, self.layout.bucket_by),
                self.name,
                path,
            )
        else:
            writer.save(path)

    def _written_partitions(
        self, folder: str, default_partition: str
    ) -> dict[str, str]:
        if not self.layout.partition_by:
            return {default_partition: folder}
        prefix = f"{PARTITION}="
        names = [name for name in self.root.names(folder) if name.startswith(prefix)]
        return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.overwrite(df)
    return table.read()
