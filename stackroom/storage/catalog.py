"""Namespaces and typed tables in Spark's catalog.

All tables are external, so dropping one removes only its metadata and leaves the data files intact.
"""

from __future__ import annotations

import json
import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from stackroom.storage.files import Folder
from stackroom.storage.snapshots import Snapshot, VersionedFolder

PARTITION = "part"

_SELECT_ALL_SQL = f"SELECT * EXCEPT ({PARTITION}, piece) FROM {{table}}"


@dataclass(frozen=True)
class Namespace:
    """A catalog database and the directory that stores its tables."""

    name: str
    path: str

    def create(self, spark: SparkSession) -> None:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_sql_string(Folder(spark, self.path).path)}"
        )

    def name_of(self, table: str) -> str:
        return f"{self.name}.{table}"

    def path_of(self, table: str) -> str:
        return f"{self.path}/{table}"


def recreate_table(
    spark: SparkSession, name: str, schema: StructType, path: str, compression: str
) -> None:
    """Drop the table and recreate it as an external Parquet table at `path`."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    location = _quote_sql_string(Folder(spark, path).path)
    options = f"OPTIONS (compression {_quote_sql_string(compression)})"
    spark.sql(
        f"CREATE TABLE {name} ({_schema_to_ddl(schema)}) USING parquet {options} LOCATION {location}"
    )


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, name: str, path: str
) -> None:
    """Write bucketed files to `path` via a temporary table, since Spark only supports bucketing for tables."""
    temp_table = f"{name}_write_{uuid.uuid4().hex}"
    writer.saveAsTable(temp_table, path=path)
    spark.sql(f"DROP TABLE {temp_table}")


def snapshot_table_name(name: str, snapshot: Snapshot) -> str:
    """Return a snapshot's table name. A hash of its folders avoids collisions with same-named tables stored elsewhere."""
    return f"{name}_v{snapshot.version}_{zlib.crc32(json.dumps(snapshot.folders, sort_keys=True).encode()):08x}"


def publish(
    store: VersionedFolder,
    name: str,
    schema: StructType,
    bucket_by: str | None,
    view_sql: str = _SELECT_ALL_SQL,
) -> None:
    """Point the view `name` at the store's current snapshot, referenced as `{table}` in `view_sql`.

    The catalog cannot relocate multiple partitions atomically, so each snapshot is registered as its
    own table and the view switches to it in a single statement. The previous snapshot's table is
    retained for queries that are still being planned.
    """
    spark, snapshot = store.spark, store.snapshot
    table = snapshot_table_name(name, snapshot)
    bucket_clause = (
        f"CLUSTERED BY ({bucket_by}) INTO {snapshot.buckets} BUCKETS"
        if snapshot.buckets
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_schema_to_ddl(schema)}, {PARTITION} STRING, piece INT) USING parquet "
        f"PARTITIONED BY ({PARTITION}, piece) {bucket_clause} LOCATION {_quote_sql_string(store.root.child('data'))}"
    )
    partition_specs = [
        f"PARTITION ({PARTITION} = {_quote_sql_string(partition)}, piece = {index}) LOCATION {_quote_sql_string(path)}"
        for partition in store.partitions
        for index, path in enumerate(store.paths([partition]))
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}")
    # CREATE OR REPLACE would drop the view first, making it briefly unavailable.
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS {view_sql.format(table=table)}")
    if snapshot.version >= 2:
        spark.sql(
            f"DROP TABLE IF EXISTS {snapshot_table_name(name, store.snapshot_at(snapshot.version - 2))}"
        )


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in schema
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
