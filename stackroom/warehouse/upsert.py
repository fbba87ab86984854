"""Copy-on-write upsert for tables whose files must not contain superseded rows. See also `keyed`.

An initial scan of only the key and partition columns finds the partitions containing the staged keys.
Only those partitions are rewritten; the others keep their files.
"""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.operators.joins import skew_join
from stackroom.storage.catalog import PARTITION
from stackroom.storage.table import Table

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("rows_before", "rows_removed", "rows_added")


def upsert(table: Table, staged_df: DataFrame, key: str) -> None:
    """Atomically delete the existing rows that match a staged key and insert all staged rows.

    Staged rows take precedence even if they are older, duplicates are inserted as is, and a null key
    deletes nothing. `staged_df` is read more than once, so it should be a materialized table.
    """
    staged_df = staged_df.select(*table.schema.fieldNames())
    keys_df = staged_df.select(key).distinct()
    changes = _count_changes(table, staged_df, keys_df, key)
    partitions = [change[PARTITION] for change in changes if change["rows_removed"]]
    totals = {name: sum(change[name] for change in changes) for name in _COUNT_COLUMNS}
    log.info(
        "upserting %s: %s, %d partitions to rewrite",
        table.name or table.root.path,
        totals,
        len(partitions),
    )
    retained_df = skew_join(table.read(partitions), keys_df, key, "anti")
    table.replace(
        retained_df.unionByName(staged_df), partitions, notes={"changes": changes}
    )


def read_upsert_log(table: Table) -> DataFrame:
    """Return `rows_before`, `rows_removed` and `rows_added` per partition for each committed upsert.

    An empty upsert into an empty table produces one row of zeros with a null partition.
    """
    change_fields = ", ".join(
        [f"{PARTITION}: STRING", *(f"{name}: BIGINT" for name in _COUNT_COLUMNS)]
    )
    schema = f"version BIGINT, sequence BIGINT, notes STRUCT<changes: ARRAY<STRUCT<{change_fields}>>>"
    commits_df = table.spark.read.schema(schema).json(table.root.child("commits"))
    return commits_df.select(
        "version", "sequence", F.inline_outer("notes.changes")
    ).fillna(0, list(_COUNT_COLUMNS))


def _count_changes(
    table: Table, staged_df: DataFrame, keys_df: DataFrame, key: str
) -> list[dict[str, Any]]:
    """Count existing, removed and added rows. Only one row per partition is collected to the driver."""
    joined_df = skew_join(
        table.read(), keys_df.withColumn("rows_removed", F.lit(1)), key, "left"
    )
    existing_df = joined_df.select(
        table.partition_column, F.lit(1).alias("rows_before"), "rows_removed"
    )
    added_df = staged_df.select(table.partition_column, F.lit(1).alias("rows_added"))
    grouped = existing_df.unionByName(added_df, allowMissingColumns=True).groupBy(
        PARTITION
    )
    return [
        row.asDict()
        for row in grouped.agg(
            *(F.count(name).alias(name) for name in _COUNT_COLUMNS)
        ).collect()
    ]
