"""Idempotent, numbered loads that can be safely rerun after an interruption at any point."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.concurrency import run_concurrently
from stackroom.entities import ENTITIES, Entity
from stackroom.frames import union_all
from stackroom.storage.snapshots import Snapshot
from stackroom.storage.table import Table
from stackroom.transform.cleaning import get_current_records
from stackroom.warehouse.staging import Staging
from stackroom.warehouse.tables import Warehouse


@dataclass(frozen=True)
class PendingUpsert:
    """An upsert whose rows are written but not yet committed."""

    table: Table
    draft: Snapshot

    def commit(self) -> None:
        self.table.commit(self.draft)


class Loader:
    """Stages and upserts deliveries. The only state is the load number recorded in each table's commit."""

    def __init__(self, staging: Staging, warehouse: Warehouse) -> None:
        self.staging = staging
        self.warehouse = warehouse

    def load(self, load_no: int, deliveries: Mapping[Entity, DataFrame]) -> None:
        """Apply a load, committing tables sequentially in the order of `deliveries`. Load numbers must increase."""
        for pending_upsert in self.prepare(load_no, deliveries).values():
            pending_upsert.commit()

    def prepare(
        self, load_no: int, deliveries: Mapping[Entity, DataFrame]
    ) -> dict[Entity, PendingUpsert]:
        """Concurrently write uncommitted upserts for all tables that have not applied this load.

        Other tables are only republished, in case a run was interrupted between the commit and the catalog update.
        """
        tables = {entity: self.warehouse.table(entity) for entity in deliveries}
        pending_entities = [
            entity for entity, table in tables.items() if not table.has_applied(load_no)
        ]
        for entity in tables.keys() - pending_entities:
            tables[entity].publish()

        def prepare_table(entity: Entity) -> PendingUpsert:
            staged_df = self.staging.load(
                entity, get_current_records(deliveries[entity], entity)
            )
            return PendingUpsert(
                tables[entity], tables[entity].prepare_load(staged_df, load_no)
            )

        return dict(
            zip(
                pending_entities,
                run_concurrently(self.warehouse.spark, prepare_table, pending_entities),
            )
        )

    def audit(self, from_load: int = 0) -> DataFrame:
        """Return the staged, deleted and stored row counts for each committed load and entity.

        Counts come from the table versions before and after each upsert, which must still be retained.
        """
        indicators_df = union_all(
            df for entity in ENTITIES for df in self._marks(entity, from_load)
        )
        return indicators_df.groupBy("load_no", "entity").agg(
            F.sum("staged").alias("staged_rows"),
            F.expr("sum(before + staged - after) AS deleted_rows"),
            F.sum("after").alias("stored_rows"),
        )

    def _marks(self, entity: Entity, from_load: int) -> Iterator[DataFrame]:
        """Yield 0/1 indicators for every row stored `before`, `staged` by, or stored `after` each load.

        An all-zero placeholder row ensures that loads with no rows still appear in the audit.
        """
        table = self.warehouse.table(entity)
        for before, after in pairwise(
            map(table.at_version, range(table.snapshot.version + 1))
        ):
            load_no = after.snapshot.sequence
            if load_no != before.snapshot.sequence and load_no >= from_load:
                staged_df = table.read_folders(
                    sorted(after.snapshot.names - before.snapshot.names), table.schema
                )
                dfs_by_phase = {
                    "before": before.read(),
                    "staged": staged_df,
                    "after": after.read(),
                }
                for phase, df in {
                    **dfs_by_phase,
                    "blank": table.spark.range(1, numPartitions=1),
                }.items():
                    indicator_exprs = (
                        f"{int(name == phase)}L AS {name}" for name in dfs_by_phase
                    )
                    yield df.selectExpr(
                        f"{load_no} AS load_no",
                        f"'{entity.name}' AS entity",
                        *indicator_exprs,
                    )
