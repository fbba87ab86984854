"""The four warehouse tables and their layouts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stackroom.concurrency import run_concurrently
from stackroom.entities import AUTHORS, ENTITIES, RECORD_TIME, REVIEWS, Entity
from stackroom.functions.dates import ReportWindow
from stackroom.storage.catalog import Namespace
from stackroom.storage.table import MIN_BUCKETS, TableLayout, by_month, month_of
from stackroom.warehouse.history import LoadHistory
from stackroom.warehouse.keyed import KeyedTable


class Warehouse:
    """Tables exposed to Spark SQL as `<namespace>.authors`, `.reviews`, `.books` and `.users`.

    Reviews are partitioned by record month, so a report scans only the months it covers and the loads since
    the last compaction. Authors and reviews are co-bucketed by `author_id`; books and users are
    distributed evenly. `buckets` applies when a table is first written or rebuilt.
    """

    def __init__(
        self, spark: SparkSession, namespace: Namespace, buckets: int = MIN_BUCKETS
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        self.buckets = buckets
        namespace.create(spark)

    @property
    def table_names(self) -> list[str]:
        return [self.namespace.name_of(entity.name) for entity in ENTITIES]

    def table(self, entity: Entity) -> KeyedTable:
        """Open the entity's table at its latest commit."""
        layouts = {
            AUTHORS: TableLayout(bucket_by="author_id", buckets=self.buckets),
            REVIEWS: TableLayout(
                by_month(RECORD_TIME), bucket_by="author_id", buckets=self.buckets
            ),
        }
        path = self.namespace.path_of(entity.name)
        name = self.namespace.name_of(entity.name)
        layout = layouts.get(entity, TableLayout(even=True))
        return KeyedTable(
            self.spark, path, entity.stored_schema, entity.key, layout, name
        )

    def history(self, entity: Entity) -> LoadHistory:
        return LoadHistory(self.table(entity), entity)

    def read(self, entity: Entity) -> DataFrame:
        return self.table(entity).read()

    def reviews_during(self, window: ReportWindow) -> DataFrame:
        """Return the reviews recorded within `window`, pruning other month partitions before listing files."""
        table = self.table(REVIEWS)
        months = [
            month
            for month in table.partitions
            if month_of(window.start) <= month <= month_of(window.end)
        ]
        return table.read([*months, *table.loads]).filter(window.contains(RECORD_TIME))

    def publish(self) -> None:
        """Register the stored tables in a catalog that does not contain them yet."""
        for entity in ENTITIES:
            self.table(entity).publish()

    def rebuild(self, versions: Mapping[Entity, DataFrame]) -> None:
        """Rebuild tables from all delivered record versions. Readers see the old table until the new one commits."""
        run_concurrently(
            self.spark,
            lambda entity: self.history(entity).rebuild(versions[entity]),
            list(versions),
        )

    def compact(self, file_bytes: int | None = None, from_loads: int = 1) -> None:
        """Compact each table that has at least `from_loads` uncompacted loads, without affecting readers."""
        eligible = [
            history
            for history in map(self.history, ENTITIES)
            if len(history.table.loads) >= from_loads
        ]
        run_concurrently(
            self.spark, lambda history: history.compact(file_bytes), eligible
        )
