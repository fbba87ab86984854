"""Storage for the analytics tables, refreshed one report window at a time."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.analytics.lists import (
    ALL_RANKINGS,
    LIST_SIZE,
    RankingTable,
    top_ids_statement,
    shortlist_statement,
    totals_statement,
)
from stackroom.analytics.statements import Statement, run_statements
from stackroom.concurrency import run_concurrently
from stackroom.entities import REVIEWS, TIMESTAMP, Entity, extend_schema
from stackroom.frames import union_with_label
from stackroom.functions.dates import ReportWindow, timestamp_ntz_lit
from stackroom.quality.gate import empty_tables
from stackroom.scratch import Workspace
from stackroom.storage.catalog import Namespace
from stackroom.storage.table import Table
from stackroom.transform.cleaning import get_current_records


def matches_window(window: ReportWindow) -> Column:
    """Return a predicate matching the stored rows that belong to `window`."""
    return (F.col("window_start") == timestamp_ntz_lit(window.start)) & (
        F.col("window_end") == timestamp_ntz_lit(window.end)
    )


class AnalyticsStore:
    """Manages the tables in `rankings` and their upstream dependencies.

    Each table has trailing `window_start` and `window_end` columns. Tables are partitioned by window,
    so a refresh overwrites only that window's partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: Namespace,
        rankings: Sequence[RankingTable] = ALL_RANKINGS,
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        self.lists = list(
            dict.fromkeys(
                definition
                for ranking in rankings
                for definition in (*ranking.reads, ranking)
            )
        )
        namespace.create(spark)

    def table(self, definition: RankingTable) -> Table:
        schema = extend_schema(
            definition.schema, window_start=TIMESTAMP, window_end=TIMESTAMP
        )
        path = self.namespace.path_of(definition.name)
        name = self.namespace.name_of(definition.name)
        return Table(self.spark, path, schema, name=name)

    def names_of(self, rankings: Sequence[RankingTable]) -> list[str]:
        return [self.namespace.name_of(definition.name) for definition in rankings]

    def publish(self) -> None:
        """Register the tables in the catalog. A table that was never populated reads as empty."""
        for definition in self.lists:
            self.table(definition).publish()

    def read(self, definition: RankingTable, window: ReportWindow) -> DataFrame:
        return (
            self.table(definition)
            .read([window.label])
            .select(*definition.schema.fieldNames())
        )

    def refresh(
        self,
        window: ReportWindow,
        sources: Mapping[Entity, DataFrame],
        list_size: int = LIST_SIZE,
        raw_details: bool = False,
    ) -> None:
        """Recompute the window from current reviews, authors and books, creating any missing tables.

        Tables are written sequentially, stopping at the first failure. With `raw_details`, the author and book
        sources contain all record versions, and only the ranked records are deduplicated and cleaned.
        """
        rankings = {definition.name: definition for definition in self.lists}
        bounds = {"window_start": window.start, "window_end": window.end}
        parameters = {
            "list_size": list_size,
            **{name: bound.isoformat() for name, bound in bounds.items()},
        }

        def overwrite_partition(name: str, df: DataFrame) -> DataFrame:
            partition_df = df.withColumns(
                {column: timestamp_ntz_lit(bound) for column, bound in bounds.items()}
            )
            self.table(rankings[name]).replace(
                partition_df, [window.label], into=window.label
            )
            return self.read(rankings[name], window)

        subjects = list(dict.fromkeys(definition.subject for definition in self.lists))
        source_dfs = {entity.name: sources[entity] for entity in (REVIEWS, *subjects)}
        with Workspace(self.spark) as workspace:

            def materialize_result(name: str, df: DataFrame) -> DataFrame:
                """Materialize a result. The top ids stay in memory, as each ranking has at most `list_size`."""
                if name == "leaders":
                    return self.spark.createDataFrame(df.toArrow(), df.schema).coalesce(
                        1
                    )
                return workspace.table(df)

            # These steps modify no tables. Materialize their results only if multiple rankings share them.
            steps = [totals_statement(*subjects), top_ids_statement(*subjects)]
            inputs = run_statements(
                self.spark,
                steps,
                parameters,
                source_dfs,
                materialize_result if len(self.lists) > 1 else None,
            )

            def prepare_details(subject: Entity) -> dict[str, DataFrame]:
                num_consumers = sum(
                    definition.subject == subject for definition in self.lists
                )
                filter_steps = (
                    [shortlist_statement(subject)] if num_consumers > 1 else []
                )
                details_df = run_statements(
                    self.spark, filter_steps, parameters, inputs, materialize_result
                )[subject.name]
                return {
                    subject.name: (
                        get_current_records(details_df, subject)
                        if raw_details
                        else details_df
                    )
                }

            ranking_inputs = ChainMap(
                *run_concurrently(self.spark, prepare_details, subjects), inputs
            )
            statements = [
                Statement(name, table.sql) for name, table in rankings.items()
            ]
            run_statements(
                self.spark, statements, parameters, ranking_inputs, overwrite_partition
            )

    def empty_tables(self) -> list[str]:
        return empty_tables(self.spark, self.names_of(self.lists))

    def contents(self) -> DataFrame:
        """Return the row count and measures for each stored window, table and id."""
        dfs_by_table = {
            definition.name: self.table(definition)
            .read()
            .selectExpr(
                "CAST(window_start AS DATE)",
                "window_end",
                f"{definition.subject.key} AS id",
                f"{'review_count' if 'review_count' in definition.schema.names else 'NULL'} AS review_count",
                f"{definition.mean_column or 'NULL'} AS mean_rating",
            )
            for definition in self.lists
        }
        grouped = union_with_label(dfs_by_table, "table_name").groupBy(
            "window_start", "window_end", "table_name", "id"
        )
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.max("review_count").cast("bigint").alias("review_count"),
            F.max("mean_rating").cast("double").alias("mean_rating"),
        ).drop("window_end")
