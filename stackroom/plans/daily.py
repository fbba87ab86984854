"""The daily pipeline: load and validate the warehouse, then refresh and validate the analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackroom.analytics.lists import POPULAR_RANKINGS
from stackroom.analytics.tables import AnalyticsStore, matches_window
from stackroom.entities import AUTHORS, BOOKS, ENTITIES, REVIEWS
from stackroom.functions.dates import ReportWindow
from stackroom.plans.load import LoadOptions, load_warehouse
from stackroom.quality.gate import require_rows
from stackroom.quality.profile import summarize_ids
from stackroom.warehouse.keyed import MOST_LOADS
from stackroom.warehouse.tables import Warehouse
from stackroom.zones import Zones


def refresh_analytics(
    warehouse: Warehouse, analytics: AnalyticsStore, window: ReportWindow
) -> None:
    """Refresh a report window from the warehouse. Raises EmptyTableError if a popularity ranking is empty.

    The "best" lists are intersections and may legitimately be empty.
    """
    sources = {entity: warehouse.read(entity) for entity in (AUTHORS, BOOKS)}
    analytics.refresh(window, {**sources, REVIEWS: warehouse.reviews_during(window)})
    require_rows(
        analytics.spark, analytics.names_of(POPULAR_RANKINGS), matches_window(window)
    )


def run_daily(
    spark: SparkSession,
    zones: Zones,
    window: ReportWindow,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Run the daily pipeline and return a lazy summary of the ten tables. Raises if any step or check fails."""
    warehouse = load_warehouse(spark, zones, options)
    warehouse.compact(from_loads=MOST_LOADS)
    require_rows(spark, warehouse.table_names)
    analytics = AnalyticsStore(spark, zones.analytics)
    refresh_analytics(warehouse, analytics, window)
    tables = {entity.name: warehouse.read(entity) for entity in ENTITIES}
    tables.update(
        {
            definition.name: analytics.read(definition, window)
            for definition in analytics.lists
        }
    )
    return summarize_ids(spark, tables)
