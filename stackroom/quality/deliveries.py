"""Audits of the daily batches: row count reconciliation, upsert changes and late-arriving data.

Rows are aggregated per id and batch before any window function, so a window partition has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackroom.entities import BATCH_DATE, RECORD_TIME, REVIEWS, Entity
from stackroom.frames import union_with_label
from stackroom.functions.dates import cast_to_date, parse_review_date
from stackroom.operators.joins import skew_join
from stackroom.operators.versions import (
    count_latest_version_rows,
    filter_valid_versions,
)

_BATCH_RECORD_KEYS = ["entity", "id", BATCH_DATE]


def arrivals(versions: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union all delivered rows into one DataFrame with columns `entity`, `id`, `time` and `batch_date`."""
    projections = {
        entity.name: df.selectExpr(
            f"{entity.key} AS id", f"{RECORD_TIME} AS time", BATCH_DATE
        )
        for entity, df in versions.items()
    }
    return union_with_label(projections, "entity")


def reconcile_batches(arrivals_df: DataFrame) -> DataFrame:
    """Break down row counts per entity and batch into missing id, missing timestamp, superseded and staged."""
    version_counts = arrivals_df.groupBy(*_BATCH_RECORD_KEYS, "time").count()
    id_counts = version_counts.groupBy(*_BATCH_RECORD_KEYS).agg(
        F.sum("count").alias("rows"),
        F.expr("sum(IF(time IS NULL, count, 0)) AS untimed"),
        F.expr("coalesce(max_by(count, time), 0) AS newest"),
    )
    return id_counts.groupBy("entity", BATCH_DATE).agg(
        F.sum("rows").alias("landed"),
        F.expr("sum(IF(id IS NULL, rows, 0)) AS no_id"),
        F.expr("sum(IF(id IS NULL, 0, untimed)) AS no_time"),
        F.expr("sum(IF(id IS NULL, 0, rows - untimed - newest)) AS superseded"),
        F.expr("sum(IF(id IS NULL, 0, newest)) AS staged"),
        F.expr("count_if(id IS NOT NULL AND newest > 0) AS staged_ids"),
    )


def summarize_upsert_changes(arrivals_df: DataFrame) -> DataFrame:
    """Summarize the changes each batch makes when upserted in date order.

    The stored rows for an id are those staged by that id's previous batch, so no upsert has to run.
    """
    history_window = Window.partitionBy("entity", "id").orderBy(BATCH_DATE)
    staged = count_latest_version_rows(
        arrivals_df, *_BATCH_RECORD_KEYS, time="time"
    ).withColumns(
        {
            "stored_time": F.lag("time").over(history_window),
            "stored_count": F.lag("row_count", default=0).over(history_window),
        }
    )
    batch_stats = staged.groupBy("entity", BATCH_DATE).agg(
        F.expr("count_if(stored_time IS NULL) AS inserted_ids"),
        F.expr("count_if(time > stored_time) AS newer_ids"),
        F.expr("count_if(time = stored_time) AS same_ids"),
        F.expr("count_if(time < stored_time) AS older_ids"),
        F.sum("stored_count").alias("deleted_rows"),
        F.sum("row_count").alias("inserted_rows"),
    )
    net_change = F.col("inserted_rows") - F.col("deleted_rows")
    return batch_stats.withColumn(
        "stored_rows",
        F.sum(net_change).over(Window.partitionBy("entity").orderBy(BATCH_DATE)),
    )


def summarize_late_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Count rows per entity and lag in days. `overtaken` counts those with a newer version in an earlier batch."""
    prior_batches_window = (
        Window.partitionBy("entity", "id")
        .orderBy(BATCH_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    grouped_versions = filter_valid_versions(arrivals_df, "id", time="time").groupBy(
        *_BATCH_RECORD_KEYS
    )
    out_of_order_keys = (
        grouped_versions.agg(
            F.min("time").alias("oldest"), F.max("time").alias("newest")
        )
        .withColumn("known_time", F.max("newest").over(prior_batches_window))
        .filter("known_time > oldest")
        .select(*_BATCH_RECORD_KEYS, "known_time")
    )
    joined_df = skew_join(
        arrivals_df.filter("time IS NOT NULL"),
        out_of_order_keys,
        _BATCH_RECORD_KEYS,
        "left",
    )
    lag_counts = joined_df.groupBy(
        "entity", F.datediff(BATCH_DATE, cast_to_date("time")).alias("lag_days")
    ).agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(known_time > time) AS overtaken"),
    )
    entity_window = Window.partitionBy("entity")
    cumulative_share = F.sum("row_count").over(
        entity_window.orderBy("lag_days")
    ) / F.sum("row_count").over(entity_window)
    return lag_counts.withColumn("cumulative_share", cumulative_share)


def detect_volume_anomalies(
    arrivals_df: DataFrame, lookback_days: int = 7, factor: float = 2
) -> DataFrame:
    """Return the row count, baseline and `verdict` per entity and day, from the first delivery to the last.

    The baseline is the median of the previous `lookback_days` days that had a delivery. A day is `missing` if it has
    no rows, and `low` or `high` if it deviates by more than `factor`. A non-empty table check can miss all three.
    """
    counts = arrivals_df.groupBy("entity", BATCH_DATE).agg(
        F.count("*").alias("row_count")
    )
    date_range = counts.agg(
        F.collect_set("entity").alias("entities"),
        F.sequence(F.min(BATCH_DATE), F.max(BATCH_DATE)).alias("dates"),
    )
    date_spine = date_range.selectExpr(
        "explode(entities) AS entity", "dates"
    ).withColumn(BATCH_DATE, F.explode("dates"))
    volumes = (
        date_spine.drop("dates")
        .join(counts, ["entity", BATCH_DATE], "left")
        .fillna(0, ["row_count"])
    )
    prior_days_window = (
        Window.partitionBy("entity")
        .orderBy(BATCH_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = volumes.withColumn(
        "deliveries", F.expr("count_if(row_count > 0)").over(prior_days_window)
    )
    lookback_window = (
        Window.partitionBy("entity")
        .orderBy("deliveries")
        .rangeBetween(-lookback_days, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
    )
    with_baseline = numbered.withColumn(
        "usual_rows", F.percentile(F.nullifzero(row_count), 0.5).over(lookback_window)
    )
    return with_baseline.withColumn("verdict", status.otherwise("usual")).drop(
        "deliveries"
    )


def summarize_date_parsing(reviews: DataFrame) -> DataFrame:
    """Count missing, parsed and rejected values per batch and review date column, with the range of parsed dates."""
    raw_dates = reviews.unpivot(
        BATCH_DATE, list(REVIEWS.date_columns), "column_name", "text"
    )
    parsed_dates = raw_dates.withColumn("time", parse_review_date("text"))
    return parsed_dates.groupBy(BATCH_DATE, "column_name").agg(
        F.expr("count_if(text IS NULL OR text = '') AS missing"),
        F.count("time").alias("parsed"),
        F.expr("count_if(text != '' AND time IS NULL) AS rejected"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
