"""Reports on readers. Per-reader arrays hold only distinct days or months, never individual reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackroom.entities import RECORD_TIME, STRING
from stackroom.functions.dates import cast_to_date, parse_review_date
from stackroom.functions.ratings import valid_rating


def review_month(reviews: DataFrame) -> Column:
    """Truncate `review_added_date` to the start of the month, parsing it first if it is a string."""
    added_date = F.col("review_added_date")
    if reviews.schema["review_added_date"].dataType == STRING:
        added_date = parse_review_date(added_date)
    return F.trunc(added_date.cast("date"), "month")


def summarize_activity(reviews: DataFrame) -> DataFrame:
    """Summarize each reader's review volume, mean rating, active days, longest daily streak and favourite author.

    Grouping sets aggregate each reader's reviews by book, by author and by day in one pass.
    A second aggregation reduces the results to one row per reader.
    """
    dated_reviews = reviews.filter("user_id IS NOT NULL").withColumn(
        "day", cast_to_date(RECORD_TIME)
    )
    dimensions = ["book_id", "author_id", "day"]
    subtotals = dated_reviews.groupingSets(
        [["user_id", dim] for dim in dimensions], "user_id", *dimensions
    ).agg(
        F.count("*").alias("reviews"),
        F.count(valid_rating()).alias("rated"),
        F.sum(valid_rating()).alias("total"),
    )
    day_filter = "FILTER (WHERE day IS NOT NULL)"
    return subtotals.groupBy("user_id").agg(
        F.expr(f"sum(reviews) {day_filter} AS review_count"),
        F.count("book_id").alias("book_count"),
        F.expr(
            f"try_divide(sum(total) {day_filter}, sum(rated) {day_filter}) AS mean_rating"
        ),
        F.count("day").alias("active_days"),
        _longest_streak(F.collect_list("day")).alias("longest_streak"),
        F.expr(
            "min_by(author_id, (-reviews, author_id)) FILTER (WHERE author_id IS NOT NULL) AS favourite_author_id"
        ),
    )


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly retention for reader cohorts defined by the month of their first review."""
    user_months = reviews.filter("user_id IS NOT NULL").select(
        "user_id", review_month(reviews).alias("month")
    )
    months_per_user = user_months.groupBy("user_id").agg(
        F.collect_set("month").alias("months")
    )
    activity = months_per_user.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    months_since = F.expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    counts = activity.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count("*").alias("active_readers")
    )
    cohort_stats = counts.withColumn(
        "cohort_size", F.max("active_readers").over(Window.partitionBy("cohort_month"))
    )
    return cohort_stats.withColumn(
        "retention", F.col("active_readers") / F.col("cohort_size")
    )


def _longest_streak(distinct_days: Column) -> Column:
    def build_state(day: Column, streak: Column, longest: Column) -> Column:
        return F.struct(
            day.alias("day"), streak.alias("streak"), longest.alias("longest")
        )

    def update_state(acc: Column, day: Column) -> Column:
        streak = F.when(F.datediff(day, acc["day"]) == 1, acc["streak"] + 1).otherwise(
            1
        )
        return build_state(day, streak, F.greatest(streak, acc["longest"]))

    initial_state = build_state(F.lit(None).cast("date"), F.lit(0), F.lit(0))
    return F.aggregate(F.sort_array(distinct_days), initial_state, update_state)[
        "longest"
    ].cast("bigint")
