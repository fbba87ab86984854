"""Reports on books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackroom.entities import RECORD_TIME
from stackroom.frames import repartition_for_compute
from stackroom.functions.dates import cast_to_date
from stackroom.functions.ratings import round_for_comparison, is_valid_rating
from stackroom.functions.text import region_of
from stackroom.operators.joins import skew_join
from stackroom.operators.ranking import top_n_overall, top_n_per_group
from stackroom.operators.sequences import running_total, scan_groups
from stackroom.scratch import self_contained

DAYS_PER_WEEK = 7


@self_contained
def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Compute each book's mean, exact median and star histogram using cumulative counts of its distinct ratings."""
    rated_reviews = reviews.filter(F.col("book_id").isNotNull() & is_valid_rating())
    rating_counts = rated_reviews.groupBy(
        "book_id", F.col("review_rating").alias("rating")
    ).agg(F.count("*").alias("n"))
    cumulative_counts = scan_groups(
        rating_counts,
        ["book_id"],
        ["rating"],
        at_most=running_total(F.col("n")),
        at_least=running_total(F.col("n"), backwards=True),
    )
    # A rating contributes to the median if at most half the ratings are below it and at most half are above it.
    is_median = "at_most - n <= at_least AND at_least - n <= at_most"
    return cumulative_counts.groupBy("book_id").agg(
        F.sum("n").alias("rated_count"),
        F.expr("sum(rating * n) / sum(n) AS mean_rating"),
        F.expr(f"avg(rating) FILTER (WHERE {is_median}) AS median_rating"),
        *(
            F.expr(
                f"sum(IF(greatest(ceil(rating), 1) = {stars}, n, 0)) AS stars_{stars}"
            )
            for stars in range(1, 6)
        ),
    )


def find_trending_books(reviews: DataFrame, top_n: int = 10) -> DataFrame:
    """For each day with reviews, return the books whose trailing 7-day review count rose most week over week."""
    daily_counts = (
        reviews.filter("book_id IS NOT NULL")
        .groupBy("book_id", cast_to_date(RECORD_TIME).alias("day"))
        .count()
    )
    # A book has at most one row per day, so repartition by book first to avoid shuffling the exploded rows.
    exploded = repartition_for_compute(daily_counts, "book_id").withColumn(
        "age", F.explode(F.lit(list(range(2 * DAYS_PER_WEEK))))
    )
    weekly_counts = exploded.groupBy(
        "book_id", F.date_add("day", F.col("age")).alias("day")
    ).agg(
        F.expr(f"sum(IF(age < {DAYS_PER_WEEK}, count, 0)) AS this_week"),
        F.expr(f"sum(IF(age < {DAYS_PER_WEEK}, 0, count)) AS last_week"),
    )
    delta = F.col("this_week") - F.col("last_week")
    top_books = top_n_per_group(
        weekly_counts.filter(delta > 0), "day", [delta.desc(), "book_id"], top_n
    )
    return top_books.join(daily_counts.select("day").distinct(), "day", "semi")


def detect_rating_swings(
    reviews: DataFrame, min_readers: int = 3, min_swing: float = 1.0
) -> DataFrame:
    """Find days when a book's mean rating differs from its mean on all other days by at least `min_swing` stars.

    Such swings may indicate a review campaign. Each reader counts once per book and day, with their mean rating.
    Both the day itself and the other days combined need at least `min_readers` readers.
    Each window partition holds one row per day, regardless of the book's popularity.
    """
    rated_reviews = reviews.filter(is_valid_rating()).dropna(
        subset=["book_id", "user_id"]
    )
    by_book_day_user = rated_reviews.groupBy(
        "book_id", cast_to_date(RECORD_TIME).alias("day"), "user_id"
    )
    by_book_day = by_book_day_user.agg(F.avg("review_rating").alias("rating")).groupBy(
        "book_id", "day"
    )
    reader_count = F.col("reader_count")
    rating_sum = F.col("total")
    book_window = Window.partitionBy("book_id")
    baseline_count = F.sum(reader_count).over(book_window) - reader_count
    daily_stats = by_book_day.agg(
        F.count("*").alias("reader_count"), F.sum("rating").alias("total")
    ).withColumns(
        {
            "is_judged": F.least(reader_count, baseline_count) >= min_readers,
            "mean_rating": rating_sum / reader_count,
            "usual_rating": F.try_divide(
                F.sum(rating_sum).over(book_window) - rating_sum, baseline_count
            ),
        }
    )
    swings = daily_stats.filter("is_judged").withColumn(
        "swing", F.col("mean_rating") - F.col("usual_rating")
    )
    return swings.filter(round_for_comparison(F.abs("swing")) >= min_swing).drop(
        "total", "is_judged"
    )


def best_by_weighted_rating(
    reviews: DataFrame, books: DataFrame, top_n: int = 100, prior_weight: int = 10
) -> DataFrame:
    """Return the top books by Bayesian average, adding `prior_weight` ratings at the global mean to each."""
    rating_totals = (
        reviews.filter(is_valid_rating())
        .groupBy("book_id")
        .agg(F.count("*").alias("rated_count"), F.sum("review_rating").alias("total"))
        .join(books.select("book_id").distinct(), "book_id", "semi")
    )
    global_mean = rating_totals.selectExpr("sum(total) / sum(rated_count)").scalar()
    bayesian_avg = (F.col("total") + prior_weight * global_mean) / (
        F.col("rated_count") + prior_weight
    )
    scored_books = rating_totals.select(
        "book_id",
        "rated_count",
        F.expr("total / rated_count AS mean_rating"),
        bayesian_avg.alias("weighted_rating"),
    )
    return top_n_overall(
        scored_books, [round_for_comparison("weighted_rating").desc(), "book_id"], top_n
    )


def most_read_by_region(
    reviews: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the books with the most distinct readers in each region."""
    user_regions = (
        users.groupBy("user_id")
        .agg(F.max(region_of("location")).alias("region"))
        .filter("region IS NOT NULL")
    )
    user_books = reviews.select("user_id", "book_id").dropna().distinct()
    counts = (
        skew_join(user_books, user_regions, "user_id")
        .groupBy("region", "book_id")
        .agg(F.count("*").alias("reader_count"))
    )
    return top_n_per_group(counts, "region", [F.desc("reader_count"), "book_id"], top_n)


def featured_reviews(reviews: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each book's most voted reviews that have text and are not flagged as spoilers.

    Ranking uses only IDs and votes. Text is joined back and compared only for the top-ranked reviews.
    """
    eligible_reviews = reviews.filter(
        "book_id IS NOT NULL AND review_text != '' AND spoiler_flag IS NOT TRUE"
    )
    votes = eligible_reviews.groupBy("book_id", "review_id").agg(
        F.max("review_votes").alias("review_votes")
    )
    top_reviews = top_n_per_group(
        votes, "book_id", [F.desc_nulls_last("review_votes"), "review_id"], top_n
    )
    join_key = F.struct("book_id", "review_id", "review_votes").alias("row")
    with_text = skew_join(
        eligible_reviews.select(join_key, "review_text"),
        top_reviews.select(join_key, "rank"),
        "row",
    )
    deduplicated = with_text.groupBy("row", "rank").agg(
        F.max("review_text").alias("review_text")
    )
    return deduplicated.select(
        "row.book_id", "rank", "row.review_id", "row.review_votes", "review_text"
    )
