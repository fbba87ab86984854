"""Co-occurrence analysis on shared readers. Counts are exact: high-volume readers are never dropped or capped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.frames import repartition_for_compute
from stackroom.functions.ratings import is_valid_rating
from stackroom.graph.links import BOOK, USER, reading_links
from stackroom.operators.cooccurrence import count_cooccurrences
from stackroom.operators.itemsets import find_frequent_itemsets
from stackroom.operators.joins import skew_join
from stackroom.operators.neighbours import HUGE_FROM_LINKS, find_nearest_neighbours
from stackroom.operators.ranking import top_n_per_group
from stackroom.scratch import materialize, self_contained


@self_contained
def book_pairs(reviews: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return book pairs with at least `min_shared` readers in common, with their Jaccard similarity and lift."""
    links = materialize(reading_links(reviews))
    pairs = _with_pair_measures(
        count_cooccurrences(links, USER, BOOK, min_shared), links.groupBy(BOOK).count()
    )
    total_readers = links.agg(F.count_distinct(USER)).scalar()
    return pairs.select(
        F.col("item_a").alias("book_a"),
        F.col("item_b").alias("book_b"),
        F.col("shared").alias("shared_readers"),
        F.expr("shared / (of_a + of_b - shared) AS jaccard"),
        (F.expr("shared / of_a / of_b") * total_readers).alias("lift"),
    )


@self_contained
def similar_books(reviews: DataFrame, size: int = 10, min_shared: int = 3) -> DataFrame:
    """Find each book's nearest neighbours by cosine similarity of ratings, requiring `min_shared` common raters."""
    rated_reviews = reviews.filter(is_valid_rating()).dropna(subset=[USER, BOOK])
    ratings = materialize(
        rated_reviews.groupBy(USER, BOOK).agg(F.avg("review_rating").alias("rating"))
    )
    norms = (
        ratings.groupBy(BOOK)
        .agg(F.expr("sqrt(sum(rating * rating)) AS norm"))
        .filter("norm > 0")
    )
    normalized_rating = F.col("rating") / F.col("norm")
    nearest = find_nearest_neighbours(
        skew_join(ratings, norms, BOOK), USER, BOOK, min_shared, size, normalized_rating
    )
    return nearest.toDF(BOOK, "rank", "similar_book_id", "shared_raters", "similarity")


@self_contained
def from_co_readers(
    reviews: DataFrame, size: int = 10, neighbours: int = 20, min_shared: int = 2
) -> DataFrame:
    """Build item-based recommendations, scoring the nearest neighbours of each read book by shared reader count.

    Each user-book link is joined to the book's neighbour array and repartitioned by user, so scores are exploded,
    summed and ranked locally. Exploded scores are only shuffled for skewed users with too many books for one task.
    """
    links = materialize(reading_links(reviews))
    nearest = find_nearest_neighbours(
        links, USER, BOOK, min_shared, neighbours, F.lit(1)
    ).withColumnRenamed("item", BOOK)
    neighbour_lists = nearest.groupBy(BOOK).agg(
        F.collect_list(F.struct("other", "shared")).alias("list")
    )
    neighbour_lists = neighbour_lists.selectExpr(
        BOOK, "list.other AS candidates", "list.shared AS votes"
    )
    skewed_users = materialize(
        links.groupBy(USER).count().filter(F.col("count") > HUGE_FROM_LINKS)
    )
    if skewed_users.isEmpty():
        return _top_n_unread(
            repartition_for_compute(
                skew_join(links, neighbour_lists, BOOK, "left"), USER
            ),
            size,
        )
    neighbour_lists = materialize(neighbour_lists)
    regular_links = skew_join(
        skew_join(links, skewed_users, USER, "anti"), neighbour_lists, BOOK, "left"
    )
    skewed_links = skew_join(
        skew_join(links, skewed_users, USER, "semi"), neighbour_lists, BOOK, "left"
    )
    return _top_n_unread(
        repartition_for_compute(regular_links, USER), size
    ).unionByName(_top_n_unread(skewed_links, size))


@self_contained
def author_sets(
    reviews: DataFrame,
    max_size: int = 4,
    min_readers: int = 5,
    one_reader_in: int = 500,
) -> DataFrame:
    """Find frequent author itemsets with at least `min_readers` readers and support of at least `1 / one_reader_in`."""
    links = materialize(reviews.select(USER, "author_id").dropna().distinct())
    total_readers = links.select(USER).distinct().count()
    itemsets = find_frequent_itemsets(
        links,
        USER,
        "author_id",
        max(min_readers, -(-total_readers // one_reader_in)),
        max_size,
    )
    return itemsets.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("author_ids"),
        F.size("items").alias("set_size"),
        F.col("count").alias("reader_count"),
        F.try_divide("count", F.lit(total_readers)).alias("support"),
    )


def _top_n_unread(links: DataFrame, size: int) -> DataFrame:
    """Return each reader's top unread `candidates` by total `votes`.

    Each link's own book is appended with a null vote to mark it as already read.
    """
    book_ids = F.array_append(F.coalesce("candidates", F.array()), F.col(BOOK))
    exploded = links.select(USER, "votes", F.posexplode(book_ids).alias("place", BOOK))
    votes = exploded.select(USER, BOOK, F.get("votes", F.col("place")).alias("vote"))
    scores = votes.groupBy(USER, BOOK).agg(
        F.sum("vote").alias("score"), F.expr("bool_or(vote IS NULL) AS is_read")
    )
    return top_n_per_group(
        scores.filter("NOT is_read").drop("is_read"),
        USER,
        [F.desc("score"), BOOK],
        size,
    )


def _with_pair_measures(pairs: DataFrame, book_measure: DataFrame) -> DataFrame:
    """Join a per-book measure to both sides of each pair, as `of_a` and `of_b`."""
    for side in "ab":
        pairs = skew_join(
            pairs, book_measure.toDF(f"item_{side}", f"of_{side}"), f"item_{side}"
        )
    return pairs
