"""Backtest recommendations against the books that readers later reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.graph.links import BOOK, USER
from stackroom.operators.unseen import top_n_unseen, rank_list_entries


def recommend_popular_unseen(
    interactions: DataFrame, books: DataFrame, readers: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend to each reader the `k` books with the most interactions, excluding those they have already seen."""
    popularity = (
        interactions.groupBy(BOOK)
        .agg(F.count("*").alias("score"))
        .join(books.select(BOOK).distinct(), BOOK, "semi")
    )
    seen_counts = (
        interactions.groupBy(USER)
        .agg(F.count("*").alias("seen_count"))
        .join(readers, USER, "semi")
    )
    list_id_col = {"list_id": F.lit(0)}
    return top_n_unseen(
        seen_counts.withColumns(list_id_col),
        rank_list_entries(popularity.withColumns(list_id_col)),
        interactions,
        k,
    )


def evaluate_recommendations(
    recommendations: DataFrame, targets: DataFrame, k: int = 10
) -> DataFrame:
    """Return one row of ranking metrics at `k` for any DataFrame with `user_id`, `rank` and `book_id`.

    `targets` must be deduplicated. Every reader in it is evaluated, and those without recommendations
    score zero hits. If there are no readers, `recall` and `ndcg` are null.
    """
    target_counts = targets.groupBy(USER).agg(F.count("*").alias("targets"))
    top_k = recommendations.filter(F.col("rank") <= k).join(target_counts, USER, "semi")
    hits_by_user = top_k.join(targets, [USER, BOOK], "semi").groupBy(USER)
    hit_stats = hits_by_user.agg(
        F.count("*").alias("hits"), F.expr("sum(1 / log2(rank + 1)) AS gain")
    )
    ideal_dcg = f"aggregate(sequence(1, least(targets, {k})), 0D, (gain, place) -> gain + 1 / log2(place + 1))"
    metrics = target_counts.join(hit_stats, USER, "left").agg(
        F.count("*").alias("reader_count"),
        F.zeroifnull(F.sum("hits")).alias("hits"),
        F.expr("avg(zeroifnull(hits) / targets) AS recall"),
        F.expr(f"avg(zeroifnull(gain) / {ideal_dcg}) AS ndcg"),
    )
    book_count = top_k.agg(F.count_distinct(BOOK)).scalar().alias("book_count")
    return metrics.select("reader_count", "hits", book_count, "recall", "ndcg")
