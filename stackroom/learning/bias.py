"""Baseline rating model: global mean plus book bias plus reader bias (Koren, 2008)."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    clip_rating,
    is_valid_rating,
)
from stackroom.graph.links import (
    BOOK,
    NODE_TYPES,
    OPPOSITE,
    USER,
    ReaderGraph,
    as_nodes,
)
from stackroom.operators.joins import skew_join
from stackroom.scratch import Workspace

log = logging.getLogger(__name__)

ROUNDS_PER_CHECKPOINT = 3
TOLERANCE = 0.005


def filter_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Return reviews with non-null user and book ids and a rating in the valid range."""
    return reviews.filter(is_valid_rating()).dropna(subset=[USER, BOOK])


@dataclass(frozen=True)
class BiasModel:
    """Fitted biases. `nodes` has `node_type`, `node_id`, `rated_count`, `mean_rating` and `bias` per reader and book."""

    mean: float
    nodes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BiasModel:
        mean = spark.read.schema("mean DOUBLE").parquet(f"{path}/mean").first()["mean"]
        return cls(mean, spark.read.parquet(f"{path}/nodes"))

    def adjusted_ratings(self) -> DataFrame:
        """Return each book's expected rating from an average reader, and each reader's for an average book."""
        return self.nodes.withColumn("adjusted_rating", self.mean + F.col("bias")).drop(
            "bias"
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating` to (`user_id`, `book_id`) pairs. Unseen ids get a bias of zero."""
        df = pairs
        for side, node_type in NODE_TYPES.items():
            biases = self.nodes.filter(F.col("node_type") == node_type).select(
                "node_id", "bias"
            )
            df = skew_join(df, biases.toDF(side, f"{node_type}_bias"), side, "left")
        prediction = self.mean + F.zeroifnull("user_bias") + F.zeroifnull("book_bias")
        return df.select(
            *pairs.columns, clip_rating(prediction).alias("predicted_rating")
        )


def train_bias_model(
    reviews: DataFrame, path: str, rounds: int | None = 10, shrinkage: float = 5
) -> None:
    """Fit by alternating least squares, books first, and save the model to the new directory `path`.

    Each bias is a mean residual, regularized by `shrinkage` pseudo-ratings with zero residual. If `rounds`
    is None, training continues until the RMS change in book biases falls below `TOLERANCE` stars.
    """
    if rounds is not None and rounds < 1:
        raise ValueError("fitting takes at least one round")
    spark = reviews.sparkSession
    pairs = filter_valid_ratings(reviews).groupBy(USER, BOOK)
    with Workspace(spark) as workspace:
        graph = ReaderGraph(
            workspace,
            pairs.agg(F.count("*").alias("n"), F.sum("review_rating").alias("total")),
        )
        scale_midpoint = (MIN_RATING + MAX_RATING) / 2
        mean = graph.links.select(
            F.coalesce(F.sum("total") / F.sum("n"), F.lit(scale_midpoint))
        ).first()[0]

        def fit_biases(side: str, fixed_biases: DataFrame) -> DataFrame:
            residual = F.col("total") - F.col("n") * (mean + F.col("bias"))
            return (
                graph.send(OPPOSITE[side], fixed_biases.select(OPPOSITE[side], "bias"))
                .groupBy(side)
                .agg(
                    F.sum("n").alias("rated_count"),
                    F.expr("sum(total) / sum(n) AS mean_rating"),
                    (F.sum(residual) / (F.sum("n") + shrinkage)).alias("bias"),
                )
            )

        book_biases = fit_biases(BOOK, graph.nodes(USER).withColumn("bias", F.lit(0.0)))
        if rounds is None:
            book_biases = _refit_until_converged(
                workspace,
                book_biases,
                lambda biases: fit_biases(BOOK, fit_biases(USER, biases)),
            )
        for iteration in range(1, rounds or 0):
            book_biases = fit_biases(BOOK, fit_biases(USER, book_biases))
            if iteration % ROUNDS_PER_CHECKPOINT == 0:
                book_biases = workspace.table(book_biases)
        as_nodes(
            {USER: fit_biases(USER, book_biases), BOOK: book_biases}
        ).write.parquet(f"{path}/nodes")
    spark.range(1, numPartitions=1).select(F.lit(mean).alias("mean")).write.parquet(
        f"{path}/mean"
    )


def _refit_until_converged(
    workspace: Workspace,
    book_biases: DataFrame,
    refit: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    book_biases = workspace.table(book_biases)
    for iteration in count(2):
        previous_biases = book_biases.selectExpr(BOOK, "bias AS before")
        book_biases = workspace.table(refit(book_biases))
        rms_change = (
            book_biases.join(previous_biases, BOOK)
            .selectExpr("sqrt(avg(pow(bias - before, 2)))")
            .first()[0]
        )
        if (rms_change or 0) < TOLERANCE:
            log.info("biases settled after %d rounds", iteration)
            return book_biases
