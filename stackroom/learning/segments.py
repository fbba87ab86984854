"""Reader segmentation by rating count, mean and standard deviation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stackroom.functions.ratings import is_valid_rating
from stackroom.scratch import materialize, self_contained

FEATURES = ("log_count", "mean_rating", "rating_spread")
_EPSILON = 1e-9


@self_contained
def segment_readers(reviews: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Run k-means on standardized features. Return `rated_count`, features and `segment` per reader with ratings."""
    rated_reviews = reviews.filter(F.col("user_id").isNotNull() & is_valid_rating())
    readers = materialize(
        rated_reviews.groupBy("user_id").agg(
            F.count("*").alias("rated_count"),
            F.ln(F.count("*")).alias("log_count"),
            F.avg("review_rating").alias("mean_rating"),
            F.stddev_pop("review_rating").alias("rating_spread"),
        )
    )
    stats = readers.agg(
        F.count("*").alias("readers"), *map(_mean_and_stddev, FEATURES)
    ).first()
    if not stats["readers"]:
        return readers.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(
        F.array(*(_standardize(feature, stats[feature]) for feature in FEATURES))
    )
    features_df = readers.withColumn("features", feature_vector)
    model = KMeans(
        k=segments, seed=seed, maxIter=40, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def segment_centres(readers: DataFrame) -> DataFrame:
    """Return each segment's size and feature means in the original, unstandardized units."""
    means = (F.avg(feature).alias(feature) for feature in FEATURES)
    return readers.groupBy("segment").agg(F.count("*").alias("readers"), *means)


def _mean_and_stddev(trait: str) -> Column:
    return F.struct(
        F.avg(trait).alias("mean"), F.stddev_pop(trait).alias("deviation")
    ).alias(trait)


def _standardize(trait: str, stats: Row) -> Column:
    if stats["deviation"] < _EPSILON:
        return F.lit(0.0)
    return (F.col(trait) - stats["mean"]) / stats["deviation"]
