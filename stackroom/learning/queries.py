"""Train models on an archive's current records and save them to the shared scratch directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.entities import BOOKS, RECORD_TIME, REVIEWS
from stackroom.functions.dates import timestamp_ntz_lit
from stackroom.functions.ratings import valid_rating
from stackroom.learning.bias import BiasModel, train_bias_model, filter_valid_ratings
from stackroom.learning.segments import segment_centres, segment_readers
from stackroom.learning.tastes import PreferenceModel, train_preference_model
from stackroom.scratch import materialize, scratch_path, self_contained
from stackroom.sources.archive import TRAIN_BEFORE, Archive
from stackroom.storage.table import save_table


def rating_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the bias model and return bias-adjusted ratings for books and readers."""
    path = scratch_path(spark, "bias_model")
    train_bias_model(Archive(spark, data_dir).current(REVIEWS), path)
    return BiasModel.load(spark, path).adjusted_ratings()


def predict_review_ratings(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train the bias model on reviews recorded before `train_before` and predict ratings for the later ones."""
    reviews = filter_valid_ratings(Archive(spark, data_dir).current(REVIEWS))
    path = scratch_path(spark, "bias_model")
    train_bias_model(
        reviews.filter(_is_before(train_before)), path, rounds=None, shrinkage=2
    )
    holdout_reviews = reviews.filter(~_is_before(train_before)).select(
        "review_id", "user_id", "book_id", "review_rating"
    )
    return BiasModel.load(spark, path).predict(holdout_reviews)


def reader_segments(
    spark: SparkSession, data_dir: str, centres_output: str | None = None
) -> DataFrame:
    """Cluster readers into five segments by rating count, mean and standard deviation. Also write the centroids."""
    readers = segment_readers(Archive(spark, data_dir).current(REVIEWS))
    save_table(
        segment_centres(readers),
        centres_output or scratch_path(spark, "segment_centres"),
    )
    return readers.select("user_id", "rated_count", "mean_rating", "segment")


def _is_before(cutoff: datetime) -> Column:
    return F.col(RECORD_TIME) < timestamp_ntz_lit(cutoff)
