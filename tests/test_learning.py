"""Tests that evaluate models on held-out data and small synthetic datasets with known results."""

from collections import defaultdict

import numpy as np
import pytest

from stackroom.entities import REVIEWS
from stackroom.learning import queries
from stackroom.learning.bias import BiasModel, train_bias_model
from stackroom.learning.segments import segment_centres, segment_readers
from stackroom.learning.tastes import PreferenceModel, train_preference_model
from tests.comparison import assert_same_rows, current_reviews
from tests.rows import create_df, versions


@pytest.fixture(scope="module")
def reviews(medium_archive):
    reviews_pdf = current_reviews(medium_archive)
    return reviews_pdf.assign(
        trains=reviews_pdf.record_create_timestamp < "2024-06-15",
        rated=reviews_pdf.review_rating.between(0, 5),
    )


def rms(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def test_predicted_ratings_beat_mean_baseline_on_holdout(
    spark, medium_archive, reviews
):
    valid_pdf = reviews[reviews.rated].dropna(subset=["user_id", "book_id"])
    result_pdf = queries.predict_review_ratings(spark, medium_archive).toPandas()
    assert sorted(result_pdf.review_id) == sorted(
        valid_pdf[~valid_pdf.trains].review_id
    )
    assert result_pdf.predicted_rating.between(0, 5).all()
    baseline_rmse = rms(
        result_pdf.review_rating - valid_pdf[valid_pdf.trains].review_rating.mean()
    )
    assert (
        rms(result_pdf.review_rating - result_pdf.predicted_rating)
        <= 0.85 * baseline_rmse
    )


def test_cold_start_predictions_fall_back_to_global_mean(spark, tmp_path):
    rows = [(1, 1, 5.0), (2, 2, 1.0), (None, 1, 0.0), (1, 2, float("nan")), (2, 1, 9.0)]
    train_bias_model(
        versions(spark, REVIEWS, "user_id book_id review_rating", rows),
        f"{tmp_path}/model",
        1,
        1,
    )
    pairs_df = create_df(
        spark, "user_id bigint, book_id bigint", [(7, 7), (7, 1), (1, 1), (None, 2)]
    )
    predictions_df = BiasModel.load(spark, f"{tmp_path}/model").predict(pairs_df)
    assert_same_rows(
        predictions_df, [(7, 7, 3.0), (7, 1, 4.0), (1, 1, 4.5), (None, 2, 2.0)]
    )


def test_recommends_remaining_unread_books_to_heavy_readers(spark, tmp_path):
    interactions = (
        [(1, book) for book in range(28)]
        + [(2, 28), (2, 29), (2, 0)]
        + [(3, book) for book in range(30)]
    )
    interactions_df = create_df(spark, "user_id bigint, book_id bigint", interactions)
    train_preference_model(interactions_df, f"{tmp_path}/model")
    books_by_user = defaultdict(set)
    for row in (
        PreferenceModel.load(spark, f"{tmp_path}/model")
        .recommend(interactions_df)
        .collect()
    ):
        books_by_user[row.user_id].add(row.book_id)
    assert (
        books_by_user[1] == {28, 29}
        and len(books_by_user[2]) == 10
        and not books_by_user[3]
    )


def test_recommends_group_specific_books_despite_popularity_skew(spark, tmp_path):
    rng = np.random.default_rng(5)
    bestseller_pairs = {
        (user, int(book)) for user in range(1200) for book in rng.choice(30, 5)
    }
    group_pairs = {
        (user, 100 * (1 + user % 4) + int(book))
        for user in range(1200)
        for book in rng.choice(60, 4)
    }
    interactions_df = create_df(
        spark, "user_id bigint, book_id bigint", bestseller_pairs | group_pairs
    )
    train_preference_model(interactions_df, f"{tmp_path}/model", groups=4)
    recommendations_pdf = (
        PreferenceModel.load(spark, f"{tmp_path}/model")
        .recommend(interactions_df)
        .toPandas()
    )
    assert 0.1 < (recommendations_pdf.book_id >= 100).mean() < 0.5


def test_segments_have_low_inertia_and_assign_readers_to_nearest_centroid(
    spark, medium_archive, reviews
):
    ratings = reviews[reviews.rated].groupby("user_id").review_rating
    result_pdf = (
        queries.reader_segments(spark, medium_archive).toPandas().sort_values("user_id")
    )
    assert list(result_pdf.rated_count) == list(ratings.size()) and np.allclose(
        result_pdf.mean_rating, ratings.mean()
    )
    features = np.column_stack(
        [np.log(ratings.size()), ratings.mean(), ratings.std(ddof=0)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = result_pdf.segment.to_numpy()
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert (
        np.square(features - centroids[segments]).sum()
        <= 0.5 * np.square(features).sum()
    )


def test_identical_readers_share_a_segment(spark):
    rows = [(user, 0.1) for user in range(7)] + [(None, 3.0), (1, None), (8, 11.0)]
    centroids_df = segment_centres(
        segment_readers(versions(spark, REVIEWS, "user_id review_rating", rows))
    )
    assert_same_rows(centroids_df.drop("segment"), [(7, 0.0, 0.1, 0.0)])
