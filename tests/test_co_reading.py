"""Tests for co-reading recommendations: correctness against a brute-force reference, and shuffle volume."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from stackroom.recommend import co_reading
from tests.comparison import assert_same_rows
from tests.rows import create_df
from tests.work import work_done

LINKS_SCHEMA = "user_id bigint, book_id bigint"


def generate_random_shelves(shelf_sizes, book_id_limit):
    rng = random.Random(5)
    return {
        user_id: rng.sample(range(-3, book_id_limit), size)
        for user_id, size in enumerate(shelf_sizes, -1)
    }


def get_top_k(scores, k):
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]


def score_unread_books(books_by_user, num_neighbours):
    cooccurrences = defaultdict(Counter)
    for books in books_by_user.values():
        for book, other_book in permutations(books, 2):
            cooccurrences[book][other_book] += 1
    nearest_neighbours = {
        book: get_top_k(counts, num_neighbours)
        for book, counts in cooccurrences.items()
    }
    scores = defaultdict(Counter)
    for user_id, books in books_by_user.items():
        for other_book, count in (
            entry for book in books for entry in nearest_neighbours.get(book, [])
        ):
            if count >= 2 and other_book not in books:
                scores[user_id][other_book] += count
    return scores


def build_ranked_rows(scores, k):
    return [
        (user_id, rank, *entry)
        for user_id in scores
        for rank, entry in enumerate(get_top_k(scores[user_id], k), 1)
    ]


@pytest.mark.parametrize("huge", [0, 8, 1000])
def test_recommendations_match_brute_force_with_nulls_duplicates_and_skew(
    spark, monkeypatch, huge
):
    monkeypatch.setattr(co_reading, "HUGE_FROM_LINKS", huge)
    books_by_user = {
        **generate_random_shelves([43, 30, 9, 8, *[1, 2, 3, 5] * 10], 40),
        100: [500],
        101: [501, 7],
    }
    interactions = [
        (user_id, book) for user_id, books in books_by_user.items() for book in books
    ]
    reviews_df = create_df(
        spark,
        LINKS_SCHEMA,
        [
            *interactions,
            *interactions[::3],
            (None, 1),
            (None, 2),
            (3, None),
            (None, None),
        ],
    )
    assert_same_rows(
        co_reading.from_co_readers(reviews_df, size=4, neighbours=6),
        build_ranked_rows(score_unread_books(books_by_user, 6), 4),
    )


def test_candidates_are_scored_and_ranked_without_being_shuffled(spark):
    books_by_user = generate_random_shelves([8] * 2000, 200)
    reviews_df = create_df(
        spark,
        LINKS_SCHEMA,
        [(user_id, book) for user_id, books in books_by_user.items() for book in books],
    )
    with work_done(spark) as metrics:
        recommendations_df = co_reading.from_co_readers(reviews_df)
    scores = score_unread_books(books_by_user, 20)
    assert_same_rows(recommendations_df, build_ranked_rows(scores, 10))
    assert metrics["shuffled_rows"] < sum(map(len, scores.values())) / 2
