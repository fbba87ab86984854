"""Tests that compare operators with brute-force results on random data with key skew."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from stackroom.operators.cooccurrence import count_cooccurrences
from stackroom.operators.itemsets import find_frequent_itemsets
from stackroom.operators.joins import skew_join
from stackroom.operators.neighbours import find_nearest_neighbours
from stackroom.operators.ranking import top_n_overall, top_n_per_group
from stackroom.operators.sequences import (
    SLICE_COLUMN,
    assign_range_slices,
    next_non_null,
    position,
    previous_non_null,
    running_total,
    scan_slices,
)
from stackroom.operators.unseen import (
    POSITIONS_PER_ROW,
    top_n_unseen,
    rank_list_entries,
    with_seen_counts,
)
from stackroom.operators.versions import count_latest_version_rows, get_latest_versions
from tests.comparison import assert_same_rows
from tests.rows import create_df


def generate_random_baskets(seed, basket_sizes, item_id_limit):
    rng = random.Random(seed)
    return {
        basket_id: sorted(rng.sample(range(-3, item_id_limit), size))
        for basket_id, size in enumerate(basket_sizes, -1)
    }


def test_latest_versions_keep_ties_and_drop_nulls(spark):
    rows = [
        (1, 2, "a"),
        (1, 2, "a"),
        (1, 2, "b"),
        (1, 1, "c"),
        (1, None, "d"),
        (2, None, "e"),
        (None, 3, "f"),
    ]
    df = create_df(spark, "id int, time int, value string", [*rows, (3, 0, None)])
    assert_same_rows(
        get_latest_versions(df, "id", time="time"), [*rows[:3], (3, 0, None)]
    )
    assert_same_rows(
        count_latest_version_rows(df, "id", time="time"), [(1, 2, 3), (3, 0, 1)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_standard_join(spark, how):
    left_df = create_df(
        spark,
        "a int, b int, x int",
        [(0, 0, 1), (0, 0, 1), (None, 0, 2), (0, None, 3), (1, 2, 4)],
    )
    right_df = create_df(
        spark, "a int, b int, y int", [(0, 0, 5), (0, 0, 6), (None, 0, 7), (2, 1, 8)]
    )
    assert_same_rows(
        skew_join(left_df, right_df, ["a", "b"], how),
        left_df.join(right_df, ["a", "b"], how),
    )


def test_top_n_per_group_and_overall(spark):
    df = create_df(
        spark,
        "id int, shelf string, score int",
        [(1, "a", 5), (2, "a", 9), (3, "a", 5), (4, None, 1)],
    )
    order_by = [F.desc("score"), "id"]
    assert_same_rows(
        top_n_per_group(df, "shelf", order_by, 2),
        [("a", 1, 2, 9), ("a", 2, 1, 5), (None, 1, 4, 1)],
    )
    assert_same_rows(top_n_overall(df, order_by, 2), [(1, 2, "a", 9), (2, 1, "a", 5)])


def test_scans_propagate_state_across_slices_of_hot_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (0 if step % 4 else step % 28, step, step if rng.random() < 0.02 else None)
        for step in range(600)
    ]
    sliced_df = assign_range_slices(
        create_df(spark, "key int, step int, mark int", rows), ["key"], ["step"]
    )
    assert sliced_df.filter("key = 0").select(SLICE_COLUMN).distinct().count() >= 5

    expected = []
    for key, step, mark in rows:
        preceding = [row for row in rows if row[0] == key and row[1] < step]
        following = [row for row in rows if row[0] == key and row[1] > step]
        nearest_marks = [
            next((row[2] for row in frame if row[2] is not None), None)
            for frame in (reversed(preceding), following)
        ]
        expected.append(
            (
                key,
                step,
                mark,
                len(preceding) + 1,
                step + sum(row[1] for row in following),
                *nearest_marks,
            )
        )
    scans = {
        "place": position(),
        "rest": running_total(F.col("step"), backwards=True),
        "last_mark": previous_non_null(F.col("mark")),
        "next_mark": next_non_null(F.col("mark")),
    }
    assert_same_rows(
        scan_slices(sliced_df, ["key"], ["step"], **scans).drop(SLICE_COLUMN), expected
    )


@pytest.mark.parametrize("chunk_size", [4, 1000])
@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_cooccurrence_counts_are_exact_for_any_chunk_size(
    spark, min_shared, chunk_size
):
    baskets = generate_random_baskets(2, [43, 40, 22, 9, 9, 5, *[1, 2, 3, 4] * 10], 40)
    rows = [
        (basket_id, item, basket_id + item / 8)
        for basket_id, items in baskets.items()
        for item in items
    ]
    pair_counts = Counter()
    dot_products = defaultdict(float)
    for basket_id, items in baskets.items():
        for a, b in combinations(items, 2):
            pair_counts[a, b] += 1
            dot_products[a, b] += (basket_id + a / 8) * (basket_id + b / 8)
    df = create_df(spark, "reader bigint, book bigint, rating double", rows)
    assert_same_rows(
        count_cooccurrences(
            df, "reader", "book", min_shared, F.col("rating"), chunk_size
        ),
        [
            (*pair, count, dot_products[pair])
            for pair, count in pair_counts.items()
            if count >= min_shared
        ],
    )


def test_basket_with_every_item_avoids_quadratic_cost(spark):
    items_df = spark.range(200_000)
    interactions_df = items_df.selectExpr(
        "explode(array(-1, id DIV 2)) AS reader", "id AS book"
    )
    pairs_df = count_cooccurrences(interactions_df, "reader", "book", 2)
    assert pairs_df.groupBy(
        F.col("item_b") - F.col("item_a"), "shared"
    ).count().collect() == [(1, 2, 100_000)]
    neighbours_df = find_nearest_neighbours(
        interactions_df, "reader", "book", 2, 5, F.lit(1)
    )
    assert neighbours_df.groupBy(
        F.expr("item ^ other"), "shared"
    ).count().collect() == [(1, 2, 200_000)]


@pytest.mark.parametrize(("min_shared", "huge"), [(1, 6), (2, 6), (3, 20), (2, 1000)])
def test_nearest_neighbours_are_exact_for_any_skew_threshold(spark, min_shared, huge):
    baskets = generate_random_baskets(2, [43, 40, 22, 9, 9, 5, *[1, 2, 3, 4] * 10], 40)
    rows = [
        (basket_id, item, basket_id + item / 8)
        for basket_id, items in baskets.items()
        for item in items
    ]
    pair_counts = Counter()
    dot_products = defaultdict(float)
    for basket_id, items in baskets.items():
        for a, b in permutations(items, 2):
            pair_counts[a, b] += 1
            dot_products[a, b] += (basket_id + a / 8) * (basket_id + b / 8)
    expected_by_item = defaultdict(list)
    for a, b in sorted(dot_products, key=lambda pair: (-dot_products[pair], pair)):
        if pair_counts[a, b] >= min_shared and len(expected_by_item[a]) < 3:
            expected_by_item[a].append(
                (
                    a,
                    len(expected_by_item[a]) + 1,
                    b,
                    pair_counts[a, b],
                    dot_products[a, b],
                )
            )
    df = create_df(spark, "reader bigint, book bigint, rating double", rows)
    neighbours_df = find_nearest_neighbours(
        df, "reader", "book", min_shared, 3, F.col("rating"), huge
    )
    assert_same_rows(neighbours_df, sum(expected_by_item.values(), []))


@pytest.mark.parametrize("max_size", [2, 4])
def test_frequent_itemsets_match_brute_force(spark, max_size):
    baskets = generate_random_baskets(3, [17, *[1, 3, 6, 8] * 12], 14)
    support_counts = Counter(
        itemset
        for items in baskets.values()
        for size in range(2, max_size + 1)
        for itemset in combinations(items, size)
    )
    interactions_df = create_df(
        spark,
        "reader int, author int",
        [(basket_id, item) for basket_id in baskets for item in baskets[basket_id]],
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 4
    ]
    assert max(len(itemset) for itemset, _ in expected) == max_size
    assert_same_rows(
        find_frequent_itemsets(interactions_df, "reader", "author", 4, max_size),
        expected,
    )


def test_top_n_unseen_searches_past_all_seen_books(spark):
    rng = random.Random(4)
    num_books = 2 * POSITIONS_PER_ROW + 50
    entries = [(0, book, float(-(book // 3))) for book in range(num_books)]
    entries += [
        (list_id, book, rng.random() - 3)
        for list_id in (1, 2)
        for book in rng.sample(range(20), 8)
    ]
    user_lists = [(0, 0), (1, 0), (1, 1), (1, 2), (2, 1), (3, 2), (4, 7)]
    seen = {(0, book) for book in range(num_books - 2)} | {
        (user, book) for user in (1, 2, 5) for book in range(9)
    }

    expected = []
    for user in range(6):
        candidates = sorted(
            (-score, book)
            for list_id, book, score in entries
            if (user, list_id) in user_lists
        )
        best_scores = {}
        for negated_score, book in candidates:
            if (user, book) not in seen:
                best_scores.setdefault(book, -negated_score)
        expected += [
            (user, rank, *entry)
            for rank, entry in enumerate(list(best_scores.items())[:4], 1)
        ]
    ranked_df = rank_list_entries(
        create_df(spark, "list_id int, book_id int, score double", entries)
    )
    seen_df = create_df(spark, "user_id int, book_id int", seen)
    user_lists_df = with_seen_counts(
        create_df(spark, "user_id int, list_id int", user_lists), ranked_df, seen_df
    )
    assert_same_rows(top_n_unseen(user_lists_df, ranked_df, seen_df, 4), expected)
