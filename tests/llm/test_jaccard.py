from itertools import combinations
from random import Random

import numpy as np
import pytest

from stackroom.llm.divide_skip import InvertedIndex
from stackroom.llm.jaccard import JaccardConfig, drop_near_duplicates, jaccard_classes
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    classes,
    documents,
    apply_random_edits,
    prose,
    split,
    with_conflicting_columns,
)
from tests.rows import create_df


def brute_force_clusters(texts, config):
    k = config.shingle_words
    tokenized = [split(text, lower=True) for text in texts]
    sets = [
        {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, 1)) if words}
        for words in tokenized
    ]
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= config.percent * len(a | b)
    ]
    return [
        (doc_id, len(sets[doc_id]), *node_info)
        for doc_id, node_info in enumerate(classes(len(sets), edges))
    ]


@pytest.mark.parametrize(
    ("likeness", "shard_shingles"),
    [
        (JaccardConfig(4, 85), 400_000),
        (JaccardConfig(5, 80), 1500),
        (JaccardConfig(1, 50), 700),
    ],
)
def test_clusters_match_brute_force_across_shard_sizes(spark, likeness, shard_shingles):
    rng = Random(shard_shingles)
    base_text = prose(rng, 120)
    shared_prefix = prose(rng, 60)
    edit_chain = [prose(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    originals = [prose(rng, rng.randint(5, 200)) for _ in range(40)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(150)),
        *(
            apply_random_edits(rng, text, n_edits)
            for text in originals
            for n_edits in (0, 2)
        ),
        *(f"{shared_prefix} {prose(rng, rng.randint(1, 30))}" for _ in range(40)),
    ]
    rng.shuffle(texts)
    assert_same_rows(
        jaccard_classes(documents(spark, texts), likeness, shard_shingles),
        brute_force_clusters(texts, likeness),
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = Random(0)
    words = [f"w{i}" for i in range(23)]
    prefix = prose(rng, 60_000)
    long_text = f"{prefix} {prose(rng, 60_000)}"
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        long_text,
        prefix,
        apply_random_edits(rng, long_text, 100),
    ]
    clusters_df = jaccard_classes(documents(spark, texts), JaccardConfig(4, 85)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(clusters_df, enumerate([0, 0, 2, 3, 4, 3]))


@pytest.mark.parametrize("seed", range(5))
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(seed):
    rng = Random(seed)
    sets = [
        sorted({int(rng.paretovariate(0.4)) % 300 for _ in range(25)})
        for _ in range(700)
    ]
    index = InvertedIndex(
        np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    )
    for query in rng.sample(sets, 40):
        min_overlap, id_limit = rng.randint(1, len(query)), rng.randrange(800)
        overlaps = {
            set_id: len({*query} & {*candidate})
            for set_id, candidate in enumerate(sets[:id_limit])
        }
        actual = dict(
            zip(*index.search(np.array([*query, 999]), min_overlap, id_limit))
        )
        assert actual == {
            set_id: overlap
            for set_id, overlap in overlaps.items()
            if overlap >= min_overlap
        }


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = [(None, "a"), (1, "b"), (1, "b"), (2, "B"), (3, None), (4, None)]
    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", docs))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (3,), (4,)])
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
