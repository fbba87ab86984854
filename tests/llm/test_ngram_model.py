import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from stackroom.llm.bloom import CountFilter, build_block
from stackroom.llm.ngram_model import score_texts, train_ngram_model
from stackroom.llm.unigrams import unigram_scores
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, split
from tests.rows import create_df


def generate_markov_text(rng, n_words):
    """Generate synthetic text in which each word has only three possible successors."""
    token_ids = [rng.randrange(200)]
    while len(token_ids) < n_words:
        token_ids.append((7 * token_ids[-1] + rng.randrange(3)) % 200)
    return " ".join(f"W{token_id}" for token_id in token_ids)


@pytest.fixture(scope="module")
def training():
    rng = Random(0)
    return [*EDGE_CASE_TEXTS, *(generate_markov_text(rng, 200) for _ in range(150))]


def test_count_filter_never_underestimates_and_rarely_overestimates_log_counts():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.minimum(rng.zipf(2, len(keys)), 2**40)
    count_filter = CountFilter.of_blocks([build_block(keys, counts)])
    expected = np.floor(np.log2(counts))
    actual = np.floor(np.log2(count_filter.counts(keys)))
    assert (
        (actual >= expected).all()
        and (actual > expected).mean() < 0.02
        and (count_filter.counts(absent_keys) > 0).mean() < 0.02
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_broadcast_and_shuffle_lookups_give_same_scores(spark, training, order):
    rng = Random(1)
    model = train_ngram_model(
        documents(spark, training), order, text_bytes_per_block=20_000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_markov_text(rng, 50),
        prose(rng, 50),
        generate_markov_text(rng, 100_000),
    ]
    scores = score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.n_tokens for row in scores] == [len(split(text)) + 1 for text in texts]
    assert all(-math.inf < row.score < 0 for row in scores)
    assert_same_rows(
        score_texts(documents(spark, texts), model, broadcast_bytes=0), scores
    )


@pytest.mark.parametrize("n_training", [1, 40])
def test_shuffle_scores_are_independent_of_bundle_size_batch_size_and_empty_blocks(
    spark, configure, n_training
):
    rng = Random(3)
    training_df = documents(
        spark, [generate_markov_text(rng, 30) for _ in range(n_training)]
    )
    model = train_ngram_model(training_df, text_bytes_per_block=2 * n_training)
    assert (model.blocks.count() < model.n_blocks) == (n_training == 1)
    texts_df = documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_markov_text(rng, 60) for _ in range(30))]
    )
    scores = score_texts(texts_df, model).collect()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    assert_same_rows(
        score_texts(texts_df, model, broadcast_bytes=0, bundle_bytes=1000), scores
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, training):
    rng = Random(2)
    words = generate_markov_text(rng, 300).split()
    held_out_df = documents(spark, [" ".join(words), " ".join(rng.sample(words, 300))])
    training_df = documents(spark, training)
    model = train_ngram_model(training_df)
    original_score, shuffled_score = (
        row.score for row in score_texts(held_out_df, model).orderBy("doc_id").collect()
    )
    assert (
        original_score
        > 0.5 * unigram_scores(held_out_df, training_df).first().base_score
        > shuffled_score
    )
    assert model.tokens == sum(len(split(text)) + 1 for text in training)
    assert (
        model.vocabulary
        == len({word for text in training for word in split(text, lower=True)}) + 1
    )


def test_count_filter_is_independent_of_arrow_batch_size(spark, training, configure):
    expected_blocks = train_ngram_model(documents(spark, training)).blocks.collect()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    assert (
        train_ngram_model(documents(spark, training)).blocks.collect()
        == expected_blocks
    )


def test_count_filter_grows_with_corpus_size(spark):
    texts = [prose(Random(seed), 500) for seed in range(40)]
    assert (
        train_ngram_model(documents(spark, texts)).n_bytes
        > 3 * train_ngram_model(documents(spark, texts[:8])).n_bytes
    )


@pytest.mark.parametrize("most_common", [2**21, 1000, 1])
def test_unigram_scores_match_reference_implementation(spark, training, most_common):
    counts = Counter(
        token for text in training for token in [*split(text, lower=True), None]
    )
    texts = [*EDGE_CASE_TEXTS, "w1 W1 unseen École"]
    expected = []
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in [*split(text, lower=True), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append((doc_id, sum(map(bool, token_counts)), counts.total(), score))
    assert_same_rows(
        unigram_scores(
            documents(spark, texts), documents(spark, training), most_common
        ),
        expected,
    )


def test_scoring_handles_null_ids_duplicate_ids_and_empty_input(spark):
    df = create_df(
        spark,
        "doc_id long, text string",
        [(None, "a"), (1, "a b"), (1, "a b"), (1, None)],
    )
    empty_model = train_ngram_model(df.limit(0))
    for broadcast_bytes in (0, -1):
        assert_same_rows(score_texts(df, empty_model, broadcast_bytes), [(1, 3, 0.0)])
    assert_same_rows(unigram_scores(df, df.limit(0)), [(1, 0, 0, 0.0)])
    assert score_texts(df.limit(0), train_ngram_model(df)).isEmpty()
