from random import Random

import pyarrow as pa
import pytest

from stackroom.llm import substrings
from stackroom.llm.substrings import remove_repeated_spans, repeated_spans
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    split,
)
from tests.rows import create_df


def get_expected_retained_words(texts, k):
    seen_ngrams, retained_words = set(), []
    for words in map(split, texts):
        removed_positions = set()
        for start in range(len(words) - k + 1):
            ngram = tuple(words[start : start + k])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + k))
            seen_ngrams.add(ngram)
        retained_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return retained_words


@pytest.mark.parametrize("k", [1, 6, 20])
def test_removal_matches_brute_force(spark, k):
    rng = Random(k)
    passage = prose(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(rng, rng.randrange(40))}\n{apply_random_edits(rng, passage, n % 4)}\t{prose(rng, n)}"
            for n in range(30)
        ),
        *(prose(rng, 300, vocabulary=2) for _ in range(10)),
        *[
            passage,
            passage.upper(),
            passage.replace(" ", " \n"),
            "la " * 90,
            "tick tock " * 45,
            "tock tick " * 10,
        ],
        f"{prose(rng, 150_000, vocabulary=10**6)} {passage}",
    ]
    result = sorted(remove_repeated_spans(documents(spark, texts), k).collect())
    for row, text, expected in zip(
        result, texts, get_expected_retained_words(texts, k), strict=True
    ):
        assert split(row.text) == expected and row.n_removed == len(split(text)) - len(
            expected
        )
        assert row.n_removed or row.text == text
        assert [
            row.document[name] for name in CONFLICTING_COLUMNS
        ] == CONFLICTING_COLUMNS


def test_long_repeat_forms_one_span_unless_path_branches(spark):
    rng = Random(0)
    prefix = prose(rng, 30)
    suffix = prose(rng, 40)
    long_passage = prose(rng, 500)
    texts = [
        f"a {long_passage}",
        f"b c {long_passage} d",
        f"{prefix} {suffix}",
        f"{prefix} {suffix}",
        f"{prefix} e",
    ]
    expected = [
        (1, 2, 502, 0, 1),
        (3, 0, 30, 2, 0),
        (3, 11, 70, 2, 11),
        (4, 0, 30, 2, 0),
    ]
    assert_same_rows(repeated_spans(documents(spark, texts)), expected)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    def build_colliding_edges(k, chunks):
        """Give every edge the same hash. This runs on a worker, where `substrings._edges` is not patched."""
        edges = substrings._edges(k, chunks)
        edges = edges.set_column(3, "edge", pa.repeat(1, edges.num_rows))
        return edges.set_column(4, "successor", pa.repeat(0, edges.num_rows))

    monkeypatch.setattr(substrings, "_edges", build_colliding_edges)
    rng = Random(1)
    shared_passage = prose(rng, 20)
    texts = [f"{prose(rng, 30)} {shared_passage} {prose(rng, 30)}" for _ in range(2)]
    assert_same_rows(repeated_spans(documents(spark, texts)), [(1, 30, 50, 0, 30)])


def test_preserves_whitespace_of_retained_words(spark):
    deduplicated_df = remove_repeated_spans(
        documents(spark, ["a b c", "one\ntwo\n\na b  c three\tfour\n"]), k=3
    )
    assert sorted(deduplicated_df.collect())[1].text == "one\ntwo\n\nthree\tfour\n"


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = create_df(
        spark,
        "doc_id long, text string",
        [(None, "a b"), (5, "a b"), (5, "a b"), (5, None), (-7, "a b")],
    )
    assert_same_rows(
        remove_repeated_spans(docs_df, k=2).select("document.doc_id", "text"),
        [(-7, "a b"), (5, "")],
    )
    assert remove_repeated_spans(docs_df.limit(0)).isEmpty()
