import re
from random import Random

import pytest
import xxhash

from stackroom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.rows import create_df


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


def get_shingles(text, k):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [" ".join(words[start : start + k]) for start in range(len(words) - k + 1)]


def simhash(shingles):
    weighted_hashes = [
        (xxhash.xxh64_intdigest(shingle.encode(), seed=42), len(shingle))
        for shingle in shingles
    ]
    totals = [
        sum(weight if bits >> bit & 1 else -weight for bits, weight in weighted_hashes)
        for bit in range(64)
    ]
    return sum(1 << bit for bit, total in enumerate(totals) if total > 0)


def find_best_window(text, item, config):
    """Find the text window that best matches the item by brute force, without indexing or pruning."""
    shingles = get_shingles(text, config.shingle_words)
    item_shingles = get_shingles(item, config.shingle_words)
    matches = []
    for start in range(
        max(len(shingles) - len(item_shingles), 0) + 1 if item_shingles else 0
    ):
        window = shingles[start : start + len(item_shingles)]
        similarity = len("".join({*window} & {*item_shingles})) / len(
            "".join({*window, *item_shingles})
        )
        if similarity >= config.threshold:
            matches.append(
                (
                    similarity,
                    (simhash(window) ^ simhash(item_shingles)).bit_count(),
                    start,
                )
            )
    matches_in_radius = [match for match in matches if match[1] <= config.radius]
    return min(
        matches_in_radius, key=lambda match: (-match[0], *match[1:]), default=None
    )


@pytest.mark.parametrize(
    ("matching", "broadcast_bytes"),
    [(MatchConfig(), 2**26), (MatchConfig(2, 9, 0.5), 0)],
)
def test_find_leaks_matches_brute_force(spark, matching, broadcast_bytes):
    rng = Random(broadcast_bytes)
    items = [
        prose(rng, n_words, vocabulary=60) for n_words in (3, 8, 14, 14, 30, 30, 55)
    ]
    leaked_texts = [
        apply_random_edits(rng, rng.choice(items[1:]), rng.randint(0, 4))
        for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *leaked_texts[:15],
        *(
            f"{prose(rng, rng.randint(0, 80), 60)} {text} {prose(rng, rng.randint(0, 9), 60)}"
            for text in leaked_texts
        ),
        " ".join(items * 2),
    ]
    items += [None, "", "one", items[4]]
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := find_best_window(text, item, matching))
    ]
    assert len({match[3] for match in expected}) > 5
    leaks_df = find_leaks(
        documents(spark, texts),
        benchmark(spark, enumerate(items)),
        matching,
        broadcast_bytes,
    )
    assert_same_rows(leaks_df, expected)


def test_flags_contamination_regardless_of_case_punctuation_and_length(spark):
    rng = Random(0)
    item = f"Où est {prose(rng, 20)}?"
    texts = [
        f"{prose(rng, 100_000)} {item}",
        item.upper().replace(" ", "!!\n"),
        prose(rng, 200),
        None,
    ]
    flags_df = flag_contaminated(
        documents(spark, texts), benchmark(spark, [(None, item), (None, item)])
    )
    assert_same_rows(
        flags_df,
        [(0, True, 1, 1.0), (1, True, 1, 1.0), (2, False, 0, 0.0), (3, False, 0, 0.0)],
    )


def test_drop_contaminated_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = [(None, "a b c"), (1, "a b c"), (2, "x"), (2, "x"), (3, None)]
    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", docs))
    items_df = benchmark(spark, [(0, "a b c")])
    clean_df = drop_contaminated(docs, items_df)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id"), [(2,), (3,)])
    assert drop_contaminated(docs, items_df.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), items_df).isEmpty()
