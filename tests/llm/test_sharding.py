from collections import Counter
from random import Random

import pytest

from stackroom.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tests.rows import create_df

SCHEMA = "doc_id long, source string"


@pytest.fixture(scope="module")
def sources():
    return Random(0).choices(
        ["hot", "warm", "", None, "rare"], [60, 25, 8, 6, 1], k=2003
    )


def test_shards_are_contiguous_ranges_ordered_by_fractional_rank(spark, sources):
    docs_df = with_conflicting_columns(create_df(spark, SCHEMA, enumerate(sources)))
    hashes = dict(docs_df.selectExpr("doc_id", "xxhash64(3, doc_id)").collect())
    source_counts = Counter(sources)
    ranks = Counter()
    fractional_ranks = {}
    for doc_id in sorted(hashes, key=hashes.get):
        ranks[sources[doc_id]] += 1
        fractional_ranks[doc_id] = (ranks[sources[doc_id]] - 0.5) / source_counts[
            sources[doc_id]
        ]

    assignments = (
        assign_shards(docs_df.repartition(5), shards=7, seed=3)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.doc_id for row in assignments] == sorted(
        hashes, key=lambda doc_id: (fractional_ranks[doc_id], hashes[doc_id])
    )
    for shard in range(7):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert len(shard_rows) in (286, 287) and [
            row.slot for row in shard_rows
        ] == list(range(len(shard_rows)))
        shard_source_counts = Counter(sources[row.doc_id] for row in shard_rows)
        assert all(
            abs(shard_source_counts[source] - count / 7) < 2
            for source, count in source_counts.items()
        )


def test_shard_assignment_is_independent_of_partitioning(spark, sources, configure):
    docs_df = create_df(spark, SCHEMA, enumerate(sources))
    expected = assign_shards(docs_df, 7).collect()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(assign_shards(docs_df.repartition(4), 7), expected)


def test_handles_null_ids_duplicate_ids_and_small_or_empty_input(spark):
    docs_df = create_df(
        spark, SCHEMA, [(None, "a"), (1, "a"), (1, "a"), (1, None), (2, None)]
    )
    assignments = assign_shards(docs_df, 24).collect()
    assert (
        sorted((row.doc_id, row.slot) for row in assignments) == [(1, 0), (2, 0)]
        and assignments[0].shard != assignments[1].shard
    )
    assert assign_shards(docs_df.limit(0), 24).isEmpty()


def test_written_shards_contain_documents_in_slot_order(spark, tmp_path):
    texts = [None, "", "long " * 200_000, *["same"] * 20]
    docs_df = create_df(
        spark,
        f"{SCHEMA}, text string",
        [(n, f"s{n % 3}", text) for n, text in enumerate(texts)],
    )
    write_shards(with_conflicting_columns(docs_df), str(tmp_path / "shards"), shards=4)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(docs_df.columns), docs_df
    )
    assert [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards/shard=0")).collect()
    ] == list(range(6))
