"""Tests for the corpus queries, run against the sample tables."""

import html
import os
import re
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from stackroom.llm import crosscheck, queries
from tests.comparison import assert_same_rows

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder"
)


@pytest.fixture(scope="module")
def table(spark, medium_archive):
    return lambda name: {
        row[0]: row for row in queries.read_table(spark, medium_archive, name).collect()
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.warc_round_trip, crosscheck.WARC_ROUND_TRIP_SQL),
        (queries.repeated_passages, crosscheck.REPEATED_PASSAGES_SQL),
        (queries.shingle_duplicates, crosscheck.SHINGLE_DUPLICATES_SQL),
    ],
    ids=["archives", "passages", "shingles"],
)
def test_results_match_reference_sql(spark, medium_archive, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{medium_archive}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(sql)
        result_df = query(spark, medium_archive)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_language_id_is_accurate_on_held_out_documents(spark, medium_archive, table):
    documents = table("documents")
    predictions = queries.document_languages(spark, medium_archive).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(documents) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert sum(
        row.lang_pred == documents[row.doc_id].lang for row in held_out
    ) >= 0.98 * len(held_out)


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_archive, table
):
    benchmark_items = [row.text.lower() for row in table("benchmark").values()]
    expected = [
        (doc_id, any(item in row.text.lower() for item in benchmark_items))
        for doc_id, row in table("documents").items()
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, medium_archive).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_extracts_full_article_text(spark, medium_archive, table):
    def extract_article(page_html):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search(r"(?s)<article>(.*)</article>", page_html).group(1),
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page_id, row.url, extract_article(row.html), len(extract_article(row.html)))
        for page_id, row in table("pages").items()
    ]
    assert_same_rows(queries.page_articles(spark, medium_archive), expected)


def test_bigram_model_outperforms_baseline_on_held_out_documents(spark, medium_archive):
    scores = queries.language_model_scores(spark, medium_archive).toPandas()
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_shards_report_document_size_and_checksum(spark, medium_archive, table):
    result = queries.mixture_shards(spark, medium_archive).collect()
    texts = {doc_id: row.text.encode() for doc_id, row in table("documents").items()}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in result], expected)
    shard_sizes = Counter(row.shard for row in result)
    assert (
        set(shard_sizes) == set(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


@needs_tokenizer
def test_documents_are_packed_with_little_padding(spark, medium_archive):
    sequences = queries.packed_documents(spark, medium_archive).groupBy("sequence_id")
    stats = sequences.agg(
        F.sum("length").alias("tokens"), F.expr("max(offset + length) AS end")
    ).toPandas()
    assert (
        (stats.tokens == stats.end).all()
        and stats.tokens.max() == 2048
        and stats.tokens.mean() > 0.99 * 2048
    )


@needs_tokenizer
def test_packed_conversations_respect_sequence_limits(spark, medium_archive, table):
    pieces = queries.packed_conversations(spark, medium_archive).toPandas()
    sequences = pieces.groupby("sequence_id")
    limits = queries.INSTRUCTION_LIMITS
    assert (
        set(pieces.conv_id) == set(table("conversations"))
        and pieces.sequence_id.notna().all()
    )
    assert (
        sequences.length.sum().max() <= limits.tokens
        and sequences.size().max() <= limits.segments
    )
    assert sequences.loss_tokens.sum().max() <= limits.loss_tokens
