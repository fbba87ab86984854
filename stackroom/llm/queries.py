"""Queries that run each corpus operator with its production parameters over a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html), `embeddings`
(vec_id, embedding, label), `benchmark` (item_id, text) and `conversations` (conv_id, turn, role, text). For
operators with large outputs, the query reports sizes and digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.llm import warc
from stackroom.llm.block_examples import generate_example_pages
from stackroom.llm.corpus import select_document_texts, split_words
from stackroom.llm.decontamination import flag_contaminated
from stackroom.llm.jaccard import JaccardConfig, jaccard_classes
from stackroom.llm.languages import predict_language, train_language_model
from stackroom.llm.lattice import cosine_classes
from stackroom.llm.main_text import extract_main_text, train_block_tree
from stackroom.llm.ngram_model import score_texts, train_ngram_model
from stackroom.llm.packing import SequenceLimits, pack_pieces
from stackroom.llm.pieces import (
    conversation_pieces,
    split_documents,
    estimate_max_pieces,
)
from stackroom.llm.sharding import assign_shards
from stackroom.llm.substrings import remove_repeated_spans
from stackroom.llm.tokens import TokenEncoder
from stackroom.llm.unigrams import unigram_scores
from stackroom.scratch import intermediate_path, self_contained

SHARDS = 24
INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@self_contained
def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back with the fault-tolerant reader, and report payload sizes and digests."""
    archive_path = intermediate_path(spark)
    warc.write_pages(read_table(spark, data_dir, "pages"), archive_path)
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        warc.extract_captures(warc.scan_archives(spark, archive_path))
        .withColumns(payload_stats)
        .drop("payload")
    )
    return warc.resolve_revisits(records, *payload_stats).select(
        "page_id", *payload_stats, "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    documents = read_table(spark, data_dir, "documents")
    limits = SequenceLimits()
    pieces = split_documents(documents, TokenEncoder(), limits.longest_piece)
    packed = pack_pieces(
        _with_checksum(pieces),
        limits,
        estimate_max_pieces(documents, limits.longest_piece),
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


@self_contained
def packed_conversations(
    spark: SparkSession, data_dir: str, limits: SequenceLimits = INSTRUCTION_LIMITS
) -> DataFrame:
    """Pack conversations under token, segment and loss token limits and return each piece's sequence and offset."""
    pieces = conversation_pieces(
        read_table(spark, data_dir, "conversations"),
        TokenEncoder(),
        limits.longest_piece,
    )
    return pack_pieces(_with_checksum(pieces), limits)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that also occur earlier, and report word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    with_words = deduplicated.select(
        "document.doc_id",
        "n_removed",
        split_words(F.coalesce("text", F.lit(""))).alias("words"),
    )
    return with_words.selectExpr(
        "doc_id",
        "size(words) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(words, ' '), 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one fifth of the documents held out from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(folds=5, fold=0)
    )
    prediction = predict_language(
        spark, train_language_model(documents.filter("NOT held_out"))
    )
    return documents.withColumn("verdict", prediction).selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "verdict.ambiguous",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and cosine similarity of at least 0.98, and flag one to keep per cluster."""
    clusters = cosine_classes(read_table(spark, data_dir, "embeddings"), threshold=0.98)
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards with equal row counts, stratified by source."""
    documents = read_table(spark, data_dir, "documents")
    metrics = [
        "octet_length(text) + 8L AS size",
        "crc32(CAST(text AS binary)) AS text_crc32",
        "'rows' AS law",
    ]
    sharded = (
        select_document_texts(documents)
        .selectExpr("doc_id", *metrics)
        .join(assign_shards(documents, SHARDS), "doc_id")
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_block_tree(generate_example_pages(spark)),
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


@self_contained
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model and a unigram baseline, both trained with one seventh held out."""
    documents = select_document_texts(read_table(spark, data_dir, "documents"))
    held_out = _is_held_out(folds=7, fold=2)
    train_df = documents.filter(~held_out)
    scores = score_texts(documents, train_ngram_model(train_df)).join(
        unigram_scores(documents, train_df), "doc_id"
    )
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of at least 85%."""
    return jaccard_classes(
        read_table(spark, data_dir, "documents"),
        JaccardConfig(shingle_words=4, percent=85),
    )


def _is_held_out(folds: int, fold: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    ).alias("held_out")


def _with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "loss_mask")
