"""Pipeline that turns raw documents into packed training sequences. Part of `stackroom.llm`.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. The first stage
drops null and empty texts. Later stages drop rows with a null id and deduplicate by id, keeping the row with the
maximum text value. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.llm.decontamination import drop_contaminated
from stackroom.llm.jaccard import JaccardConfig, drop_near_duplicates
from stackroom.llm.languages import filter_identified, train_language_model
from stackroom.llm.packing import SequenceLimits, pack_pieces
from stackroom.llm.pieces import split_documents, estimate_max_pieces
from stackroom.llm.queries import read_table
from stackroom.llm.substrings import remove_repeated_spans
from stackroom.llm.tokens import TokenEncoder
from stackroom.scratch import materialize, self_contained


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, using a model trained on the labelled documents."""
    return filter_identified(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity of at least 80% on 5-word shingles)."""
    return drop_near_duplicates(docs, JaccardConfig(shingle_words=5, percent=80))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of 20-word spans, keeping the first occurrence. Drop documents that lose all their words."""
    deduped_df = remove_repeated_spans(docs).filter(
        r"n_removed = 0 OR text RLIKE r'\S'"
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast("long"))
    return deduped_df.select(document.alias("document")).select("document.*")


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 2,048-token sequence."""
    limits = SequenceLimits()
    pieces = split_documents(docs, TokenEncoder(), limits.longest_piece)
    return pack_pieces(pieces, limits, estimate_max_pieces(docs, limits.longest_piece))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


@self_contained
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
