"""Unigram model with exact counts and add-one smoothing, used as a baseline for language model scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.llm.batches import map_slices
from stackroom.llm.corpus import select_document_texts
from stackroom.llm.fingerprints import word_fingerprints
from stackroom.operators.joins import skew_join
from stackroom.scratch import materialize, self_contained

MAX_COMMON_TOKENS = 2**21

_END_TOKEN = 0


@self_contained
def unigram_scores(
    documents: DataFrame, training: DataFrame, most_common: int = MAX_COMMON_TOKENS
) -> DataFrame:
    """Return each `doc_id` with its in-vocabulary token count `n_known`, total `train_tokens` and log10 `base_score`.

    Tokens are the ASCII-lowercased words plus one end token. Null text is treated as empty. In both inputs, rows
    with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.

    Fewer than `most_common` tokens can have a relative frequency above `1 / most_common`. Their counts are
    broadcast, so only occurrences of the remaining rare tokens are shuffled.
    """
    counts = materialize(_tokenize_documents(training).groupBy("token").count())
    total_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    is_common = F.col("count") > total_tokens // most_common
    with_common_counts = _tokenize_documents(documents).join(
        F.broadcast(counts.filter(is_common)), "token", "left"
    )
    # Aggregate all of a document's common tokens into one row, under a join key that matches no rare token.
    join_key = F.when(F.col("count").isNull(), F.col("token")).otherwise(
        F.xxhash64("doc_id")
    )
    aggregated = with_common_counts.groupBy("doc_id", join_key.alias("token")).agg(
        F.count("count").alias("common"),
        F.count("*").alias("times"),
        F.sum(F.log1p("count")).alias("common_log"),
    )
    with_all_counts = skew_join(aggregated, counts.filter(~is_common), "token", "left")
    log_counts = F.coalesce(
        "common_log", F.col("times") * F.log1p("count"), F.lit(0)
    ) / math.log(10)
    return with_all_counts.groupBy("doc_id").agg(
        F.sum(F.nvl2("count", "times", "common")).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        F.sum(
            log_counts - F.col("times") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    return map_slices(
        select_document_texts(documents), _tokenize_slice, "doc_id long, token long"
    )


def _tokenize_slice(texts: pa.RecordBatch) -> pa.RecordBatch:
    words, n_words = word_fingerprints(pc.ascii_lower(texts["text"]))
    tokens = np.insert(words.view(np.int64), np.cumsum(n_words), _END_TOKEN)
    return pa.record_batch(
        {"doc_id": np.repeat(texts["doc_id"].to_numpy(), n_words + 1), "token": tokens}
    )
