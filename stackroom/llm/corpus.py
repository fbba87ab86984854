"""Shared Spark helpers for corpus operators: deduplication by id, word splitting and lookup joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackroom.operators.joins import skew_join

BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_ID = 32


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", by: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `by` value for each id.

    Ids are checked for duplicates first, so full rows are not shuffled when the ids are already unique.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    window = Window.partitionBy(key).orderBy(
        F.desc_nulls_last(by), F.struct("*").cast("string")
    )
    ranked = df.select(
        F.struct("*").alias("row"), F.row_number().over(window).alias("rank")
    )
    return ranked.filter("rank = 1").select("row.*")


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated with `deduplicate_by_id`. Null text becomes an empty string."""
    texts = documents.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "coalesce(CAST(text AS string), '') AS text"
    )
    return deduplicate_by_id(texts)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once where Spark would recompute it per array element."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    lookup_bytes: int,
    broadcast_limit: int,
    how: str = "inner",
) -> DataFrame:
    """Broadcast `lookup` if its measured size is within `broadcast_limit`; otherwise shuffle so hot keys can be split."""
    return (
        df.join(F.broadcast(lookup), on, how)
        if lookup_bytes <= broadcast_limit
        else skew_join(df, lookup, on, how)
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Semi or anti join with one materialized id column, broadcast when small enough to avoid shuffling wide rows."""
    can_broadcast = ids.count() * _BYTES_PER_ID <= BROADCAST_BYTES
    lookup = ids.toDF("_id")
    return df.join(
        F.broadcast(lookup) if can_broadcast else lookup,
        df[ids.columns[0]] == lookup["_id"],
        how,
    )
