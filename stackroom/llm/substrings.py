"""Deduplicate repeated passages by compacting the corpus's de Bruijn graph.

Every window of `k` words is an edge from its first `k - 1` words to its last `k - 1`. A repeated passage is a
path of repeated edges, and all edges of a non-branching path occur in the same passages. Each such path is
therefore compared once, as a whole, instead of window by window:

1. Identical windows have the same minimizer. Only the spans of text around a repeated minimizer can contain a
   repeated edge, so only their edges are shuffled.
2. Edges are counted and joined to their successors to find the first and last edge of each path.
3. These endpoints are joined back to their source positions, where each path start is followed by its end.
4. The words at those positions are compared by SHA-256, so an edge fingerprint collision cannot remove text.

Hot keys, such as a passage in a third of the corpus, only go through partial aggregations and splittable joins.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackroom.llm.batches import concat_aranges, map_slices, find_run_starts
from stackroom.llm.corpus import (
    evaluate_once,
    filter_by_ids,
    deduplicate_by_id,
    select_document_texts,
    split_words,
)
from stackroom.llm.fingerprints import sliding_reduce, word_fingerprints
from stackroom.operators.joins import skew_join
from stackroom.scratch import materialize, self_contained

WINDOW_WORDS = 20

_MINIMIZER_WORDS = 8
_NO_SUCCESSOR = 0
_LOW_32_MASK = np.uint64(2**32 - 1)
_SPAN_KEYS = ["doc_id", "offset"]


@self_contained
def repeated_spans(documents: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Find spans of `k` or more words that also occur in a document with a lower `doc_id` or earlier in the same text.

    Returns `doc_id`, word positions `start` and `stop` (exclusive), and the first occurrence of the same words as
    `source_doc_id` and `source_start`. Together the spans cover exactly the windows that have an earlier occurrence.

    Words are compared without normalization. Null, empty and short texts have no spans. Rows with a null id are
    ignored, and duplicate ids are resolved by keeping the greatest text.
    """
    if k < 1:
        raise ValueError("a window needs at least one word")
    texts = select_document_texts(documents)
    ranges = materialize(_find_candidate_ranges(texts, k))
    spans = materialize(_extract_spans(texts, ranges, k))
    edges = map_slices(
        spans,
        partial(_edges, k),
        "doc_id long, offset int, at int, edge long, successor long",
    )
    endpoints = materialize(_find_path_endpoints(materialize(_repeated_edges(edges))))
    paths = materialize(
        _hash_path_occurrences(
            spans, skew_join(edges.drop("successor"), endpoints, "edge"), k
        )
    )
    sources = paths.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("source")
    )
    duplicates = skew_join(paths, sources, "digest").filter(
        F.struct("doc_id", "start") != F.col("source")
    )
    columns = [
        "doc_id",
        "start",
        "stop",
        "source.doc_id AS source_doc_id",
        "source.start AS source_start",
    ]
    return duplicates.selectExpr(*columns)


def remove_repeated_spans(documents: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Remove the words covered by `repeated_spans` from each text.

    Returns each `document` as a struct of all its columns, its remaining `text` and the word count `n_removed`.
    Retained words keep their trailing whitespace. Texts with nothing to remove, including nulls, are unchanged.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the row with the greatest text.
    """
    documents = deduplicate_by_id(documents)
    spans = (
        repeated_spans(documents, k)
        .groupBy("doc_id")
        .agg(_collect_sorted("start", "starts"), _collect_sorted("stop", "stops"))
    )
    joined = documents.select("doc_id", "text", F.struct("*").alias("document")).join(
        spans, "doc_id", "left"
    )
    # Spans may overlap but are never nested, so only the words between one span's stop and the next start are kept.
    gap_starts = F.array_prepend("stops", 0)
    gap_lengths = F.zip_with(
        gap_starts, "starts", lambda start, stop: F.greatest(stop - start, F.lit(0))
    )
    n_removed = F.array_max("stops") - F.aggregate(
        gap_lengths, F.lit(0), lambda acc, length: acc + length
    )

    def join_retained_words(words: Column) -> Column:
        def slice_gap(start: Column, stop: Column) -> Column:
            return F.slice(
                words,
                start + 1,
                F.greatest(F.coalesce(stop, F.size(words)) - start, F.lit(0)),
            )

        return F.array_join(F.flatten(F.zip_with(gap_starts, "starts", slice_gap)), "")

    text = F.col("document.text")
    remaining_text = evaluate_once(
        F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), join_retained_words
    )
    return joined.select(
        "document",
        F.when(F.col("starts").isNull(), text).otherwise(remaining_text).alias("text"),
        F.zeroifnull(n_removed).cast("long").alias("n_removed"),
    )


def _find_candidate_ranges(texts: DataFrame, k: int) -> DataFrame:
    """Return, per document, the `starts` and `stops` of the window ranges whose minimizer occurs more than once."""
    runs = map_slices(
        texts,
        partial(_minimizer_runs, k),
        "doc_id long, start int, stop int, minimizer long",
    )
    repeated = runs.groupBy("minimizer").count().filter("count > 1").select("minimizer")
    candidates = skew_join(runs, repeated, "minimizer", "semi")
    ranges = candidates.groupBy("doc_id").agg(
        _collect_sorted("start", "starts"), _collect_sorted("stop", "stops")
    )
    return ranges.selectExpr(
        "doc_id",
        "array_except(starts, stops) AS starts",
        "array_except(stops, starts) AS stops",
    )


def _extract_spans(texts: DataFrame, ranges: DataFrame, k: int) -> DataFrame:
    """Extract the `text` of each window range, with the `offset` of its first word in the document."""
    candidates = filter_by_ids(texts, ranges.select("doc_id")).join(ranges, "doc_id")
    spans = candidates.select(
        "doc_id",
        F.inline(_extract_passages(split_words("text"), k)).alias(
            "offset", "stop", "words"
        ),
    )
    return spans.select(*_SPAN_KEYS, F.col("words").alias("text"))


def _repeated_edges(edges: DataFrame) -> DataFrame:
    """Return each repeated `edge` with its `count`, and its `successor` if all occurrences have the same one."""
    successor = F.when(
        F.min("successor") == F.max("successor"), F.min("successor")
    ).otherwise(_NO_SUCCESSOR)
    return (
        edges.groupBy("edge")
        .agg(F.count("*").alias("count"), successor.alias("successor"))
        .filter("count > 1")
    )


def _find_path_endpoints(repeated_edges: DataFrame) -> DataFrame:
    """Find the first and last `edge` of every non-branching path. `closes` is true for the last.

    If an edge's only successor has the same count, it has no other predecessor, so both are on the same path.
    """
    has_successor = F.col("successor") != _NO_SUCCESSOR
    incoming = repeated_edges.filter(has_successor).selectExpr(
        "edge AS before", "successor AS edge", "count"
    )
    joined = incoming.join(
        repeated_edges.selectExpr("edge", "count", "edge AS after"),
        ["edge", "count"],
        "full",
    )
    unmatched = joined.filter("before IS NULL OR after IS NULL")
    endpoints = unmatched.selectExpr(
        "coalesce(before, after) AS edge", "after IS NULL AS closes"
    )
    return endpoints.unionByName(
        repeated_edges.filter(~has_successor).selectExpr("edge", "true AS closes")
    )


def _hash_path_occurrences(
    stretches: DataFrame, endpoint_positions: DataFrame, k: int
) -> DataFrame:
    """Return each occurrence of a path with the SHA-256 `digest` of the words it covers."""
    position = F.col("at")
    is_path_end = F.col("closes")
    ranges = endpoint_positions.groupBy(*_SPAN_KEYS).agg(
        _collect_sorted(F.when(~is_path_end, position), "starts"),
        _collect_sorted(F.when(is_path_end, position + 1), "stops"),
    )
    paths = stretches.join(ranges, _SPAN_KEYS).select(
        *_SPAN_KEYS, F.inline(_extract_passages(F.split("text", " "), k))
    )
    return paths.selectExpr(
        "doc_id",
        "offset + start AS start",
        "offset + stop AS stop",
        "unhex(sha2(words, 256)) AS digest",
    )


def _extract_passages(words: Column, k: int) -> Column:
    """Build a struct of `start`, `stop` and `words` for each window range in `starts` and `stops`."""

    def build_passage(all_words: Column, start: Column, stop: Column) -> Column:
        passage_text = F.array_join(F.slice(all_words, start + 1, stop - start), " ")
        return F.struct(
            start.alias("start"), stop.alias("stop"), passage_text.alias("words")
        )

    return evaluate_once(
        words,
        lambda all_words: F.zip_with(
            "starts",
            "stops",
            lambda start, stop: build_passage(all_words, start, stop + k - 1),
        ),
    )


def _collect_sorted(value: Column | str, name: str) -> Column:
    return F.sort_array(F.collect_list(value)).alias(name)


def _window_positions(
    n_words: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's row index, position in its text, and position in the batch's flattened word array."""
    n_windows = np.maximum(n_words - k + 1, 0)
    rows = np.repeat(np.arange(len(n_words)), n_windows)
    positions = concat_aranges(n_windows)
    return (
        rows,
        positions.astype(np.int32),
        (np.cumsum(n_words) - n_words)[rows] + positions,
    )


def _minimizer_runs(k: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    """Find runs of windows that share a minimizer: the leftmost n-gram with the smallest fingerprint."""
    words, n_words = word_fingerprints(texts["text"])
    rows, positions, flat_positions = _window_positions(n_words, k)
    ngram_size = min(_MINIMIZER_WORDS, k)
    ngrams = sliding_reduce(words, ngram_size)
    sort_keys = (ngrams & ~_LOW_32_MASK) | np.arange(len(ngrams), dtype=np.uint64)
    min_indices = (
        sliding_reduce(sort_keys, k - ngram_size + 1, np.minimum)[flat_positions]
        & _LOW_32_MASK
    ).view(np.int64)
    run_starts = find_run_starts(min_indices)
    columns = {
        "doc_id": texts["doc_id"].to_numpy()[rows[run_starts]],
        "start": positions[run_starts],
        "stop": positions[run_starts]
        + np.diff(run_starts, append=len(min_indices)).astype(np.int32),
        "minimizer": ngrams[min_indices[run_starts]].view(np.int64),
    }
    return pa.record_batch(columns)


def _edges(k: int, stretches: pa.RecordBatch) -> pa.RecordBatch:
    words, n_words = word_fingerprints(stretches["text"])
    rows, positions, flat_positions = _window_positions(n_words, k)
    edges = sliding_reduce(words, k)[flat_positions].view(np.int64)
    successors = np.where(
        positions < n_words[rows] - k, np.roll(edges, -1), _NO_SUCCESSOR
    )
    key_columns = {name: stretches[name].to_numpy()[rows] for name in _SPAN_KEYS}
    return pa.record_batch(
        {**key_columns, "at": positions, "edge": edges, "successor": successors}
    )
