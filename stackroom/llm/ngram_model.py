"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

All n-grams in the training texts are counted, and the filter grows by about 13 bits per n-gram. A small filter is
broadcast. A larger one is queried by shuffling the lookup keys to its blocks, which yields the same scores: texts
are hashed into bundles, and each bundle sends one request of distinct keys per block and receives one byte per key.

Tokens are the words of a text, with ASCII letters lowercased, followed by an end token. The end token also serves
as the context for the first word of a text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.llm.batches import (
    Batches,
    concat_aranges,
    map_groups,
    map_slices,
    find_run_starts,
    stream_groups,
    flatten_utf8,
)
from stackroom.llm.bloom import (
    EMPTY_BLOCK,
    CountFilter,
    assign_blocks,
    build_block,
    levels_to_counts,
)
from stackroom.llm.corpus import select_document_texts
from stackroom.llm.fingerprints import combine, word_fingerprints
from stackroom.scratch import materialize, self_contained

FILTER_BROADCAST_BYTES = 128 * 2**20
TEXT_BYTES_PER_BLOCK = 4 * 2**20

_SLICE_BYTES = 2**21
_KEY_BYTES = 8
_END_TOKEN = np.uint64(1)
# Context count at which the interpolation weight against the next lower order reaches half of its maximum.
_HALF_CONFIDENCE_COUNT = 50
_MAX_CONFIDENCE = 0.7


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the filter `blocks`, their count and size, and the total and distinct training token counts."""

    order: int
    blocks: DataFrame
    n_blocks: int
    n_bytes: int
    tokens: int
    vocabulary: int


def train_ngram_model(
    documents: DataFrame,
    order: int = 2,
    text_bytes_per_block: int = TEXT_BYTES_PER_BLOCK,
) -> NgramModel:
    """Train a model by counting the n-grams of up to `order` tokens in `text`. Null text is treated as empty.

    Tasks pre-aggregate each slice of texts and emit one row of partial counts per block, so a frequent n-gram is
    shuffled once per slice rather than once per occurrence.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = documents.selectExpr("coalesce(CAST(text AS string), '') AS text")
    n_blocks = math.ceil(
        _total_text_bytes(texts) * max(order - 1, 1) / text_bytes_per_block
    )
    blocks = _build_filter_blocks(texts, order, n_blocks)
    totals = blocks.agg(
        F.sum(F.length("bits")), F.sum("tokens"), F.sum("vocabulary")
    ).first()
    return NgramModel(
        order,
        blocks.select("block", "bits"),
        n_blocks,
        *(total or 0 for total in totals),
    )


@self_contained
def score_texts(
    documents: DataFrame,
    model: NgramModel,
    broadcast_bytes: int = FILTER_BROADCAST_BYTES,
    bundle_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Return `n_tokens` and `score`, the log10 probability of the whole text, for each `doc_id`.

    A token's probability starts from its add-one smoothed unigram estimate and is interpolated with its relative
    frequency in successively longer contexts, giving more weight to more frequent contexts. Every score is therefore
    finite, even for a model trained on an empty corpus. Null text is treated as empty. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the greatest text. Scores do not depend on
    `broadcast_bytes` or `bundle_bytes`.
    """
    texts = select_document_texts(documents)
    schema = "doc_id long, n_tokens long, score double"
    score = partial(_score_slice, model.order, model.tokens + model.vocabulary + 1)
    if model.n_bytes > broadcast_bytes:
        n_bundles = math.ceil(_total_text_bytes(texts) / bundle_bytes)
        bundled_texts = texts.withColumn(
            "bundle", F.pmod(F.xxhash64("doc_id"), F.lit(n_bundles))
        )
        texts_and_levels = bundled_texts.unionByName(
            materialize(_lookup_levels_distributed(bundled_texts, model)),
            allowMissingColumns=True,
        )
        return map_groups(
            texts_and_levels, ["bundle"], partial(_score_bundle, score), schema
        )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(_collect_filter(model))
    return map_slices(
        texts, lambda batch: score(broadcast_filter.value.counts, batch), schema
    )


@self_contained
def _build_filter_blocks(texts: DataFrame, order: int, n_blocks: int) -> DataFrame:
    count_ngrams = partial(_count_slice, order, n_blocks)
    partial_counts = map_slices(
        texts,
        count_ngrams,
        "block long, keys binary, counts binary",
        slice_bytes=_SLICE_BYTES,
    )
    schema = "block long, bits binary, tokens long, vocabulary long"
    return map_groups(
        partial_counts,
        ["block"],
        _build_filter_block,
        schema,
        shrink=_merge_partial_counts,
    )


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1


def _collect_filter(model: NgramModel) -> CountFilter:
    blocks = [EMPTY_BLOCK] * model.n_blocks
    for block_id, bits in model.blocks.toLocalIterator():
        blocks[block_id] = bits
    return CountFilter.of_blocks(blocks)


def _lookup_levels_distributed(
    bundled_texts: DataFrame, model: NgramModel
) -> DataFrame:
    """Return the `levels` of the distinct keys for each `bundle` and `block`, in ascending key order."""
    build_requests = partial(_build_lookup_requests, model.order, model.n_blocks)
    requests = map_groups(
        bundled_texts,
        ["bundle"],
        build_requests,
        "bundle long, block long, keys binary",
    )
    requests_and_blocks = requests.unionByName(model.blocks, allowMissingColumns=True)
    bits_first = [F.isnull("bits")]
    return stream_groups(
        requests_and_blocks,
        ["block"],
        _probe_filter_block,
        "bundle long, block long, levels binary",
        bits_first,
    )


def _ngram_keys(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token (one row per length) and each token's position in its text.

    Position 0 holds the end token that precedes the first word. Only unigram keys are odd.
    """
    word_hashes, n_words = word_fingerprints(pc.ascii_lower(texts))
    positions = concat_aranges(n_words + 2)
    keys = np.full((order, len(positions)), _END_TOKEN)
    keys[0, (positions > 0) & (np.roll(positions, -1) > 0)] = word_hashes | _END_TOKEN
    for context_len in range(1, order):
        keys[context_len] = (
            combine(np.roll(keys[context_len - 1], 1), keys[0]) & ~_END_TOKEN
        )
        keys[context_len, positions < context_len] = _END_TOKEN
    return keys, positions


def _partition_keys_by_block(
    keys: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, list[slice]]:
    """Return the block ids and each block's slice of `keys`, which must be sorted in ascending order."""
    block_ids = assign_blocks(keys, n_blocks)
    starts = find_run_starts(block_ids)
    return block_ids[starts], [
        slice(*bounds) for bounds in pairwise([*starts, len(keys)])
    ]


def _count_slice(order: int, n_blocks: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    keys, positions = _ngram_keys(order, texts["text"])
    keys, counts = np.unique(
        keys[positions >= np.maximum(np.arange(order), 1)[:, None]], return_counts=True
    )
    block_ids, block_slices = _partition_keys_by_block(keys, n_blocks)
    columns = {
        "block": block_ids,
        "keys": [keys[block_slice].tobytes() for block_slice in block_slices],
        "counts": [counts[block_slice].tobytes() for block_slice in block_slices],
    }
    return pa.record_batch(columns)


def _merge_partial_counts(packets: pa.RecordBatch) -> pa.RecordBatch:
    keys, inverse_indices = np.unique(
        np.frombuffer(b"".join(packets["keys"].to_pylist()), np.uint64),
        return_inverse=True,
    )
    counts = np.bincount(
        inverse_indices,
        np.frombuffer(b"".join(packets["counts"].to_pylist()), np.int64),
    ).astype(np.int64)
    return pa.record_batch(
        [packets["block"][:1], [keys.tobytes()], [counts.tobytes()]],
        schema=packets.schema,
    )


def _build_filter_block(packets: pa.RecordBatch) -> pa.RecordBatch:
    [merged] = _merge_partial_counts(packets).to_pylist()
    keys = np.frombuffer(merged["keys"], np.uint64)
    counts = np.frombuffer(merged["counts"], np.int64)
    is_unigram = keys & _END_TOKEN == _END_TOKEN
    columns = {
        "block": packets["block"][:1],
        "bits": [build_block(keys, counts)],
        "tokens": [int(counts[is_unigram].sum())],
        "vocabulary": [int(is_unigram.sum())],
    }
    return pa.record_batch(columns)


def _build_lookup_requests(
    order: int, n_blocks: int, bundle: pa.RecordBatch
) -> pa.RecordBatch:
    keys = np.sort(_ngram_keys(order, bundle["text"])[0], axis=None)
    keys = keys[find_run_starts(keys)]
    block_ids, block_slices = _partition_keys_by_block(keys, n_blocks)
    bundle_ids = np.full(len(block_ids), bundle["bundle"][0].as_py())
    return pa.record_batch(
        {
            "bundle": bundle_ids,
            "block": block_ids,
            "keys": [keys[block_slice].tobytes() for block_slice in block_slices],
        }
    )


def _probe_filter_block(meeting: Batches) -> Batches:
    """Probe one filter block for each lookup request. A block with no training keys has no `bits` row."""
    block_filter = CountFilter.of_blocks([EMPTY_BLOCK])
    for batch in meeting:
        if bits := batch["bits"][0].as_py():
            block_filter = CountFilter.of_blocks([bits])
            batch = batch.slice(1)
        key_buffer, offsets = flatten_utf8(batch["keys"])
        levels = block_filter.levels(key_buffer.view(np.uint64))
        responses = pa.array(
            [
                levels[start:stop].tobytes()
                for start, stop in pairwise(offsets // _KEY_BYTES)
            ],
            "binary",
        )
        yield batch.select(["bundle", "block"]).append_column("levels", responses)


def _score_bundle(
    score: Callable[..., pa.RecordBatch], bundle: pa.RecordBatch
) -> pa.RecordBatch:
    """Score a bundle's texts using its lookup responses.

    Blocks are range-partitioned by key, so responses sorted by block align with the bundle's sorted distinct keys.
    """
    responses = bundle.select(["block", "levels"]).drop_null().sort_by("block")

    def lookup_counts(distinct_keys: np.ndarray) -> np.ndarray:
        counts = np.empty(len(distinct_keys))
        counts[np.argsort(distinct_keys)] = levels_to_counts(
            flatten_utf8(responses["levels"])[0]
        )
        return counts

    return score(lookup_counts, bundle.select(["doc_id", "text"]).drop_null())


def _score_slice(
    order: int,
    denominator: int,
    counts_of: Callable[[np.ndarray], np.ndarray],
    texts: pa.RecordBatch,
) -> pa.RecordBatch:
    keys, positions = _ngram_keys(order, texts["text"])
    encoded_keys = pc.dictionary_encode(keys.ravel())
    counts = counts_of(encoded_keys.dictionary.to_numpy())[
        encoded_keys.indices.to_numpy()
    ].reshape(keys.shape)
    probabilities = np.minimum((counts[0] + 1) / denominator, 1)
    for context_len in range(1, order):
        context_counts = np.where(
            positions >= context_len, np.roll(counts[context_len - 1], 1), 0
        )
        # An n-gram cannot be more frequent than its prefix or suffix, so capping it removes many false positives.
        counts[context_len] = np.minimum(
            counts[context_len], np.minimum(context_counts, counts[context_len - 1])
        )
        weight_per_count = _MAX_CONFIDENCE / (context_counts + _HALF_CONFIDENCE_COUNT)
        probabilities = (
            weight_per_count * counts[context_len]
            + (1 - weight_per_count * context_counts) * probabilities
        )
    starts = np.flatnonzero(positions == 0)
    columns = {
        "doc_id": texts["doc_id"],
        "n_tokens": np.diff(starts, append=len(positions)) - 1,
        "score": np.add.reduceat(
            np.where(positions > 0, np.log10(probabilities), 0), starts
        ),
    }
    return pa.record_batch(columns)
