"""Pack pieces into training sequences subject to three limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each sequence is filled greedily
with the piece that fits and whose demand vector best aligns with the remaining capacity. A sequence that has used
much of its loss budget therefore favours long prompts with short answers, and vice versa.

Pieces are hash-partitioned into pools of a few thousand, which are packed independently.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.llm.batches import map_groups
from stackroom.llm.pieces import concat_token_aggs

PIECES_PER_POOL = 3000

_POOL_SHIFT = 24


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one training sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be positive")

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that is guaranteed to fit, regardless of loss mask."""
        return min(self.tokens, self.loss_tokens)


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    max_rows: int | None = None,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous, zero-based `offset`, using its `length` and `loss_tokens`.

    Existing `sequence_id` and `offset` columns are replaced, and all others pass through the single shuffle. Ties
    are broken by row hash, so the result is independent of input order. Duplicate rows are each packed. A row with
    a null or negative demand, or one that exceeds a limit on its own, gets a null `sequence_id`.

    The input is counted to size the pools. If it is expensive to recompute, pass an upper bound as `max_rows`.
    """
    df = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    n_pools = max(
        math.ceil((df.count() if max_rows is None else max_rows) / pool_pieces), 1
    )
    pooled = df.withColumn("lot", F.xxhash64("piece")).withColumn(
        "pool", F.pmod("lot", F.lit(n_pools))
    )
    schema = f"{df.schema.toNullable().toDDL()}, sequence_id long, offset long"
    return map_groups(pooled, ["pool"], partial(_pack_pool, limits), schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`.

    Each row has `length`, `loss_tokens`, `ids`, `loss_mask`, and `segment_starts` for building attention masks.
    """
    starts = F.sort_array(F.collect_list("offset")).alias("segment_starts")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(*concat_token_aggs("offset"), starts)
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin of each item (a column of `demands`) and its offset in that bin along the first dimension.

    An item that fits no bin gets bin -1.
    """
    bins = np.full(demands.shape[1], -1)
    offsets = np.zeros(demands.shape[1], np.int64)
    is_pending = ((demands >= 0) & (demands <= capacity[:, None])).all(axis=0)
    normalized = demands / capacity[:, None]
    # Weight each dimension by its total demand.
    weighted = normalized * (normalized[:, is_pending].sum(axis=1) / capacity)[:, None]
    bin_id = 0
    while is_pending.any():
        remaining = capacity
        candidates = np.flatnonzero(is_pending)
        while len(candidates):
            best = candidates[(remaining @ weighted.take(candidates, axis=1)).argmax()]
            bins[best], offsets[best], is_pending[best] = (
                bin_id,
                capacity[0] - remaining[0],
                False,
            )
            remaining = remaining - demands[:, best]
            candidates = candidates[
                is_pending[candidates]
                & (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
            ]
        bin_id += 1
    return bins, offsets


def _pack_pool(limits: SequenceLimits, pool: pa.RecordBatch) -> pa.RecordBatch:
    pieces = pool.sort_by("lot")["piece"]
    lengths, loss_tokens = (
        pieces.field(name).fill_null(-1).to_numpy()
        for name in ("length", "loss_tokens")
    )
    bins, offsets = pack_bins(
        np.stack([lengths, np.ones_like(lengths), loss_tokens]),
        np.array(astuple(limits)),
    )
    sequence_ids = pa.array(
        (pool["pool"][0].as_py() << _POOL_SHIFT) + bins, mask=bins < 0
    )
    return pa.record_batch(
        {
            "piece": pieces,
            "sequence_id": sequence_ids,
            "offset": pa.array(offsets, mask=bins < 0),
        }
    )
