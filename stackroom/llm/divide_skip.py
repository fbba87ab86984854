"""T-occurrence search over one shard's inverted index, using DivideSkip (Li, Lu and Lu, 2008).

A set that appears in `T` of a query's posting lists appears in at least `T - L` once the `L` longest are excluded.
The short lists are therefore merged with a heap, and the long ones are only binary searched for the candidates.

Each posting list entry is a bitmask over a block of 64 consecutive sets, so a large cluster of near-duplicates
takes 1/64 of the steps.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from stackroom.llm.batches import find_run_starts

_BLOCK_SIZE = 64
# Cost of a probe relative to one merge step, as measured in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to the sets containing it. `elements[i]` is in set `set_ids[i]`; ids must be ascending."""

    def __init__(self, elements: np.ndarray, set_ids: np.ndarray) -> None:
        order = np.argsort(elements, kind="stable")
        elements, (blocks, bits) = elements[order], np.divmod(
            set_ids[order], _BLOCK_SIZE
        )
        entry_starts = find_run_starts(elements, blocks)
        self._masks = np.bitwise_or.reduceat(
            np.uint64(1) << bits.astype(np.uint64), entry_starts
        ).astype("<u8")
        elements = elements[entry_starts]
        blocks = blocks[entry_starts]

        self._starts = find_run_starts(elements)
        self._lengths = np.diff(self._starts, append=len(elements))
        self._elements = elements[self._starts]
        self._blocks = memoryview(blocks)
        self._n_blocks = int(blocks.max()) + 1
        # One ascending key per entry, so that a single binary search can probe many lists.
        self._keys = (
            np.repeat(np.arange(len(self._starts)), self._lengths) * self._n_blocks
            + blocks
        )

    def search(
        self, query: np.ndarray, min_overlap: int, before: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set ids below `before` that overlap `query` by at least `min_overlap`, and their overlaps."""
        list_ids = _find_in_sorted(self._elements, query)
        matches = [np.empty(0, np.int64)]
        overlaps = [np.empty(0, np.int64)]
        if len(list_ids) >= min_overlap:
            list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
            n_long = min(
                min_overlap - 1,
                int(
                    min_overlap
                    / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
                ),
            )
            long_keys = np.sort(list_ids[:n_long]) * self._n_blocks
            for block, entries in self._merge_skip(
                list_ids[n_long:], min_overlap - n_long, before
            ):
                counts = self._count(entries)
                if counts.max() >= min_overlap - n_long:
                    counts += self._count(
                        _find_in_sorted(self._keys, long_keys + block)
                    )
                    match_offsets = np.flatnonzero(
                        counts[: before - block * _BLOCK_SIZE] >= min_overlap
                    )
                    matches.append(block * _BLOCK_SIZE + match_offsets)
                    overlaps.append(counts[match_offsets])
        return np.concatenate(matches), np.concatenate(overlaps)

    def _merge_skip(
        self, list_ids: np.ndarray, min_lists: int, before: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each block that appears in at least `min_lists` of the given posting lists, with its entries."""
        blocks = self._blocks
        starts = self._starts[list_ids]
        heap = [
            (blocks[pos], pos, end)
            for pos, end in zip(
                starts.tolist(), (starts + self._lengths[list_ids]).tolist()
            )
        ]
        heapq.heapify(heap)
        while len(heap) >= min_lists and heap[0][0] * _BLOCK_SIZE < before:
            block, popped = heap[0][0], []
            while heap and heap[0][0] == block:
                popped.append(heapq.heappop(heap))
            if len(popped) >= min_lists:
                yield block, [pos for _, pos, _ in popped]
                target = block + 1
            else:
                # Blocks below the head of the `min_lists`-th list appear in too few lists, so skip to that head.
                popped += [
                    heapq.heappop(heap) for _ in range(min_lists - 1 - len(popped))
                ]
                target = heap[0][0]
            for _, pos, end in popped:
                if (pos := bisect_left(blocks, target, pos, end)) < end:
                    heapq.heappush(heap, (blocks[pos], pos, end))

    def _count(self, entries: np.ndarray | list[int]) -> np.ndarray:
        """Count, for each set in a block, the `entries` whose bitmask includes it."""
        bits = np.unpackbits(self._masks[entries].view(np.uint8), bitorder="little")
        return bits.reshape(-1, _BLOCK_SIZE).sum(axis=0, dtype=np.int32)


def _find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the positions of `targets` in `sorted_values`, omitting any that are missing."""
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return positions[sorted_values[positions] == targets]
