"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count is quantised to the level `1 + floor(log2(count))`, and its key is inserted once for each level up to that.
A lookup probes successive levels until the first miss. Most n-grams occur once and so need only one entry. A
false positive can only overestimate a count, and each additional level of error requires another false positive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stackroom.llm.batches import concat_aranges
from stackroom.llm.fingerprints import combine

# An entry's bits share one 64-bit word, so a probe takes one memory read. The false positive rate is under 2%.
_BITS_PER_ENTRY = 10
_NUM_HASHES = 5
_MAX_LEVEL = 63
_LEVEL_MIDPOINTS = np.array(
    [0, *((2 ** (level - 1) + 2**level - 1) / 2 for level in range(1, _MAX_LEVEL + 1))]
)

EMPTY_BLOCK = bytes(8)


@dataclass(frozen=True)
class CountFilter:
    """Blocks concatenated in `words`, each an independent filter for the keys that `assign_blocks` maps to it."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_blocks(cls, blocks: Sequence[bytes]) -> CountFilter:
        return cls(
            np.frombuffer(b"".join(blocks), "<u8"),
            np.cumsum([0, *map(len, blocks)]) // 8,
        )

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count."""
        return levels_to_counts(self.levels(keys))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive successful probes for each key, as uint8."""
        block_ids = assign_blocks(keys, len(self.bounds) - 1)
        starts = self.bounds[block_ids]
        sizes = np.diff(self.bounds)[block_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        level = 0
        while len(active_indices) and level < _MAX_LEVEL:
            level += 1
            word_offsets, masks = _entries(
                keys[active_indices], level, sizes[active_indices]
            )
            active_indices = active_indices[
                self.words[starts[active_indices] + word_offsets] & masks == masks
            ]
            levels[active_indices] = level
        return levels


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, or 0 for level 0."""
    return _LEVEL_MIDPOINTS[levels]


def assign_blocks(keys: np.ndarray, num_blocks: int) -> np.ndarray:
    """Assign each key a block id by partitioning the unsigned key space into equal ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(num_blocks) >> np.uint64(32)).view(
        np.int64
    )


def build_block(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a filter block sized for the given keys and counts. Counts must be positive."""
    num_levels = np.frexp(counts)[1]
    words = np.zeros(num_levels.sum() * _BITS_PER_ENTRY // 64 + 1, "<u8")
    np.bitwise_or.at(
        words,
        *_entries(
            np.repeat(keys, num_levels), concat_aranges(num_levels) + 1, len(words)
        ),
    )
    return words.tobytes()


def _entries(
    keys: np.ndarray, levels: np.ndarray | int, block_sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each (key, level) pair to a word offset within its block and a bit mask."""
    hashes = combine(keys, np.asarray(levels, np.uint64))
    masks = np.zeros_like(hashes)
    for hash_index in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * hash_index) & np.uint64(63))
    return (hashes >> np.uint64(33)).view(np.int64) * block_sizes >> 31, masks
