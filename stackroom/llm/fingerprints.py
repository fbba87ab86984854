"""Vectorized 64-bit fingerprints of words and word n-grams for batches of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stackroom.llm.batches import concat_aranges, flatten_utf8

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash an ordered pair of fingerprints into one."""
    return mix64(left * _GOLDEN_GAMMA + right)


def word_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all words in order, and the word count of each text.

    Words are split on ASCII whitespace. `texts` must not contain nulls.
    """
    # Padding separates the texts and allows the last word to be read in 8-byte chunks.
    data, offsets = flatten_utf8(
        pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    )
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    n_chunks = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_aranges(n_chunks)
    bytes_left = np.repeat(ends, n_chunks) - chunk_starts
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[chunk_starts]
    chunks <<= (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
    word_hashes = np.add.reduceat(
        mix64(mix64(chunks) + bytes_left.view(np.uint64)),
        np.cumsum(n_chunks) - n_chunks,
    )
    return word_hashes, np.diff(np.searchsorted(starts, offsets))


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = combine,
) -> np.ndarray:
    """Reduce the `window_size` values starting at each position with `merge`, zero-padding the end of the input.

    The covered length doubles at each step, and the two halves may overlap in the final step.
    """
    merged = np.concatenate([values, np.zeros(window_size - 1, values.dtype)])
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        merged = merge(merged[:-step], merged[step:])
        covered = covered + step
    return merged
