"""Encode texts as little-endian uint32 token ids that a data loader can memory-map."""

from __future__ import annotations

import json
import os
import string
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stackroom.llm.batches import map_slices, flatten_utf8

END_ID = 1
ID_BYTES = 4

_WORD_CACHE_SIZE = 300_000
_SLICE_BYTES = 2**21
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.isin(np.arange(256), [*string.ascii_letters.encode()])
_IS_ASCII_PUNCTUATION = np.isin(np.arange(256), [*string.punctuation.encode()])
# A byte-level vocabulary maps non-printable Latin-1 bytes to code points starting at U+0100.
_REMAPPED_BYTE_CODEPOINTS = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class TokenEncoder:
    """A `tokenizers` wrapper that adds no special tokens and treats any in the input as ordinary text.

    A byte-level tokenizer never merges across word boundaries, so each distinct word is encoded once and cached.
    This produces the same ids several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str | None = None) -> None:
        """Read the tokenizer's JSON file, by default `byte_bpe_50k.json` in the folder `TOKENIZER_DIR`."""
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        ).read_text("utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        self._by_word = (
            is_byte_level
            and not pre_tokenizer["add_prefix_space"]
            and not config.get("normalizer")
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. `texts` must not contain nulls."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings],
                pa.binary(),
            )
        data, offsets = flatten_utf8(texts)
        boundaries = _find_word_boundaries(data, offsets)
        ids, id_offsets = flatten_utf8(
            self._ids_of(_array_from_offsets(pa.large_string(), data, boundaries))
        )
        return _array_from_offsets(
            pa.large_binary(), ids, id_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Encode words through the cache. On overflow, evict the newest entries, since common words appear early."""
        n_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        new_ids = pa.array(
            map(self._encode_word, dict_encoded.dictionary[n_cached:].to_pylist()),
            pa.large_binary(),
        )
        ids = pa.concat_arrays([self._ids, new_ids])
        n_retained = len(ids) if len(ids) <= _WORD_CACHE_SIZE else _WORD_CACHE_SIZE // 2
        self._words, self._ids = dict_encoded.dictionary[:n_retained], ids[:n_retained]
        return ids.take(dict_encoded.indices[n_cached:])

    def _encode_word(self, word: str) -> bytes:
        if word.removeprefix(" ").isalpha():
            # Alphabetic words need no further pre-tokenization, so pass them directly to the BPE model.
            tokens = self._tokenizer.model.tokenize(
                word.encode().decode("latin-1").translate(_REMAPPED_BYTE_CODEPOINTS)
            )
            ids = [token.id for token in tokens]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def tokenize(df: DataFrame, encoder: TokenEncoder, end_id: int = END_ID) -> DataFrame:
    """Replace each row's `text` with its token `ids`, terminated by `end_id`. Null text is treated as empty."""
    broadcast_encoder = df.sparkSession.sparkContext.broadcast(encoder)
    passthrough = df.drop("text", "ids")

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "ids", broadcast_encoder.value.encode(batch["text"].fill_null(""))
        ).drop_columns("text")

    encoded = map_slices(
        df.drop("ids"),
        encode_batch,
        passthrough.withColumn("ids", F.lit(b"")).schema,
        "text",
        _SLICE_BYTES,
    )
    return encoded.withColumn(
        "ids", F.concat("ids", F.lit(end_id.to_bytes(ID_BYTES, "little")))
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets that no token spans.

    These fall before a word's leading space, around its leading newline, and before its trailing punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    starts_word = ~_MAY_START_SPACE[data]
    starts_word[offsets[offsets < len(data)]] = False
    after_newline = starts_word[1:] & (data[:-1] == ord("\n"))
    is_boundary[:-2] = after_newline | (starts_word[1:] & (data[:-1] == ord(" ")))
    is_boundary[1:-1] |= after_newline | (
        _IS_ASCII_LETTER[data[:-1]] & _IS_ASCII_PUNCTUATION[data[1:]]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _array_from_offsets(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
