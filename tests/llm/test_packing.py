import os
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stackroom.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_pieces,
)
from stackroom.llm.pieces import conversation_pieces, split_documents
from stackroom.llm.tokens import END_ID, TokenEncoder
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import create_df

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder"
)


def load_reference_tokenizer(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_in(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = Random(0)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000",
        *"aZé1.'«—語😀\x00",
    ]
    fragments += ["'s", "'ll", "the", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    encoder = TokenEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for batch in (texts, texts[:50], [""]):
        assert list(map(ids_in, encoder.encode(pa.array(batch)).to_pylist())) == list(
            map(load_reference_tokenizer(name), batch)
        )


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    rng = Random(0)
    limits = SequenceLimits(tokens=128, segments=6, loss_tokens=128)
    encode = load_reference_tokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randint(1, 150)) for _ in range(300)),
        prose(rng, 30_000),
    ]
    packed_df = pack_pieces(
        split_documents(documents(spark, texts), TokenEncoder(), 128),
        limits,
        pool_pieces=400,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        sequence = sequences[piece.sequence_id]
        assert (
            piece.start == len(reconstructed[piece.doc_id])
            and piece.offset in sequence.segment_starts
        )
        reconstructed[piece.doc_id] += ids_in(sequence.ids)[
            piece.offset : piece.offset + piece.length
        ]
    assert reconstructed == {
        doc_id: [*encode(text), END_ID] for doc_id, text in enumerate(texts)
    }
    assert all(
        row.length <= 128 and len(row.segment_starts) <= 6 for row in sequences.values()
    )
    assert sum(row.length for row in sequences.values()) > 0.98 * 128 * len(sequences)


def test_loss_mask_includes_only_assistant_turns(spark):
    # Synthetic conversation turns.
    turns = [
        (1, 0, "user", "Name three colours, please."),
        (1, 1, "assistant", "Red, green and blue. " * 3),
    ]
    turns += [(1, 2, None, None), (2, None, "system", ""), (2, 0, "assistant", "Hello")]
    ignored_turns = [turns[1], (None, 0, "user", "x")]
    turns_df = create_df(
        spark,
        "conv_id long, turn long, role string, text string",
        turns + ignored_turns,
    )
    pieces = (
        conversation_pieces(
            with_conflicting_columns(turns_df), TokenEncoder(), longest=10
        )
        .orderBy("conv_id", "start")
        .collect()
    )
    encode = load_reference_tokenizer()
    expected = [
        (token, role == "assistant")
        for _, _, role, text in turns
        for token in [*encode(text), END_ID]
    ]
    assert [
        pair
        for row in pieces
        for pair in zip(ids_in(row.ids), row.loss_mask, strict=True)
    ] == expected
    assert all(
        row.start % 10 == 0
        and row.length <= 10
        and row.loss_tokens == sum(row.loss_mask)
        for row in pieces
    )
    assert conversation_pieces(turns_df.limit(0), TokenEncoder(), longest=10).isEmpty()


def test_dot_product_heuristic_pairs_complementary_demands():
    answers_then_prompts = np.array([(50, 1, 45)] * 10 + [(50, 1, 5)] * 10).T
    bins, offsets = pack_bins(answers_then_prompts[:, ::-1], np.array([100, 4, 50]))
    assert bins.max() + 1 == 10 and sorted(offsets) == [0] * 10 + [50] * 10


def test_bins_respect_all_limits_and_cannot_fit_later_items():
    rng = np.random.default_rng(0)
    capacity = np.array([200, 4, 90])
    lengths = rng.integers(1, 120, 400)
    demands = np.stack(
        [lengths, np.ones(400, int), rng.integers(0, np.minimum(lengths, 90) + 1)]
    )
    bins, _ = pack_bins(demands, capacity)
    for bin_id in range(bins.max() + 1):
        remaining = capacity - demands[:, bins == bin_id].sum(axis=1)
        assert (remaining >= 0).all() and not (
            demands[:, bins > bin_id] <= remaining[:, None]
        ).all(axis=0).any()


def test_packing_handles_invalid_demands_duplicates_and_empty_input(spark):
    invalid_rows = [(None, 1), (5, None), (-1, 0), (11, 0), (9, 9)]
    pieces_df = with_conflicting_columns(
        create_df(
            spark, "length long, loss_tokens long", [*invalid_rows, *[(5, 2)] * 40]
        )
    )
    limits = SequenceLimits(tokens=10, segments=3, loss_tokens=8)
    packed_df = pack_pieces(pieces_df, limits)
    assert_same_rows(
        packed_df.filter("sequence_id IS NULL").select("length", "loss_tokens"),
        invalid_rows,
    )
    assert_same_rows(packed_df.groupBy("offset").count(), [(None, 5), (0, 20), (5, 20)])
    assert_same_rows(pack_pieces(pieces_df.repartition(5), limits), packed_df)
    assert pack_pieces(
        split_documents(documents(spark, []), TokenEncoder(), 10), limits
    ).isEmpty()
