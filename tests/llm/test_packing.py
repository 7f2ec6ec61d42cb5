"""Test tokenisation, pattern planning and the round trip through packed sequences."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitwall.llm.cutting_stock import plan_patterns, solve_relaxation
from pitwall.llm.packing import assemble_sequences, tokenise_and_split, pack_pieces
from pitwall.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus, assign_ids, random_text

EDGE_CASE_CHARS = [*" \n\t\r.,'sAé7!\u00a0\u2003\u3000\x85\x1c\x00漢\U0001f600"]
EDGE_CASE_CHARS += [" the", "'ll", "<|endoftext|>"]


def load_reference_tokenizer(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = load_reference_tokenizer(request.param)
    return Encoder(tokenizer.to_str()), tokenizer


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=60).map("".join), min_size=1
    )
)
@settings(deadline=None, max_examples=300)
def test_fragment_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_column_generation_reaches_known_optimum():
    # The paper-roll example from Chvatal's "Linear Programming".
    histogram = {14: 211, 31: 395, 36: 610, 45: 97}
    lengths, counts = map(np.array, zip(*histogram.items()))
    assert solve_relaxation(lengths, counts, 100, 0)[1].sum() == pytest.approx(
        452.25, abs=1e-3
    )
    assert sum(plan_patterns(histogram, 100, 0).values()) == 453


def test_patterns_outperform_first_fit_decreasing():
    # First-fit decreasing needs 11,000 sequences.
    plan = plan_patterns({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert plan == {(51, 26, 23): 6000, (27, 27, 23, 23): 3000}


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**10)))
@settings(deadline=None)
def test_patterns_respect_capacity_and_match_piece_counts(histogram):
    packed_counts = Counter()
    for pattern, count in plan_patterns(histogram, 64).items():
        assert sum(pattern) <= 64
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram


@pytest.mark.usefixtures("many_tasks")
def test_documents_round_trip_through_densely_packed_sequences(spark):
    texts = assign_ids(
        [*EDGE_CASE_TEXTS, *["tie"] * 9, *(random_text(n, n % 60) for n in range(300))]
    )
    packed = pack_pieces(
        tokenise_and_split(make_corpus(spark, texts), capacity=128), 128
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 128, -1).collect()
    }

    unpacked_tokens = {doc_id: [] for doc_id in texts}
    tokenizer = load_reference_tokenizer()
    pieces = sorted(packed.collect(), key=lambda piece: piece.start)
    for piece in pieces:
        assert piece.start == len(unpacked_tokens[piece.doc_id])
        ids = sequences[piece.sequence_id].input_ids
        unpacked_tokens[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    assert unpacked_tokens == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    assert all(
        piece.doc_tokens == len(unpacked_tokens[piece.doc_id]) for piece in pieces
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(piece.length for piece in pieces) / 128 + 4
    for row in sequences.values():
        num_tokens = sum(row.lengths)
        assert row.input_ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [-1] * (128 - num_tokens)
        )
