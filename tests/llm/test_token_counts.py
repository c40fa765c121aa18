"""Test token counts against the Hugging Face Tokenizers and SentencePiece unigram encoders."""

import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.support import documents, make_edge_case_docs, with_conflicting_columns
from tests.support import assert_rows, read_non_null_rows, rows
from visitlens.llm.token_counts import (
    DEFAULT_MODEL,
    UnigramCounter,
    count_tokens,
    read_vocabulary,
    unigram_token_counts,
)

# Appending this protobuf field to a serialized SentencePiece model sets its type to 'unigram'.
UNIGRAM_MODEL_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def reference_encoder(counter: UnigramCounter) -> Unigram:
    min_score = min(counter.scores.values())
    byte_pieces = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    pieces = [("<unk>", min_score), *counter.scores.items(), *byte_pieces]
    return Unigram(pieces, 0, counter.byte_fallback)


def reference_token_counts(model_file: Path, docs: list[tuple]) -> list[tuple]:
    model = SentencePieceProcessor(model_file=str(model_file))
    encoder = reference_encoder(read_vocabulary(model))
    return [
        (doc_id, len(encoder.tokenize(model.normalize(text or ""))))
        for doc_id, text in docs
    ]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("aé▁", min_size=1, max_size=3), st.integers(-4, -1), min_size=1
    ),
    st.text("aé▁?\U0001f354", max_size=30),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_encoder(
    scores, text, byte_fallback
):
    counter = UnigramCounter(
        {piece: float(s) for piece, s in scores.items()}, byte_fallback
    )
    assert counter.count(text) == len(reference_encoder(counter).tokenize(text))


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "cd": -1.0, "abc": -2.0}
    assert UnigramCounter(scores).count("abcd") == 3


def test_token_counts_match_reference_encoder(spark, sample_dir, model_file):
    docs = read_non_null_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        unigram_token_counts(spark, sample_dir),
        reference_token_counts(model_file, docs),
    )


def test_token_counts_match_sentencepiece_with_float32_safe_scores(
    sample_dir, model_file
):
    # The model scores runs of spaces at -1e9, so float32 sums lose all other scores to rounding.
    extreme_score, safe_score = (struct.pack("<f", score) for score in (-1e9, -32_000))
    model = SentencePieceProcessor(
        model_proto=model_file.read_bytes().replace(extreme_score, safe_score)
        + UNIGRAM_MODEL_TYPE_OVERRIDE
    )
    counter = read_vocabulary(model)
    for (text,) in read_non_null_rows(sample_dir, "documents", "text"):
        assert counter.count(model.normalize(text)) == len(model.encode(text))


def test_handles_edge_case_rows_and_empty_input(spark, rng, model_file):
    docs = make_edge_case_docs(rng)
    actual = count_tokens(with_conflicting_columns(documents(spark, docs)), model_file)
    assert_rows(
        actual.select("doc_id", "n_tokens"), reference_token_counts(model_file, docs)
    )
    assert rows(count_tokens(documents(spark, []), model_file)) == []
