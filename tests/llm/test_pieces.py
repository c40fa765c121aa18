"""Test BPE merging against a sequential reference, and encode/decode against SentencePiece."""

import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    documents,
    make_edge_case_docs,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_non_null_rows, rows
from visitlens.llm import merges
from visitlens.llm.arrays import code_points, lengths_to_offsets
from visitlens.llm.merges import MergeTable
from visitlens.llm.pieces import (
    DEFAULT_MODEL,
    Decoder,
    Encoder,
    decode_ids,
    encode_texts,
    piece_round_trip,
)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def encoder(model_file) -> Encoder:
    return Encoder.load(model_file)


@pytest.fixture(scope="module")
def decoder(model_file) -> Decoder:
    return Decoder.load(model_file)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


def reference_bpe_encode(text: str, vocab: dict[str, tuple[int, int]]) -> list[int]:
    tokens = list(text)
    while pairs := [
        (-vocab[a + b][1], pos)
        for pos, (a, b) in enumerate(pairwise(tokens))
        if a + b in vocab
    ]:
        _, pos = min(pairs)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return [vocab[token][0] if token in vocab else ~ord(token) for token in tokens]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(0, 3), max_size=16
    ),
    st.lists(st.text("ab", max_size=40) | st.text("abc", max_size=10), max_size=5),
    st.integers(1, 12) | st.just(100),
)
def test_merge_matches_sequential_bpe_including_tied_scores(
    scores, texts, chunk_length
):
    vocab = {
        piece: (piece_id, score)
        for piece_id, (piece, score) in enumerate(scores.items())
    }
    flattened = code_points("".join(texts)), lengths_to_offsets(
        [len(text) for text in texts]
    )
    with mock.patch.object(merges, "CHUNK_LENGTH", chunk_length):
        symbols, offsets = MergeTable.of(vocab).merge(*flattened)
    actual = [symbols[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_bpe_encode(text, vocab) for text in texts]


@settings(database=None, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n\tthe=-.<s>é梦\U0001f354\x00"), max_size=6))
def test_encode_and_decode_match_sentencepiece(encoder, decoder, library, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert decoder.decode(ids).to_pylist() == [
        library.decode(seq) for seq in ids.to_pylist()
    ]


def test_decoding_random_ids_matches_sentencepiece(decoder, library, rng):
    fragment_ids = library.encode("\U0001f354é ͸") + [
        library.piece_to_id(p) for p in ("▁", "▁▁", "▁t")
    ]
    id_pools = range(len(library)), range(259), [0, 1, 2, *fragment_ids]
    id_lists = [
        rng.choices(rng.choice(id_pools), k=rng.randrange(8)) for _ in range(5000)
    ]
    assert decoder.decode(pa.array(id_lists)).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_long_words_encode_correctly_in_bounded_merge_steps(encoder, library, rng):
    texts = [" " * length + "the" for length in (*range(40), *range(250, 275), 200_003)]
    texts += [unit * 50_001 for unit in (*"z=-*#._/\n", "ab", "the", "seventy")]
    texts += [
        "".join(rng.choices("acgt", k=30_000)),
        random_text(rng, 5000).replace(" ", ""),
    ]
    steps = []
    original_merge_steps = MergeTable._merge_steps

    def count_merge_steps(*args):
        for step_result in original_merge_steps(*args):
            steps.append(1)
            assert len(steps) < 2000
            yield step_result

    with mock.patch.object(MergeTable, "_merge_steps", count_merge_steps):
        assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_round_trip_digests_match_sentencepiece(spark, sample_dir, library):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for doc_id, text in read_non_null_rows(
            sample_dir, "documents", "doc_id", "text"
        )
        for ids in [library.encode(text)]
    ]
    assert_rows(piece_round_trip(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_and_preserve_other_columns(
    spark, rng, model_file, library
):
    data = make_edge_case_docs(rng)
    docs = with_conflicting_columns(documents(spark, data)).selectExpr(
        "*", "1 ids", "2 decoded"
    )
    actual = decode_ids(encode_texts(docs, model_file), model_file)
    expected = [
        (n, library.encode(text or ""), text or "", "own node") for n, text in data
    ]
    assert_rows(actual.select("doc_id", "ids", "decoded", "node"), expected)
    assert (
        rows(decode_ids(encode_texts(documents(spark, []), model_file), model_file))
        == []
    )


def test_null_arrays_decode_as_empty_and_invalid_ids_as_unknown(
    spark, model_file, library
):
    ids_df = spark.createDataFrame(
        [(0, None), (1, [None, -1, 2**40])], "n int, ids array<long>"
    )
    actual = decode_ids(ids_df, model_file).drop("ids")
    assert rows(actual) == [(0, ""), (1, library.decode([0, 0, 0]))]


def test_rejects_non_bpe_model(model_file):
    with mock.patch.object(SentencePieceProcessor, "encode", return_value=[]):
        with pytest.raises(ValueError, match="BPE"):
            Encoder.load(model_file)
