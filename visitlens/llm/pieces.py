"""Encode text to SentencePiece BPE token ids, and decode token ids back to text.

Results match the SentencePiece library, which is used here only to load the model and normalise
text. Merging, byte fallback and decoding are vectorised over whole batches.
"""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size
from sentencepiece import SentencePieceProcessor

from visitlens.llm.arrays import flatten_bytes, code_points, lengths_to_offsets, pack
from visitlens.llm.corpus import with_arrow_columns, read_corpus_table
from visitlens.llm.merges import MergeTable

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


def _get_matchable_pieces(
    model: SentencePieceProcessor,
) -> dict[str, tuple[int, float]]:
    """Map each piece to its id and score, excluding control, unknown and byte pieces."""
    return {
        model.id_to_piece(token_id): (token_id, model.get_score(token_id))
        for token_id in range(len(model))
        if not (
            model.is_control(token_id)
            or model.is_unknown(token_id)
            or model.is_byte(token_id)
        )
    }


def _byte_ids(model: SentencePieceProcessor) -> np.ndarray:
    ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, ids)):
        raise ValueError("the model has no byte fallback")
    return np.array(ids)


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as token ids."""

    _model: SentencePieceProcessor
    _merges: MergeTable
    _byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str | Path) -> "Encoder":
        """Load a BPE model with byte fallback. Raise ``ValueError`` if it encodes any other way."""
        model = SentencePieceProcessor(model_file=str(model_file))
        pieces = _get_matchable_pieces(model)
        encoder = cls(model, MergeTable.of(pieces), _byte_ids(model))
        texts = [piece.replace(_SPACE_MARKER, " ") for piece in pieces]
        if encoder.encode(pa.array(texts)).to_pylist() != model.encode(texts):
            raise ValueError(f"{model_file} is not a plain BPE model")
        return encoder

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, without BOS or EOS. Null is treated as empty."""
        normalised = list(map(self._model.normalize, texts.fill_null("").to_pylist()))
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        symbols, offsets = self._merges.merge(
            code_points("".join(normalised)), text_offsets
        )

        # Byte fallback: replace each out-of-vocabulary character with the ids of its UTF-8 bytes.
        oov_indices = np.flatnonzero(symbols < 0)
        characters = ~symbols[oov_indices]
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[oov_indices] += np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, characters, side="right"
        )
        utf8_bytes = characters.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids = np.repeat(symbols, token_counts)
        ids[ids < 0] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return pa.ListArray.from_arrays(lengths_to_offsets(token_counts)[offsets], ids)


@dataclass(frozen=True)
class Decoder:
    """Decodes token ids to texts.

    ``_forms`` holds each token's bytes in the middle of a text, then its bytes at the start of a
    text (without the leading space added by encoding), and finally the replacement for an invalid
    byte. ``_is_silent`` marks tokens, such as BOS, that are skipped when finding the start of a text.
    """

    _forms: pa.Array
    _is_silent: np.ndarray
    _byte_values: np.ndarray
    _unknown_id: int

    @classmethod
    def load(cls, model_file: str | Path) -> "Decoder":
        """Load a model with byte fallback."""
        model = SentencePieceProcessor(model_file=str(model_file))
        initial_forms = [
            model.decode([token_id]).encode() for token_id in range(len(model))
        ]
        byte_values = np.zeros(len(model), np.uint8)
        for value, token_id in enumerate(_byte_ids(model)):
            initial_forms[token_id], byte_values[token_id] = bytes([value]), value
        interior_forms = initial_forms.copy()
        for piece, (token_id, _) in _get_matchable_pieces(model).items():
            interior_forms[token_id] = piece.replace(_SPACE_MARKER, " ").encode()
        space_id = model.piece_to_id(_SPACE_MARKER)
        is_silent = [
            not (form or model.decode([token_id, space_id]))
            for token_id, form in enumerate(initial_forms)
        ]
        forms = pa.array(
            [*interior_forms, *initial_forms, _REPLACEMENT_CHAR.encode()],
            pa.large_binary(),
        )
        return cls(forms, np.array(is_silent), byte_values, model.unk_id())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids, treating null lists as empty and out-of-range ids as unknown."""
        vocab_size = len(self._is_silent)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)

        non_silent_counts = lengths_to_offsets(~self._is_silent[ids])
        is_initial = non_silent_counts[:-1] == np.repeat(
            non_silent_counts[offsets[:-1]], np.diff(offsets)
        )
        form_indices = np.where(
            self._is_stray_byte(ids, offsets),
            2 * vocab_size,
            ids + vocab_size * is_initial,
        )
        data, byte_offsets = flatten_bytes(self._forms.take(form_indices))
        return pack(data, byte_offsets[offsets]).cast(pa.string())

    def _is_stray_byte(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte tokens that are not part of a valid UTF-8 sequence."""
        raw_bytes = np.insert(self._byte_values[ids], offsets, 0)
        # This round trip replaces each invalid byte with one question mark and preserves the rest.
        sanitised = (
            raw_bytes.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        is_invalid = np.frombuffer(sanitised, np.uint8) != raw_bytes
        return np.delete(is_invalid, offsets + np.arange(len(offsets)))


def encode_texts(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without BOS or EOS.

    The model file is read once, on the driver. Null and empty texts produce no ids. Each row is
    encoded independently, regardless of its id or any duplicates. An existing ``ids`` column is
    replaced, and empty input returns no rows.
    """
    encoder = Encoder.load(model_file)
    return with_arrow_columns(
        docs, lambda texts: {"ids": encoder.encode(texts)}, "ids array<int>", "text"
    )


def decode_ids(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each row's ``ids``.

    Control tokens produce no output, and each invalid UTF-8 byte becomes U+FFFD. Null and
    out-of-range ids decode as the unknown token. Null and empty lists decode to an empty string.
    An existing ``decoded`` column is replaced, and empty input returns no rows.
    """
    decoder = Decoder.load(model_file)
    return with_arrow_columns(
        df, lambda ids: {"decoded": decoder.decode(ids)}, "decoded string", "ids"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text.

    The model defaults to ``DEFAULT_MODEL`` in $TOKENIZER_DIR.
    """
    model_file = model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    docs = read_corpus_table(spark, data_dir, "documents")
    return decode_ids(encode_texts(docs, model_file), model_file).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
