"""Tokenize batches of texts into words without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from visitlens.llm.arrays import flatten_bytes, lengths_to_offsets, pack

WHITESPACE = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word's bytes."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's words, flattened in order. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    spellings: pa.Array
    offsets: np.ndarray
    _data: np.ndarray
    _text_starts: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of the distinct words, and each word's index into them."""
        encoded = pc.dictionary_encode(self.spellings)
        return hash_words(encoded.dictionary), encoded.indices.to_numpy()

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def character_spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return each word range's start and end code point offsets in its text, as two rows."""
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        positions = np.stack(
            [
                self._text_starts[self.texts_of(first)],
                self._starts[first],
                self._ends[last],
            ]
        )
        positions -= np.searchsorted(continuations, positions)
        return positions[1:] - positions[0]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts on ASCII ``separators``, lowercasing A-Z. A null text has no words."""
    data, text_starts = flatten_bytes(pc.ascii_lower(texts))
    is_word_byte = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(data.tobytes().translate(is_word_byte), bool)

    # Whether each byte continues the previous byte's word. Words never cross text boundaries.
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_starts] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    words = pack(data[in_word], lengths_to_offsets(ends - starts))
    return TokenizedTexts(
        words, np.searchsorted(starts, text_starts), data, text_starts, starts, ends
    )
