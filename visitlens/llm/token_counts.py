"""Count unigram tokenizer tokens without materializing the token sequence.

An Aho-Corasick automaton finds every vocabulary piece in a text, and the Viterbi recurrence tracks
only the best score and its token count at each position. There is no lattice or backtracking, so
even a text without spaces needs only a small ring buffer.
"""

import math
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from visitlens.llm.corpus import with_arrow_columns, read_corpus_table

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and its unknown-token penalty relative to the lowest score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_CACHED_WORDS = 1 << 18
_LONGEST_CACHED_WORD = 64


@dataclass(frozen=True)
class UnigramCounter:
    """Counts the tokens in the segmentation that maximizes the sum of piece ``scores``.

    Scores are summed in double precision, and ties go to the longer final piece. With
    ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8 byte; otherwise
    consecutive unknown characters merge into one token.
    """

    scores: dict[str, float]
    byte_fallback: bool = False

    def count(self, text: str) -> int:
        """Return the number of tokens in an already normalized text."""
        if not self._splits_at_spaces:
            return self._viterbi(text)
        words = _WORD.findall(text)
        if max(map(len, words), default=0) <= _LONGEST_CACHED_WORD:
            return sum(map(self._remembered, words))
        return sum(
            (self._remembered if len(word) <= _LONGEST_CACHED_WORD else self._viterbi)(
                word
            )
            for word in words
        )

    @cached_property
    def _splits_at_spaces(self) -> bool:
        """Whether words can be counted independently because no token spans a word boundary."""
        return _SPACE in self.scores and all(map(_WORD.fullmatch, self.scores))

    @cached_property
    def _remembered(self) -> Callable[[str], int]:
        return lru_cache(_CACHED_WORDS)(self._viterbi)

    @cached_property
    def _viterbi(self) -> Callable[[str], int]:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        known_chars = {piece for piece in self.scores if len(piece) == 1}
        unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        ring_size = max(map(len, self.scores)) + 1
        byte_fallback = self.byte_fallback

        def iter_with_unknowns(text: str) -> Iterator[tuple[int, tuple]]:
            """Yield all matches plus one per unknown character (with 0 tokens if mergeable)."""
            matches = automaton.iter(text)
            match = next(matches, None)
            for pos, character in enumerate(text):
                while match and match[0] == pos:
                    yield match
                    match = next(matches, None)
                if character not in known_chars:
                    yield pos, (
                        1,
                        unknown_score,
                        len(character.encode()) if byte_fallback else 0,
                    )

        def viterbi(text: str) -> int:
            # Best path to each recent position: (score, token count, ends in a mergeable unknown).
            paths = [(0.0, 0, False)] * ring_size
            last_end = -1
            best_score = -math.inf
            matches = (
                automaton.iter(text)
                if known_chars.issuperset(text)
                else iter_with_unknowns(text)
            )
            # Matches are ordered by end position, longest first, so ties keep the longest piece.
            for end, (length, score, tokens) in matches:
                prev_score, count, can_merge = paths[(end - length) % ring_size]
                if end != last_end or prev_score + score > best_score:
                    last_end, best_score = end, prev_score + score
                    paths[end % ring_size] = (
                        best_score,
                        count + (tokens or not can_merge),
                        not tokens,
                    )
            return paths[last_end % ring_size][1]

        return viterbi


def read_vocabulary(model: SentencePieceProcessor) -> UnigramCounter:
    """Build a counter from a SentencePiece model's non-special pieces and their stored scores."""
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = range(model.get_piece_size())
    regular_ids = (i for i in ids if not any(check(i) for check in special_checks))
    scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
    return UnigramCounter(scores, any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Add ``n_tokens``, each text's unigram token count under a SentencePiece model.

    The model file is read once on the driver, and its normalization is applied. For a BPE-trained
    model this counts the highest-scoring segmentation, which differs from the one its merge rules
    produce. BOS and EOS tokens are not counted.

    Null and empty texts have 0 tokens. Every row is counted in full, regardless of its id or any
    duplicates. An existing ``n_tokens`` column is replaced, and empty input returns no rows.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    counter = read_vocabulary(model)

    def count_batch(texts: pa.Array) -> dict:
        normalized = map(model.normalize, texts.fill_null("").to_pylist())
        return {"n_tokens": [counter.count(text) for text in normalized]}

    return with_arrow_columns(docs, count_batch, "n_tokens long", "text")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Return each document's token count, using ``DEFAULT_MODEL`` in $TOKENIZER_DIR by default."""
    model_file = model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, model_file).select("doc_id", "n_tokens")
