"""Vectorized byte-pair encoding (BPE) merges over flat NumPy arrays of symbols.

Follows SentencePiece: merge the adjacent pair that forms the best-ranked piece, taking the leftmost
on a tie, until no pair forms a piece. Each step finds the lowest rank in every word, applies those
merges together, and compacts the arrays, dropping the words that are finished.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visitlens.llm.arrays import (
    code_points,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack,
)

# Each merge in a word costs one step, so long words are split into chunks of about this length.
CHUNK_LENGTH = 96

_NO_MERGE = np.iinfo(np.int32).max
_BIGRAM_SLOTS = 1 << 20


def _bigram_slots(characters: np.ndarray) -> np.ndarray:
    return (characters[:-1] * 1031 + characters[1:]) & (_BIGRAM_SLOTS - 1)


@dataclass(frozen=True)
class MergeTable:
    """Lookup table from a pair of symbols to its merged piece and rank.

    A symbol is a piece id, or the complement ``~c`` of an out-of-vocabulary code point.
    """

    _character_ids: np.ndarray
    _piece_lengths: np.ndarray
    _joinable: np.ndarray
    _pairs: np.ndarray
    _results: np.ndarray
    _ranks: np.ndarray

    @classmethod
    def of(cls, pieces: Mapping[str, tuple[int, float]]) -> "MergeTable":
        """Build a table from piece ids and scores. Higher scores merge first; ties share a rank."""

        def get_symbol(text: str) -> int | None:
            return (
                pieces[text][0]
                if text in pieces
                else ~ord(text) if len(text) == 1 else None
            )

        scores = sorted({score for _, score in pieces.values()}, reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        character_ids = np.full(
            code_points("".join(pieces)).max(initial=0) + 2, -1, np.int32
        )
        lengths = np.ones(
            max((piece_id for piece_id, _ in pieces.values()), default=0) + 1, np.int64
        )
        joinable = np.zeros(_BIGRAM_SLOTS, bool)
        merges = [(np.iinfo(np.int64).max, 0, _NO_MERGE)]
        for text, (piece_id, score) in pieces.items():
            lengths[piece_id] = len(text)
            joinable[_bigram_slots(code_points(text))] = True
            if len(text) == 1:
                character_ids[ord(text)] = piece_id
            for split_pos in range(1, len(text)):
                left = get_symbol(text[:split_pos])
                right = get_symbol(text[split_pos:])
                if left is not None and right is not None:
                    merges.append(
                        ((left << 32) + right, piece_id, rank_by_score[score])
                    )
        pairs, results, ranks = np.array(sorted(merges)).T.copy()
        return cls(
            character_ids, lengths, joinable, pairs, results, ranks.astype(np.int32)
        )

    def merge(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to texts given as flat code points and return the symbols and their offsets.

        Words are split between adjacent characters that never occur together in a piece, since no
        merge can cross there. Chunk splits within a long word are speculative: the result is final
        only if re-encoding the text of each adjacent pair of symbols gives that same pair. Splits
        that fail this check are removed and the merge is retried.
        """
        character_ids = self._character_ids.take(characters, mode="clip")
        symbols = np.where(character_ids < 0, ~characters.view(np.int32), character_ids)
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[_bigram_slots(characters)]
        is_boundary[offsets] = True
        splits = self._likely_seams(symbols, np.flatnonzero(is_boundary))
        is_boundary[splits] = True
        while True:
            boundaries = np.flatnonzero(is_boundary)
            merged, starts = self._merge_words(pack(symbols, boundaries))
            right_indices = starts[np.searchsorted(boundaries, splits)]
            is_valid = self._stay_apart(
                symbols, splits, merged[right_indices - 1], merged[right_indices]
            )
            if is_valid.all():
                return merged, starts[np.searchsorted(boundaries, offsets)]
            is_boundary[splits], splits = is_valid, splits[is_valid]

    def _likely_seams(self, symbols: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Propose splits in long words, at the first piece boundary from each ``CHUNK_LENGTH`` step.

        Each split is found by merging a window from the previous split to the target position plus
        a lookahead. Uncached windows are merged in batches until the splits converge. A run of one
        repeated character produces only a few distinct windows.
        """
        lookahead = CHUNK_LENGTH // 2
        long_words = np.flatnonzero(np.diff(boundaries) > CHUNK_LENGTH + lookahead)
        splits, shift_by_window = {}, {}
        while True:
            uncached = set()
            for split, end in zip(
                boundaries[long_words].tolist(), boundaries[long_words + 1].tolist()
            ):
                for target in range(
                    split + CHUNK_LENGTH, end - lookahead, CHUNK_LENGTH
                ):
                    if (
                        window := symbols[split : target + lookahead].tobytes()
                    ) in shift_by_window:
                        splits[target] = target + shift_by_window[window]
                    else:
                        uncached.add(window)
                    split = splits.setdefault(target, target)
            if not (windows := list(uncached)):
                return np.array(list(splits.values()), np.int64)
            ends = lengths_to_offsets(
                self._lengths(self._merge_words(pa.array(windows))[0])
            )
            targets = (
                np.cumsum([len(window) for window in windows]) // symbols.itemsize
                - lookahead
            )
            shift_by_window.update(
                zip(windows, (ends[np.searchsorted(ends, targets)] - targets).tolist())
            )

    def _stay_apart(
        self,
        symbols: np.ndarray,
        splits: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Check whether re-encoding the two pieces around each split gives the same two pieces."""
        left_lengths = self._lengths(left)
        right_lengths = self._lengths(right)
        pair_texts = pack(
            symbols[concat_ranges(splits - left_lengths, splits + right_lengths)],
            lengths_to_offsets(left_lengths + right_lengths),
        )
        merged, starts = self._merge_words(pair_texts)
        return (np.diff(starts) == 2) & (merged[starts[:-1]] == left)

    def _merge_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the final symbols and offsets of packed words, merging each distinct word once."""
        encoded = pc.dictionary_encode(words)
        finished = zip(*self._merge_steps(*unpack(encoded.dictionary, np.int32)))
        word_ids, lengths, merged = map(np.concatenate, finished)
        starts = lengths_to_offsets(lengths)
        positions = np.argsort(word_ids)[encoded.indices.to_numpy()]
        return merged[
            concat_ranges(starts[positions], starts[positions + 1])
        ], lengths_to_offsets(lengths[positions])

    def _merge_steps(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield the ids, lengths and flat symbols of the words that finish at each step.

        ``ranks`` holds the rank of the pair that starts at each symbol.
        """
        word_ids = np.arange(len(offsets) - 1)
        lengths = np.diff(offsets)
        ranks, _ = self._look_up(symbols, np.roll(symbols, -1))
        while True:
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks < _NO_MERGE
            keep_mask = np.repeat(is_active, lengths)
            yield word_ids[~is_active], lengths[~is_active], symbols[~keep_mask]
            if not is_active.any():
                return

            best_indices = np.flatnonzero(ranks == np.repeat(min_ranks, lengths))
            merge_indices = best_indices[
                np.searchsorted(best_indices, offsets[:-1][is_active])
            ]
            _, results = self._look_up(
                symbols[merge_indices], symbols[merge_indices + 1]
            )
            keep_mask[merge_indices + 1] = False
            indices_in_word = merge_indices - offsets[:-1][is_active]

            word_ids = word_ids[is_active]
            lengths = lengths[is_active] - 1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            offsets = lengths_to_offsets(lengths)
            merge_indices = offsets[:-1] + indices_in_word
            symbols[merge_indices] = results
            for pair_starts in (merge_indices - 1, merge_indices):
                ranks[pair_starts], _ = self._look_up(
                    symbols[pair_starts], symbols.take(pair_starts + 1, mode="wrap")
                )

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's rank and merged piece id. The id is valid only if the pair merges."""
        pairs = (left.astype(np.int64) << 32) + right
        indices = np.searchsorted(self._pairs, pairs)
        ranks = np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)
        return ranks, self._results[indices]

    def _lengths(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < 0, 1, self._piece_lengths[np.maximum(symbols, 0)])
