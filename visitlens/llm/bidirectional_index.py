"""A bidirectional FM-index over a vocabulary, with search schemes that allow one edit.

The words are concatenated with delimiters. A pattern is represented by synchronised suffix array
intervals in that text and in its reverse, so it can be extended in either direction (Lam et al.,
BIBM 2009). All operations are vectorised over arrays of patterns.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from visitlens.llm.arrays import code_points, lengths_to_offsets, concat_ranges
from visitlens.llm.fm_index import SEPARATOR, RankBitVector, suffix_array

_WORD_DELIMITER = SEPARATOR + 1
_LEFT, _RIGHT = -1, 1

# Row indices of an intervals array: the start in the index for the current extension direction,
# the start in the opposite index, and the interval size.
_OWN, _OTHER, _SIZE = range(3)


class _DirectionalIndex:
    """A wavelet tree over a text's Burrows-Wheeler transform (BWT), most significant bit first.

    Descending in this order also counts the smaller symbols in an interval, which gives the
    offset needed to update the interval in the opposite index.
    """

    def __init__(self, bwt: np.ndarray):
        counts, self._levels = np.bincount(bwt), []
        for bit in reversed(range((len(counts) - 1).bit_length())):
            is_set = bwt >> bit & 1 == 1
            self._levels.append((bit, RankBitVector(is_set)))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])
        leaf_starts = np.flatnonzero(np.append(True, bwt[1:] != bwt[:-1]))
        self._leaf_to_suffix = lengths_to_offsets(counts)
        self._leaf_to_suffix[bwt[leaf_starts]] -= leaf_starts

    @staticmethod
    def _children(
        level: RankBitVector, intervals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start, other_start, size = intervals
        ones_before = level.rank(start)
        ones = level.rank(start + size) - ones_before
        return (
            np.stack([start - ones_before, other_start, size - ones]),
            np.stack([level.zeros + ones_before, other_start + size - ones, ones]),
        )

    def extend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Extend each pattern by its symbol and return the updated intervals."""
        for bit, level in self._levels:
            zero_child, one_child = self._children(level, intervals)
            intervals = np.where(symbols >> bit & 1, one_child, zero_child)
        intervals[_OWN] += self._leaf_to_suffix[symbols]
        return intervals

    def branch(
        self, intervals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pattern index, symbol and intervals of each one-symbol extension found."""
        patterns = np.arange(intervals.shape[1])
        symbols = np.zeros(intervals.shape[1], np.int64)
        for bit, level in self._levels:
            intervals = np.hstack(self._children(level, intervals))
            non_empty = intervals[_SIZE] > 0
            intervals = intervals[:, non_empty]
            patterns = np.tile(patterns, 2)[non_empty]
            symbols = np.concatenate([symbols, symbols | 1 << bit])[non_empty]
        intervals[_OWN] += self._leaf_to_suffix[symbols]
        return patterns, symbols, intervals


class VocabularyIndex:
    """An index of distinct words for finding those one deletion or substitution from another."""

    def __init__(self, words: Sequence[str]):
        self._starts = lengths_to_offsets([len(word) + 1 for word in words]) + 1
        alphabet, char_ids = np.unique(code_points("".join(words)), return_inverse=True)
        dtype = np.min_scalar_type(_WORD_DELIMITER + len(alphabet))
        self._text = np.full(self._starts[-1], _WORD_DELIMITER, dtype)
        self._text[concat_ranges(self._starts[:-1], self._starts[1:] - 1)] = (
            _WORD_DELIMITER + 1 + char_ids
        )

        self._sides, self._word_at = {}, {}
        for step in (_LEFT, _RIGHT):
            text = np.append(self._text[::-step], SEPARATOR).astype(dtype)
            order = suffix_array(text)
            self._sides[step] = _DirectionalIndex(text[order - 1])
            # Suffixes that start with a delimiter sort first, and each maps to one word.
            positions = order[: len(words) + 2] + 1
            positions = positions if step == _LEFT else len(self._text) - positions
            self._word_at[step] = (
                np.searchsorted(self._starts, positions, side="right") - 1
            )

    def neighbours(
        self, words: np.ndarray, edit_starts: np.ndarray, edit_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word, neighbour) pairs with one deletion or substitution in the edit range.

        One side of the range is matched exactly, outwards to the word delimiter. The search then
        reverses direction and matches the range with one edit. Only the first character of a
        repeated run can be deleted, so non-overlapping ranges produce no duplicate pairs.
        """
        starts = self._starts[words]
        ends = self._starts[words + 1] - 1
        first = starts + edit_starts
        last = starts + edit_ends - 1
        widths = edit_ends - edit_starts
        prefix_first = first - starts >= ends - 1 - last
        schemes = [
            (_RIGHT, prefix_first, first, starts - 1),
            (_LEFT, ~prefix_first, last, ends),
        ]
        for step, mask, origins, delimiters in schemes:
            intervals = self._match_exactly(
                origins[mask] - step, delimiters[mask], -step
            )
            swapped = intervals[[_OTHER, _OWN, _SIZE]]
            for query_ids, suffixes in self._cross(
                swapped, origins[mask], widths[mask], step
            ):
                yield words[mask][query_ids], self._word_at[step][suffixes]

    def _match_exactly(
        self, first: np.ndarray, last: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the intervals of each substring from ``first`` to ``last``, inclusive."""
        intervals = np.tile([[0], [0], [len(self._text) + 1]], len(first))
        active, pos = np.arange(len(first)), first
        while len(active):
            intervals[:, active] = self._sides[step].extend(
                intervals[:, active], self._text[pos]
            )
            has_more = pos != last[active]
            active = active[has_more]
            pos = pos[has_more] + step
        return intervals

    def _cross(
        self, exact: np.ndarray, origins: np.ndarray, widths: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and suffix ranks of whole-word matches with one edit.

        ``exact`` holds the intervals of the queries in ``exact_ids``, which have no edit yet.
        """
        index = self._sides[step]
        exact_ids = np.arange(len(origins))
        inexact_ids = exact_ids[:0]
        inexact = exact[:, :0]
        depth = 0
        while len(exact_ids) or len(inexact_ids):
            pos = origins[exact_ids] + step * depth
            can_delete = self._text[pos] != self._text[pos - 1]
            patterns, symbols, extended = index.branch(exact)
            is_match = symbols == self._text[pos[patterns]]
            is_substitution = ~is_match & (symbols > _WORD_DELIMITER)

            next_symbols = self._text[origins[inexact_ids] + step * depth]
            inexact = index.extend(inexact, next_symbols)
            non_empty = inexact[_SIZE] > 0
            is_complete = next_symbols == _WORD_DELIMITER
            yield inexact_ids[non_empty & is_complete], inexact[
                _OWN, non_empty & is_complete
            ]

            depth = depth + 1
            has_more = non_empty & ~is_complete
            inexact_ids = np.concatenate(
                [
                    inexact_ids[has_more],
                    exact_ids[can_delete],
                    exact_ids[patterns[is_substitution]],
                ]
            )
            inexact = np.hstack(
                [
                    inexact[:, has_more],
                    exact[:, can_delete],
                    extended[:, is_substitution],
                ]
            )
            in_edit_range = is_match & (depth < widths[exact_ids[patterns]])
            exact_ids = exact_ids[patterns[in_edit_range]]
            exact = extended[:, in_edit_range]
