"""An FM-index over a sequence of integers (Ferragina and Manzini, FOCS 2000).

All operations are vectorised over arrays of queries, so the inner loops run in NumPy.
"""

import numpy as np

from visitlens.llm.arrays import lengths_to_offsets

SEPARATOR = 0


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._blocks = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._blocks.view(np.uint8)[: len(packed)] = packed
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[block] + np.bitwise_count(self._blocks[block] & mask)


class WaveletTree:
    """A wavelet tree, stored with one bit vector per level (Claude and Navarro, SPIRE 2012)."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = symbols & 1 << level != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    @staticmethod
    def _descend(
        level: RankBitVector, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(bits, level.zeros + ones, positions - ones)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, plus all smaller symbols overall.

        Levels run from the least to the most significant bit, so the leaves are in symbol order
        and the final position equals this sum, the LF mapping used by backward search.
        """
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, symbols >> bit & 1, positions)
        return positions

    def rank_of_own(self, positions: np.ndarray) -> np.ndarray:
        """Return the :meth:`rank` of the symbol stored at each position."""
        for level in self._levels:
            positions = self._descend(level, level[positions], positions)
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``symbols`` must end with a separator.

    Separators sort first, ordered by position, so no comparison extends past one. Each pass
    re-sorts only the suffixes that are still tied.
    """
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols)
    rank = lengths_to_offsets(counts)[symbols]
    rank[order[: counts[SEPARATOR]]] = np.arange(counts[SEPARATOR])

    tied = np.arange(counts[SEPARATOR], len(symbols))
    length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + length]
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied.compress(~(is_group_start[:-1] & is_group_start[1:]))
        length = 2 * length
    return order


class FMIndex:
    """A phrase index over symbols below ``alphabet_size``. Matches never span a ``SEPARATOR``."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int, sample_every: int = 16):
        symbols = np.append(symbols, SEPARATOR).astype(
            np.min_scalar_type(alphabet_size)
        )
        order = suffix_array(symbols)
        bwt = symbols[order - 1]
        self._size = len(symbols)
        self._tree = WaveletTree(bwt, alphabet_size)

        # LF mapping cannot cross a separator, so always sample the position that follows one.
        is_sampled = (order % sample_every == 0) | (bwt == SEPARATOR)
        self._sampled = RankBitVector(is_sampled)
        self._samples = order.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range of each pattern ``symbols[start:end]``, as two rows.

        Backward search stops early on an empty range. Patterns with a separator never match.
        """
        bounds = np.tile([[0], [self._size]], len(starts))
        active, pos = np.arange(len(starts)), ends - 1
        while len(active):
            is_known = symbols[pos] != SEPARATOR
            bounds[:, active[~is_known]] = 0
            active, pos = active[is_known], pos[is_known]
            low, high = bounds[:, active] = self._tree.rank(
                symbols[pos], bounds[:, active]
            )
            has_more = (low < high) & (pos > starts[active])
            active, pos = active[has_more], pos[has_more] - 1
        return bounds

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Map suffix array indices to text positions by stepping back to a sampled suffix."""
        positions = np.empty_like(suffixes)
        active = np.arange(len(suffixes))
        steps = 0
        while len(active):
            is_sampled = self._sampled[suffixes]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(suffixes[is_sampled])] + steps
            )
            active = active[~is_sampled]
            suffixes = self._tree.rank_of_own(suffixes[~is_sampled])
            steps += 1
        return positions
