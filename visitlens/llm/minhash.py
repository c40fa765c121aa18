"""Shingle sets, MinHash signatures, and a per-task similarity join using an inverted index."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from visitlens.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from visitlens.llm.words import WHITESPACE, split_words

_BITS_PER_SHINGLE = 8
_FOLDS = (
    4,
    1,
)  # Compare bitmaps at a quarter of their width first, which prunes most pairs


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes. Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles; shorter texts get one (none if blank)."""
        words = split_words(texts, WHITESPACE)
        hashes, indices = words.vocabulary()
        starts = words.offsets[:-1] + width * np.arange(len(texts))
        padded = np.zeros(len(indices) + width * (len(texts) + 1), np.uint64)
        padded[concat_ranges(starts, starts + words.counts)] = hashes[indices]

        shingles = padded[:-width]
        for step in range(1, width):
            shingles = shingles * GOLDEN_GAMMA + padded[step : step - width]
        shingles = mix64(shingles)
        ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
        sets = [distinct(shingles[start:end]) for start, end in zip(starts, ends)]
        return cls(
            np.concatenate([shingles[:0], *sets]),
            lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(self.values[start:end])
            for start, end in pairwise(self.offsets)
        ]

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return each set's MinHash signature, as tokens packing a coordinate and its minimum hash.

        A token keeps the low 56 bits of the minimum, since the high bits are mostly zero.
        """
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        tokens = np.zeros((len(non_empty), num_hashes), np.uint64)
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
        )
        for coordinate, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(self.values * multiplier, starts)
            tokens[non_empty, coordinate] = min_hashes << 8 | coordinate
        return tokens.view(np.int64)

    def outlines(self, num_hashes: int) -> list[bytes]:
        """Return a sketch of each set: one byte per MinHash value, followed by a bitmap.

        A sketch is about a fifth of the set's size. Each shingle flips one bit, so the Hamming
        distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
        (Sandes, Teodoro and Melo, 2020). Widths are powers of two, so bitmaps can be XOR-folded.
        """
        signatures = (self.signatures(num_hashes) >> 8).astype(np.uint8)
        sketches = []
        for signature, (start, end) in zip(signatures, pairwise(self.offsets.tolist())):
            width = max(256, 1 << (_BITS_PER_SHINGLE * (end - start)).bit_length())
            flip_counts = np.bincount(
                (self.values[start:end] % width).astype(int), minlength=width
            )
            sketches.append(
                signature.tobytes() + np.packbits(flip_counts & 1).tobytes()
            )
        return sketches


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent`` percent. The false negative probability is at most ``miss_chance`` at the
    threshold, and far lower for more similar pairs. Pairs below the threshold never match.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("need shingle_words >= 1 and 0 < min_percent <= 100")
        if not 0 < self.coordinates <= 256 or self.min_matches < 1:
            raise ValueError(
                "need up to 256 coordinates, and enough of them for miss_chance"
            )

    @property
    def min_matches(self) -> int:
        """The number of MinHash collisions a pair needs to qualify for an exact comparison."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)


class _InvertedIndex:
    """Index from each signature token to the posting list of sets that have it."""

    def __init__(self, signatures: np.ndarray):
        order = np.argsort(signatures, axis=None)
        tokens = signatures.ravel()[order]
        self._signatures = signatures
        self._posted = order // signatures.shape[1]
        self._starts = np.searchsorted(tokens, signatures, side="left")
        self._ends = np.searchsorted(tokens, signatures, side="right")

    def colliding(
        self, probe: int, eligible: np.ndarray, min_matches: int
    ) -> np.ndarray:
        """Return the eligible sets found in at least ``min_matches`` of the probe's posting lists.

        The longest ``min_matches - 1`` lists cannot reach the threshold alone, so only the shorter
        lists are merged. The long lists are then checked only for the resulting candidates (Li,
        Lu and Lu, ICDE 2008).
        """
        starts = self._starts[probe]
        ends = self._ends[probe]
        long_lists, short_lists = np.split(np.argsort(starts - ends), [min_matches - 1])
        postings = self._posted[concat_ranges(starts[short_lists], ends[short_lists])]
        collisions = np.bincount(postings, minlength=len(self._signatures))
        candidates = eligible[collisions[eligible] > 0]
        in_long_lists = (
            self._signatures[candidates][:, long_lists]
            == self._signatures[probe, long_lists]
        )
        return candidates[
            collisions[candidates] + in_long_lists.sum(axis=1) >= min_matches
        ]


class ComparisonGroup:
    """Sketches of the shingle sets to compare, in ascending order of ``sizes``.

    Sets with the same label are already connected and are not compared. If ``sides`` contains both
    values, only sets on opposite sides are compared.
    """

    def __init__(
        self,
        sketches: pa.Array,
        sizes: np.ndarray,
        labels: np.ndarray,
        sides: np.ndarray,
        config: SimilarityConfig,
    ):
        data, offsets = flatten_bytes(sketches)
        coordinates = np.arange(config.coordinates)
        self._lists = _InvertedIndex(
            data[offsets[:-1, None] + coordinates] + (coordinates << 8)
        )
        self._bitmaps = [
            data[start + config.coordinates : end] for start, end in pairwise(offsets)
        ]
        self._sizes = sizes
        self._labels = labels
        self._sides = sides
        self._min_matches = config.min_matches
        self._min_percent = config.min_percent

    def clusters(self) -> np.ndarray:
        """Return a cluster id for each set, shared with all sets that its sketch may match."""
        clusters = np.arange(len(self._sizes))
        for probe, candidates in self._matches(clusters):
            clusters[np.isin(clusters, clusters[candidates])] = clusters[probe]
        return clusters

    def spanning_links(self, sets: ShingleSets) -> Iterator[tuple[int, int]]:
        """Yield label pairs that form a spanning forest over the labels of all matching sets.

        Labels are merged incrementally, so a group of duplicates costs about one comparison per set.
        """
        labels, sizes = self._labels.copy(), self._sizes
        for probe, candidates in self._matches(labels):
            probe_shingles = sets.values[sets.offsets[probe] : sets.offsets[probe + 1]]
            candidate_shingles = sets.values[
                concat_ranges(sets.offsets[candidates], sets.offsets[candidates + 1])
            ]
            is_shared = (
                probe_shingles.take(
                    np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1]
            )
            union = sizes[probe] + sizes[candidates] - intersection
            for label in set(
                labels[
                    candidates[100 * intersection >= self._min_percent * union]
                ].tolist()
            ):
                labels[labels == label] = labels[probe]
                yield int(labels[probe]), label

    def _matches(self, groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set with the later sets that pass the size, bitmap and MinHash filters.

        Pairs with the same value in ``groups`` are skipped. Callers may merge groups while iterating.
        """
        sizes = self._sizes
        labels = self._labels
        sides = self._sides
        min_percent = self._min_percent
        candidate_ends = np.searchsorted(min_percent * sizes, 100 * sizes, side="right")
        is_self_join = sides.min() == sides.max()
        for width, same_width in groupby(
            range(len(sizes) - 1), lambda i: len(self._bitmaps[i])
        ):
            probes = list(same_width)
            first = probes[0]
            folded_bitmaps = [
                self._folded(first, candidate_ends[probes[-1]], width // fold)
                for fold in _FOLDS
            ]
            for probe in probes:
                eligible = (labels != labels[probe]) & (
                    is_self_join | (sides != sides[probe])
                )
                eligible &= groups != groups[probe]
                candidates = probe + np.flatnonzero(
                    eligible[probe : candidate_ends[probe]]
                )
                for bitmaps in folded_bitmaps:
                    differing_bits = np.bitwise_count(
                        bitmaps[candidates - first] ^ bitmaps[probe - first]
                    )
                    distance_bound = (100 - min_percent) * (
                        sizes[probe] + sizes[candidates]
                    )
                    candidates = candidates[
                        (100 + min_percent) * differing_bits.sum(axis=1, dtype=int)
                        <= distance_bound
                    ]
                if len(candidates) and len(
                    candidates := self._lists.colliding(
                        probe, candidates, self._min_matches
                    )
                ):
                    yield probe, candidates

    def _folded(self, start: int, end: int, width: int) -> np.ndarray:
        """XOR-fold bitmaps ``start:end`` to ``width`` bytes each, as rows of 64-bit words."""
        reshaped = (bitmap.reshape(-1, width) for bitmap in self._bitmaps[start:end])
        return np.stack(
            [np.bitwise_xor.reduce(segments) for segments in reshaped]
        ).view(np.uint64)
