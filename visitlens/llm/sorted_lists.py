"""No-random-access (NRA) top-k search over one shard of vectors (Fagin, Lotem and Naor, 2001).

Each dimension is a median-centered list sorted by signed value. Lists are scanned inwards from
both ends: the end matching the sign of the query weight holds the highest contributions, and the
other end the lowest. All lists are scanned to a common *radius*, which bounds every unread value.
A candidate's score therefore differs from its partial score by at most the radius times its unread
weight, and both sums can be updated incrementally. A query terminates once no candidate outside
its top k can reach the k-th highest lower bound.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from visitlens.llm.arrays import distinct

# Cumulative fraction of entries scanned after each batch. The first batches are small.
SCAN_DEPTHS = (0.001, 0.003, 0.01, 0.03, 0.09, 0.2, 0.45, 0.7, 0.85, 0.95, 0.99, 1.0)

_PROBE_DEPTH = 0.01
_QUERY_BATCH_SIZE = 32
_GROUPS_PER_RANK = 16


@dataclass(frozen=True)
class _EntryBatch:
    """Entries read in one scan step: the affected ``rows``, a mask of new entries, and values.

    If a batch affects most rows, it stores all of them and ``rows`` is None.
    """

    depth: float
    radius: float
    rows: np.ndarray | None
    is_new: np.ndarray
    values: np.ndarray


def _top_k_candidate_rows(bounds: np.ndarray, k: int) -> np.ndarray:
    """Return a small superset of the rows that reach the k-th highest bound in any column.

    Rows are assigned to groups round-robin. The k-th highest group maximum never exceeds that
    bound and is much cheaper to compute.
    """
    num_groups = _GROUPS_PER_RANK * k
    if len(bounds) < 2 * num_groups:
        return np.arange(len(bounds))
    maxima = (
        bounds[len(bounds) % num_groups :]
        .reshape(-1, num_groups, bounds.shape[1])
        .max(axis=0)
    )
    return distinct(
        np.flatnonzero(bounds >= _top_k_bounds(maxima, k)[0]) // bounds.shape[1]
    )


def _top_k_bounds(bounds: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` highest bounds per column (all if fewer), with the smallest first."""
    return np.partition(bounds, kth := -min(k, len(bounds)), axis=0)[kth:]


class _CandidateScores:
    """Partial scores and bounds for a set of candidates (rows) and queries (columns).

    A candidate that has been pruned for a query has a partial score of ``-inf``.
    """

    def __init__(self, lists: "SortedLists", weights: np.ndarray, excluded: np.ndarray):
        self.queries = np.arange(len(weights))
        self.candidates = np.arange(lists.size)
        dtype = lists.sum_type(weights)
        self._rounding = lists.rounding(weights)
        self._weights = weights.T.astype(dtype)
        self._partial = np.tile(
            (weights @ lists.medians).astype(dtype), (lists.size, 1)
        )
        self._partial[excluded[excluded >= 0], excluded >= 0] = -np.inf
        self._unread = np.tile(np.abs(self._weights).sum(axis=0), (lists.size, 1))
        self._spare = np.empty((2, self._partial.size), dtype)

    def read(self, batch: _EntryBatch) -> None:
        """Update the remaining candidates' partial scores and unread weights from a batch."""
        positions, rows = slice(None), self.candidates
        if batch.rows is not None:
            intersection = np.intersect1d(
                rows, batch.rows, assume_unique=True, return_indices=True
            )
            _, positions, rows = intersection
        elif len(rows) == len(batch.values):
            rows = positions
        values = batch.values[rows]
        score_delta, weight_delta = self._tables(len(values))
        self._partial[positions] += np.matmul(values, self._weights, out=score_delta)
        self._unread[positions] -= np.matmul(
            batch.is_new[rows], np.abs(self._weights), out=weight_delta
        )

    def bounds(self, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds. The arrays are valid until the next method call."""
        lower, margin = self._tables(len(self.candidates))
        np.multiply(self._unread, radius, out=margin)
        if self._rounding.any():
            margin += self._rounding
        return np.subtract(self._partial, margin, out=lower), np.add(
            self._partial, margin, out=margin
        )

    def prune(self, radius: float, min_scores: np.ndarray, k: int) -> np.ndarray:
        """Prune candidates that cannot reach a query's top k and return a mask of the rest."""
        lower, upper = self.bounds(radius)
        top_rows = _top_k_candidate_rows(lower, k)
        threshold = np.maximum(
            _top_k_bounds(lower[top_rows], k)[0], min_scores[self.queries]
        )
        limits = np.finfo(upper.dtype)
        is_active = upper >= threshold.clip(limits.min, limits.max).astype(upper.dtype)

        # Break ties by keeping the first k candidates whose exact score equals the threshold.
        if (
            tied := (upper[top_rows] == threshold) & (lower[top_rows] == threshold)
        ).any():
            is_active[top_rows] &= ~tied | (np.cumsum(tied, axis=0) <= k)
        np.copyto(self._partial, -np.inf, where=~is_active)
        return is_active

    def keep(self, candidate_mask: np.ndarray, query_mask: np.ndarray) -> None:
        """Retain only the candidates and queries selected by the masks."""
        self.candidates, self.queries = (
            self.candidates[candidate_mask],
            self.queries[query_mask],
        )
        self._weights, self._rounding = (
            self._weights[:, query_mask],
            self._rounding[query_mask],
        )
        if not (candidate_mask.all() and query_mask.all()):
            self._partial = self._partial[candidate_mask].compress(query_mask, axis=1)
            self._unread = self._unread[candidate_mask].compress(query_mask, axis=1)

    def _tables(self, num_rows: int) -> Iterator[np.ndarray]:
        """Return two reusable buffers. Allocating per batch would cost more than the arithmetic."""
        shape = num_rows, len(self.queries)
        return (
            buffer[: num_rows * len(self.queries)].reshape(shape)
            for buffer in self._spare
        )


class SortedLists:
    """Per-dimension sorted lists over integer vectors, built once and reused across queries.

    Each query is a row of ``weights``. ``excluded`` gives the index of the vector to exclude for
    each query, or -1 for none.
    """

    def __init__(self, vectors: np.ndarray):
        vectors = vectors.astype(float)
        order = np.argsort(vectors, axis=0)
        lists = np.take_along_axis(vectors, order, axis=0)
        self.size = len(vectors)
        self.medians = lists[len(vectors) // 2]
        self._largest, lists = np.abs(vectors).max(), lists - self.medians

        self._runs = []
        distances = np.abs(lists)
        outer_radius = np.inf
        dtype = self.sum_type(np.ones((1, 1)))
        radii = np.quantile(distances, 1 - np.array(SCAN_DEPTHS[:-1]), method="higher")
        for depth, radius in zip(SCAN_DEPTHS, [*radii, 0]):
            if radius < outer_radius:
                positions, dimensions = np.nonzero(
                    (distances > radius) & (distances <= outer_radius)
                )
                values = np.zeros(vectors.shape, dtype)
                values[order[positions, dimensions], dimensions] = lists[
                    positions, dimensions
                ]
                rows = np.flatnonzero(values.any(axis=1))
                outer_radius = float(radius)
                rows, values = (
                    (None, values)
                    if 2 * len(rows) > self.size
                    else (rows, values[rows])
                )
                self._runs.append(
                    _EntryBatch(
                        depth, outer_radius, rows, (values != 0).astype(dtype), values
                    )
                )

    def _reach(self, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on the magnitude of each query's weights, sums and score bounds."""
        return 8 * max(self._largest, 1) * np.abs(weights).sum(axis=1).clip(1)

    def sum_type(self, weights: np.ndarray) -> type:
        """Return float32 if it represents all sums for these queries exactly, otherwise float64."""
        return np.float32 if self._reach(weights).max() < 2.0**24 else np.float64

    def rounding(self, weights: np.ndarray) -> np.ndarray:
        """Return the maximum rounding error in each query's bounds, or 0 if float64 is exact."""
        max_magnitude = self._reach(weights) * weights.any(axis=1)
        if not np.isfinite(max_magnitude).all():
            raise OverflowError("inner products exceed the range of a double")
        return np.where(
            max_magnitude < 2.0**53,
            0,
            max_magnitude * (weights.shape[1] + len(SCAN_DEPTHS)) * 2.0**-52,
        )

    def scout(self, weights: np.ndarray, excluded: np.ndarray, k: int) -> np.ndarray:
        """Return each query's ``k`` highest lower bounds after a shallow scan of the list ends."""
        batches = [batch for batch in self._runs if batch.depth <= _PROBE_DEPTH]
        top_bounds = []
        for _, scores in self._contests(weights, excluded):
            for batch in batches:
                scores.read(batch)
            lower, _ = scores.bounds(batches[-1].radius)
            top_bounds.append(
                _top_k_bounds(lower[_top_k_candidate_rows(lower, k)], k).T
            )
        return np.vstack(top_bounds, dtype=float)

    def finalists(
        self, weights: np.ndarray, excluded: np.ndarray, k: int, min_scores: np.ndarray
    ) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Yield the scan depth and paired query and vector indices as queries terminate.

        The pairs include each query's top ``k`` vectors that meet its minimum score, with ties
        broken by lowest vector index. A query returns more than ``k`` only if the k-th score is
        tied or within rounding error of another.
        """
        for offset, scores in self._contests(weights, excluded):
            for batch in self._runs:
                scores.read(batch)
                is_active = scores.prune(batch.radius, min_scores[offset:], k)
                if batch.radius > 0 and len(is_active) > k and is_active.all():
                    continue
                is_pending = (is_active.sum(axis=0) > k) & (batch.radius > 0)
                if not is_pending.all():
                    rows, columns = np.nonzero(is_active & ~is_pending)
                    yield batch.depth, offset + scores.queries[
                        columns
                    ], scores.candidates[rows]
                if not is_pending.any():
                    break
                scores.keep((is_active & is_pending).any(axis=1), is_pending)

    def _contests(
        self, weights: np.ndarray, excluded: np.ndarray
    ) -> Iterator[tuple[int, _CandidateScores]]:
        for offset in range(0, len(weights), _QUERY_BATCH_SIZE):
            query_slice = slice(offset, offset + _QUERY_BATCH_SIZE)
            yield offset, _CandidateScores(
                self, weights[query_slice].astype(float), excluded[query_slice]
            )
