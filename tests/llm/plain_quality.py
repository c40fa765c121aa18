"""Per-document reference implementation of co-training, with dense matrices and Newton's method."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tests.llm.support import tokenize_words
from visitlens.llm.arrays import mix64


def content(text: str) -> dict[int, float]:
    words = [
        258 + xxh3_64_intdigest(word.encode()) % (2**16 - 258)
        for word in tokenize_words(text)
    ]
    counts = Counter(words)
    counts[256], counts[257] = len(words) - len(set(words)), sum(
        a == b for a, b in pairwise(words)
    )
    freqs = {column: count / max(len(words), 1) for column, count in counts.items()}
    freqs |= {
        byte: count / len(text.encode())
        for byte, count in Counter(text.encode()).items()
    }
    return {
        column: float(np.float16(math.sqrt(freq))) for column, freq in freqs.items()
    }


def metadata(text: str, tags: list[int]) -> dict[int, float]:
    size = len(text.encode()) + 1
    compressed = pa.Codec("zstd", 1).compress(text.encode())
    bucket_specs = [
        (1, text.count("\n") + 1),
        (8, text.count(" ") + 1),
        (8, len(compressed)),
    ]
    buckets = [
        128 * math.floor(steps * math.log2(size / count))
        for steps, count in bucket_specs
    ]
    features = [
        size.bit_length(),
        *buckets,
        *(bucket + size.bit_length() for bucket in buckets),
    ]
    keys = [8 * feature + index for index, feature in enumerate(features)] + tags
    return Counter((mix64(np.array(keys).astype(np.uint64)) % 2**16).tolist())


def coordinates(rows: list[dict[int, float]]) -> np.ndarray:
    """Project rows onto an orthonormal basis of their span, leaving ridge regression unchanged."""
    columns = sorted(set().union(*rows))
    dense = np.array([[row.get(column, 0) for column in columns] for row in rows])
    return np.linalg.qr(dense.T, mode="r").T


def chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def logits_of_all(
    rows: np.ndarray, examples: list[tuple[int, int]], ridge: float
) -> np.ndarray:
    rows, (indices, labels) = (
        np.column_stack([rows, np.ones(len(rows))]),
        np.array(examples).T,
    )
    x_train = rows[indices]
    weights = np.zeros(rows.shape[1])
    penalty = np.diag([ridge] * (len(weights) - 1) + [0])
    for _ in range(15):
        p = chance(x_train @ weights)
        hessian = x_train.T * (p * (1 - p)) @ x_train + penalty
        weights -= np.linalg.solve(
            hessian, x_train.T @ (p - labels) + penalty @ weights
        )
    return rows @ weights


def calibrate_logits(
    held_out: np.ndarray, labels: np.ndarray, *other_logits: np.ndarray
) -> list[np.ndarray]:
    n_positive = sum(labels)
    n_negative = sum(1 - labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    params, prior = np.zeros(len(held_out) + 1), np.diag([1] * len(held_out) + [0])
    for _ in range(500):
        terms = np.vstack([np.exp(params[:-1, None]) * held_out, np.ones(len(labels))])
        p = chance(terms[:-1].sum(axis=0) + params[-1])
        hessian = terms * (p * (1 - p)) @ terms.T + prior + np.eye(len(params))
        params -= np.linalg.solve(hessian, terms @ (p - targets) + prior @ params) / 4
    return [
        np.exp(params[:-1]) @ logits + params[-1]
        for logits in (held_out, *other_logits)
    ]


def scores(
    docs: list[tuple], tags: dict, labels: dict[int, int], sort_keys: dict
) -> list[tuple]:
    """Return each document's id, score, keep flag and two view scores. ``sort_keys`` break ties."""
    ids = [doc_id for doc_id, _ in docs]
    ridges = (0.01, 1.0)
    features = [content(text) for _, text in docs], [
        metadata(text, tags[n]) for n, text in docs
    ]
    views = [coordinates(rows) for rows in features]
    sorted_rows = sorted(range(len(ids)), key=lambda row: sort_keys[ids[row]])
    labeled = [
        (row, label)
        for label in (0, 1)
        for row in sorted_rows
        if labels.get(ids[row]) == label
    ]
    labeled_rows, y_true = np.array(labeled).T

    examples = [labeled.copy(), labeled.copy()]
    seen = {sort_keys[ids[row]] for row in labeled_rows}
    for _ in range(3):
        unlabeled = {
            sort_keys[ids[row]]: row
            for row in sorted_rows
            if sort_keys[ids[row]] not in seen
        }.values()
        for teacher, logits in enumerate(
            list(map(logits_of_all, views, examples, ridges))
        ):
            for label, margins in enumerate([-logits, logits]):
                confident_rows = [
                    row for row in unlabeled if chance(margins[row]) >= 0.95
                ]
                quota = math.ceil(200 * sum(y_true == label) / len(y_true))
                for row in sorted(confident_rows, key=lambda row: -margins[row])[
                    :quota
                ]:
                    examples[1 - teacher].append((row, label))
                    seen.add(sort_keys[ids[row]])

    calibrated = []
    for rows, view_examples, ridge in zip(views, examples, ridges):
        held_out = np.zeros(len(labeled))
        for fold in range(4):
            train_set = [
                example for example in view_examples if example not in labeled[fold::4]
            ]
            held_out[fold::4] = logits_of_all(rows, train_set, ridge)[
                labeled_rows[fold::4]
            ]
        calibrated.append(
            calibrate_logits(
                held_out[None], y_true, logits_of_all(rows, view_examples, ridge)[None]
            )
        )
    held_out, view_logits = map(np.array, zip(*calibrated))
    _, combined = calibrate_logits(held_out, y_true, view_logits)
    return list(zip(ids, chance(combined), combined >= 0, *chance(view_logits)))
