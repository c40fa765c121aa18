"""Calibrate randomness thresholds for candidate secrets against ordinary text.

A *decoy* is a passage of ordinary text formatted as an identifier. A *stratum* is an (encoding,
length bucket) pair, and every passage of every document is assigned to one. An English character
model adds a prior to each stratum, so those with few or no decoys need no special handling.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import product
from string import ascii_lowercase

import numpy as np
import xxhash

from visitlens.llm.randomness import (
    ENCODINGS,
    battery,
    fisher_combined_scores,
    normal_sf,
)

# Decoy lengths. A token's length is rounded down to the nearest bucket, whose decoys look more
# random than longer ones would.
LENGTH_BUCKETS = (8, 12, 16, 20, 24, 32, 40, 48, 64, 96, 128)

PASSAGE_LENGTH = 256
PRIOR_DECOYS = 1000

# Frequencies of a to z, followed by the space, per thousand letters of English text.
_ENGLISH_CHAR_FREQUENCIES = (
    "82 15 28 43 127 22 20 61 70 2 8 40 24 67 75 19 1 60 63 91 28 10 24 2 20 1 220"
)

_NON_ALPHABET_BYTES = {
    encoding: bytes(set(range(128)) - set(alphabet.encode()))
    for encoding, alphabet in ENCODINGS.items()
}


def get_length_bucket(length: int) -> int:
    """Return the decoy length that a token of this length is compared against."""
    return LENGTH_BUCKETS[bisect_right(LENGTH_BUCKETS, length) - 1]


def get_strata(min_length: int) -> list[tuple[str, int]]:
    """Return the (encoding, length bucket) pairs for tokens of at least ``min_length``."""
    return list(
        product(
            ENCODINGS,
            LENGTH_BUCKETS[LENGTH_BUCKETS.index(get_length_bucket(min_length)) :],
        )
    )


def passage_to_identifier(passage: bytes, encoding: str, length: int) -> bytes | None:
    """Concatenate a passage's words into an identifier, or return None if it is too short.

    Words are capitalised if the alphabet is mixed-case. If the alphabet has digits, up to four are
    appended to mimic a year or version suffix.
    """
    alphabet = ENCODINGS[encoding]
    invalid_bytes = _NON_ALPHABET_BYTES[encoding]
    if alphabet.islower():
        cased = passage.lower()
    else:
        cased = passage.upper() if alphabet.isupper() else passage.title()
    suffix = (b"%d" % (xxhash.xxh3_64_intdigest(passage) % 10_000)).translate(
        None, invalid_bytes
    )
    identifier = cased.translate(None, invalid_bytes)[: length - len(suffix)] + suffix
    return identifier if len(identifier) == length else None


def generate_decoys(
    ordinary_text: str, strata: Sequence[tuple[str, int]]
) -> Iterator[tuple[str, bytes]]:
    """Yield (encoding, decoy) per passage, assigning strata round-robin from a hashed offset."""
    text = ordinary_text.encode("ascii", "ignore")
    starts = range(0, len(text), PASSAGE_LENGTH)
    for i, start in enumerate(starts, xxhash.xxh3_64_intdigest(text) % len(strata)):
        encoding, length = strata[i % len(strata)]
        if decoy := passage_to_identifier(
            text[start : start + PASSAGE_LENGTH], encoding, length
        ):
            yield encoding, decoy


def decoy_score_prior(encoding: str, length_bucket: int) -> tuple[float, float]:
    """Return the score mean and standard deviation of decoys drawn at English frequencies."""
    frequencies = list(map(int, _ENGLISH_CHAR_FREQUENCIES.split()))
    letters = np.repeat(
        np.frombuffer(f"{ascii_lowercase} ".encode(), np.uint8), frequencies
    )
    passages = np.random.default_rng(0).choice(
        letters, (PRIOR_DECOYS, 8 * length_bucket)
    )
    decoys = [
        decoy
        for row in passages
        if (decoy := passage_to_identifier(row.tobytes(), encoding, length_bucket))
    ]
    scores = fisher_combined_scores(battery(decoys, encoding))
    return scores.mean(), scores.std()


def fdr_score_threshold(
    encoding: str,
    length_bucket: int,
    scores: np.ndarray,
    candidate_counts: np.ndarray,
    decoy_counts: np.ndarray,
    false_discovery_rate: float,
) -> int:
    """Return a stratum's highest significant score from its counts per score, or -1 if none.

    A score's p-value is the fraction of decoys, observed and prior, that look at least as random.
    The threshold follows the Benjamini-Hochberg procedure, with the number of true nulls estimated
    from the candidates with p > 0.5 (Storey, Taylor and Siegmund, 2004).
    """
    mean, std = decoy_score_prior(encoding, length_bucket)
    tail_counts = np.cumsum(decoy_counts) + PRIOR_DECOYS * normal_sf(
        (mean - scores) / std
    )
    p_values = tail_counts / (decoy_counts.sum() + PRIOR_DECOYS)
    n_true_nulls = min(
        candidate_counts.sum(), 2 * (1 + candidate_counts[p_values > 0.5].sum())
    )
    within_fdr = p_values * n_true_nulls <= false_discovery_rate * np.cumsum(
        candidate_counts
    )
    return int(scores[within_fdr & (p_values <= 0.5)].max(initial=-1))
