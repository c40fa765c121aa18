"""Per-token reference implementation of randomness tests, decoys and false discovery control."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import NormalDist

from xxhash import xxh3_64_intdigest

from visitlens.llm.decoys import decoy_score_prior
from visitlens.llm.randomness import ENCODINGS

CANDIDATE_PATTERN = re.compile("[A-Za-z0-9+/_-]{20,}")
LENGTH_BUCKETS = (20, 24, 32, 40, 48, 64, 96, 128)
STRATA = [(encoding, bucket) for encoding in ENCODINGS for bucket in LENGTH_BUCKETS]


def normal_sf(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def run_randomness_tests(token: str, encoding: str) -> list[float]:
    base = len(ENCODINGS[encoding])
    values = [ENCODINGS[encoding].index(c) for c in token]

    def chi2_p_value(bins: int) -> float:
        observed, widths = (
            Counter(v * bins // base for v in seq) for seq in (values, range(base))
        )
        expected = {cell: len(token) * width / base for cell, width in widths.items()}
        statistic = sum(
            (observed[cell] - count) ** 2 / count for cell, count in expected.items()
        )
        variance = 2 / (9 * (bins - 1))
        return normal_sf(
            (math.cbrt(statistic / (bins - 1)) - 1 + variance) / math.sqrt(variance)
        )

    coarse_bins = min(max(len(token) // 4, 2), base)
    tails = [chi2_p_value(base), 1 - chi2_p_value(base)] + [
        chi2_p_value(coarse_bins)
    ] * (coarse_bins < base)
    pairs = list(pairwise(values))
    midpoint = (base - 1) / 2
    crossings = sum((a < midpoint) != (b < midpoint) for a, b in pairs)
    covariance = (
        sum((a - midpoint) * (b - midpoint) for a, b in pairs) * 12 / (base**2 - 1)
    )
    return [
        min(1, len(tails) * min(tails)),
        2 * normal_sf(abs(2 * crossings - len(pairs)) / math.sqrt(len(pairs))),
        2 * normal_sf(abs(covariance) / math.sqrt(len(pairs))),
    ]


def score(token: str, encoding: str) -> int:
    fisher_stat = sum(
        -2 * math.log(max(p, 1e-300)) for p in run_randomness_tests(token, encoding)
    )
    return math.ceil(100 * math.cbrt(fisher_stat))


def decoys(text: str):
    background_text = re.sub(r"[^\x00-\x7F]", "", CANDIDATE_PATTERN.sub("", text))
    start_index = xxh3_64_intdigest(background_text.encode())
    for index, passage in enumerate(
        re.findall("(?s).{1,256}", background_text), start_index
    ):
        encoding, bucket = STRATA[index % len(STRATA)]
        alphabet = ENCODINGS[encoding]
        convert_case = (
            str.lower
            if "E" not in alphabet
            else str.upper if "e" not in alphabet else str.title
        )
        digits = [
            c
            for c in str(xxh3_64_intdigest(passage.encode()) % 10_000)
            if c in alphabet
        ]
        letters = [c for c in convert_case(passage) if c in alphabet]
        if len(letters + digits) >= bucket:
            yield (encoding, bucket), "".join(letters[: bucket - len(digits)] + digits)


def find_significant_tokens(
    stratum: tuple[str, int], candidates: set[str], decoy_tokens: set[str]
) -> set[str]:
    null_scores = [score(token, stratum[0]) for token in decoy_tokens]
    prior = NormalDist(*decoy_score_prior(*stratum))
    scores = {token: score(token, stratum[0]) for token in candidates}
    p_values = {
        token: (
            sum(s <= token_score for s in null_scores) + 1000 * prior.cdf(token_score)
        )
        / (len(null_scores) + 1000)
        for token, token_score in scores.items()
    }
    n_true_nulls = min(len(candidates), 2 + 2 * sum(p > 0.5 for p in p_values.values()))
    ranked = enumerate(sorted(p for p in p_values.values() if p <= 0.5), start=1)
    threshold = max(
        (p for rank, p in ranked if p <= 0.01 * rank / n_true_nulls), default=-1
    )
    return {
        t
        for t, p in p_values.items()
        if p <= threshold and min(run_randomness_tests(t, stratum[0])) > 1e-4
    }


def find_random_spans(docs: list[tuple[int, str]]) -> set[tuple[int, int, int]]:
    """Return ``(doc_id, start, end)`` for every token flagged by the randomness tests."""
    candidates = defaultdict(set)
    decoy_tokens = defaultdict(set)
    for _, text in docs:
        for token in CANDIDATE_PATTERN.findall(text):
            encoding = next(
                name for name, alphabet in ENCODINGS.items() if {*token} <= {*alphabet}
            )
            candidates[
                encoding,
                max(bucket for bucket in LENGTH_BUCKETS if bucket <= len(token)),
            ].add(token)
        for stratum, decoy in decoys(text):
            decoy_tokens[stratum].add(decoy)
    flagged = set().union(
        *(
            find_significant_tokens(s, tokens, decoy_tokens[s])
            for s, tokens in candidates.items()
        )
    )
    return {
        (doc_id, *match.span())
        for doc_id, text in docs
        for match in CANDIDATE_PATTERN.finditer(text)
        if match[0] in flagged
    }
