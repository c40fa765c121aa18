"""Secret detection using regex patterns, plus randomness tests for secrets with no known format.

The randomness tests only show that a token *might* be random, which is also true of many ordinary
identifiers. Each candidate's score is therefore compared with the scores of *decoys* generated
from ordinary text across the corpus; see :mod:`visitlens.llm.decoys`. The false discovery rate
(FDR) is controlled separately for each encoding and length bucket.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    count_if,
    inline,
    isnull,
    lit,
    map_from_arrays,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from visitlens.llm.corpus import with_arrow_columns, read_corpus_table
from visitlens.llm.decoys import (
    LENGTH_BUCKETS,
    get_length_bucket,
    generate_decoys,
    fdr_score_threshold,
    get_strata,
)
from visitlens.llm.randomness import battery, fisher_combined_scores, infer_encoding
from visitlens.sources.workspace import materialize_to_parquet, scratch_space

SECRET_KINDS = ("assign", "access", "hex", "random")

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        12,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}

SIGNIFICANCE_LEVEL = (
    1e-4  # Tokens that fail any test at this level are never flagged as random
)

# Each trial is a tested token: either a candidate or a decoy. Decoys have a null start.
_SCAN_SCHEMA = """
    spans array<struct<start:int, kind:string, end:int>>,
    trials array<struct<
        start:int, end:int, token:long, encoding:string, band:int, score:int, passes:boolean
    >>
"""


def _find_pattern_spans(text: str) -> Iterator[tuple[int, str, int]]:
    for kind, (pattern, group, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield match.start(), kind, match.end()


def _scan_batch(min_length: int, batch: pa.Array) -> dict:
    """Return each text's regex match spans and the test results for its candidates and decoys."""
    candidate_pattern = re.compile(f"[A-Za-z0-9+/_-]{{{min_length},}}")
    strata = get_strata(min_length)
    texts = batch.fill_null("").to_pylist()
    by_encoding = defaultdict(list)
    for row, text in enumerate(texts):
        for match in (matches := list(candidate_pattern.finditer(text))):
            by_encoding[infer_encoding(match[0])].append(
                (row, match[0].encode(), match.span())
            )
        for encoding, decoy in generate_decoys(
            candidate_pattern.sub("", text) if matches else text, strata
        ):
            by_encoding[encoding].append((row, decoy, (None, None)))

    trials = [[] for _ in texts]
    for encoding, tokens in by_encoding.items():
        p_values = battery([token for _, token, _ in tokens], encoding)
        scores = fisher_combined_scores(p_values)
        passes = p_values.min(axis=1) > SIGNIFICANCE_LEVEL
        for (row, token, span), *result in zip(
            tokens, scores.tolist(), passes.tolist()
        ):
            token_hash = xxhash.xxh3_64_intdigest(token) >> 1
            trials[row].append(
                (*span, token_hash, encoding, get_length_bucket(len(token)), *result)
            )
    return {
        "spans": [list(_find_pattern_spans(text)) for text in texts],
        "trials": trials,
    }


def _compute_score_thresholds(
    scanned: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Compute the maximum score at which a candidate is flagged, per encoding and length bucket.

    The driver collects only a histogram of distinct tokens: 12 encodings, 11 buckets, 1,607 scores.
    """
    histogram = (
        scanned.select(inline("trials"))
        .select("token", "encoding", "band", "score", isnull("start").alias("decoy"))
        .distinct()
        .groupBy("encoding", "band", "score")
        .agg(
            count_if(~col("decoy")).alias("candidates"),
            count_if("decoy").alias("decoys"),
        )
        .toArrow()
        .to_pandas()
    )
    thresholds = {}
    for (encoding, bucket), counts in histogram.sort_values("score").groupby(
        ["encoding", "band"]
    ):
        if counts["candidates"].any():
            columns = counts[["score", "candidates", "decoys"]].to_numpy().T
            threshold = fdr_score_threshold(
                encoding, bucket, *columns, false_discovery_rate
            )
            thresholds[f"{encoding}:{bucket}"] = threshold
    return thresholds


def _all_spans(thresholds: dict[str, int]) -> Column:
    """Merge a scanned row's regex matches and flagged random tokens into a sorted span array."""
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"),
        lit([*thresholds.values()]).cast("array<int>"),
    )

    def is_random_secret(trial: Column) -> Column:
        stratum = concat_ws(":", trial["encoding"], trial["band"])
        return (
            trial["start"].isNotNull()
            & trial["passes"]
            & (trial["score"] <= threshold_map[stratum])
        )

    def to_sortable_span(span: Column, kind: Column) -> Column:
        rank = array_position(lit(list(SECRET_KINDS)), kind).alias("rank")
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return struct(start, rank, kind.alias("kind"), end)

    spans = concat(
        transform("spans", lambda span: to_sortable_span(span, span["kind"])),
        transform(
            F.filter("trials", is_random_secret),
            lambda trial: to_sortable_span(trial, lit("random")),
        ),
    )
    return transform(sort_array(spans), lambda span: span.dropFields("rank"))


def find_secrets(
    docs: DataFrame, *, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` of ``(start, kind, end)``, by start then kind.

    Offsets are zero-based code point indices with exclusive ends. The kinds 'assign', 'access' and
    'hex' are the leftmost matches of their respective regexes. 'random' marks a token of at least
    ``min_length`` characters that passes the randomness tests and is distinguishable from ordinary
    text; these spans may overlap the others.

    Null and empty texts have no spans. Every row is scanned in full regardless of its id, and
    duplicate rows do not affect detection. Other columns are ignored. Empty input returns an empty
    result.
    """
    if min_length < LENGTH_BUCKETS[0] or not 0 < false_discovery_rate < 1:
        raise ValueError(
            f"need min_length >= {LENGTH_BUCKETS[0]} and 0 < false_discovery_rate < 1"
        )
    texts = docs.select("doc_id", "text")
    scan = partial(_scan_batch, min_length)
    with scratch_space(docs.sparkSession) as persist:
        scanned = materialize_to_parquet(
            with_arrow_columns(texts, scan, _SCAN_SCHEMA, "text").drop("text")
        )
        spans = _all_spans(_compute_score_thresholds(scanned, false_discovery_rate))
        return persist(scanned.select("doc_id", spans.alias("spans")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and their counts by kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    *pattern_counts, random_count = (
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in SECRET_KINDS
    )
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *pattern_counts,
        sha2(format_spans(filter_by_kind(*_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        random_count,
    )
