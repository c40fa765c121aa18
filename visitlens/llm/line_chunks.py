"""Deduplicate runs of lines across a corpus using content-defined chunking.

A rolling hash over consecutive line hashes is computed at every line break, and a chunk ends at
each strict local minimum. Boundaries therefore depend only on nearby lines, so a passage is chunked
the same way wherever it appears. A run of identical lines has a constant hash and no local minimum,
so it is split into pairs. Chunks have at least two lines, and three on average. Only built-in Spark
expressions are used.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from visitlens.llm.corpus import read_corpus_table, row_hash, with_updated_text
from visitlens.operators.joins import salted_join_by_count
from visitlens.sources.workspace import materialize_to_parquet, scratch_space

_OCCURRENCE_COLUMNS = ("doc_id", "row_hash", "span")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` in ``body`` so Spark evaluates it once, not once per element in a lambda."""
    return transform(array(value), body)[0]


def _with_lines(body: Callable[[Column], Column]) -> Column:
    return _let(split("text", "\n"), body)


def _range(start: Column, end: Column) -> Column:
    return when(start < end, sequence(start, end - 1)).otherwise(
        array().cast("array<int>")
    )


def _zip_spans(starts: Column, ends: Column) -> Column:
    return zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))


def _span_text(lines: Column, span: Column) -> Column:
    """Return a span's text. Avoids ``slice``, which in a lambda copies all lines on each call."""
    return array_join(
        transform(_range(span["start"], span["end"]), lambda i: lines[i]), "\n"
    )


def chunk_spans(lines: Column, window: int) -> Column:
    """Split ``lines`` into half-open index spans using a rolling hash over ``window`` lines."""

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window(current_hash: Column, i: Column) -> Column:
            # Gear hash: each line shifts the hashes of the preceding lines left by one bit.
            for lag in range(1, window):
                current_hash = current_hash.bitwiseXOR(
                    shiftleft(coalesce(get(hashes, i - lag), lit(0)), lag)
                )
            return current_hash

        return transform(hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            previous = rolling_hashes[i - 1]
            current = rolling_hashes[i]
            following = rolling_hashes[i + 1]
            is_constant = (current == previous) & (current == following)
            return when(is_constant, i % 2 == 0).otherwise(
                (current < previous) & (current < following)
            )

        return F.filter(_range(lit(2), size(rolling_hashes) - 1), is_boundary)

    line_hashes = transform(lines, lambda line: xxhash64(line))
    return _let(
        _let(_let(line_hashes, compute_rolling_hashes), find_boundaries),
        lambda boundaries: _zip_spans(
            array_prepend(boundaries, 0), array_append(boundaries, size(lines))
        ),
    )


def _explode_chunks(get_spans: Callable[[Column], Column]) -> Column:
    """Explode a document into one ``(span, passage)`` row per span in ``get_spans(lines)``."""
    return inline(
        _with_lines(
            lambda lines: transform(
                get_spans(lines),
                lambda span: struct(
                    span.alias("span"), _span_text(lines, span).alias("passage")
                ),
            )
        )
    )


def _with_spans(docs: DataFrame, occurrences: DataFrame, output_col: str) -> DataFrame:
    """Add the sorted spans of each row's occurrences as ``output_col``, or null if it has none.

    The row hash is computed in the join condition rather than added as a column, so all these joins
    need the same shuffle of the documents and Spark reuses the exchange. The spans grow with the
    corpus, so they are never broadcast, and a shuffle hash join avoids sorting the texts.
    """
    spans_per_row = (
        occurrences.groupBy("doc_id", "row_hash")
        .agg(sort_array(collect_set("span")).alias("spans"))
        .hint("rebalance")
        .select(struct("doc_id", "row_hash", "spans").alias(output_col))
        .hint("shuffle_hash")
    )
    matched = col(output_col)
    join_condition = col("doc_id").eqNullSafe(matched["doc_id"]) & (
        row_hash(docs) == matched["row_hash"]
    )
    return docs.join(spans_per_row, join_condition, "left").withColumn(
        output_col, matched["spans"]
    )


def _remove_spans(spans: Column) -> Column:
    """Return a document's text with the given line spans removed. ``spans`` must be sorted."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = spans["start"]
        gaps = _zip_spans(starts, array_append(ends, size(lines)))
        non_empty_gaps = F.filter(gaps, lambda gap: gap["start"] < gap["end"])
        return array_join(
            transform(non_empty_gaps, lambda gap: _span_text(lines, gap)), "\n"
        )

    return _with_lines(join_remaining_lines)


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    window: int = 2,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Remove every chunk of lines that exactly duplicates an earlier chunk in the corpus.

    Chunks are ordered by ``doc_id`` (nulls last), then by line number within the document.
    ``fingerprint`` only selects the candidates for byte-for-byte comparison. Every row is
    returned, with updated ``text`` and ``n_chars`` plus ``removed_chunks`` and ``removed_lines``
    counts. A fully duplicated text becomes empty.

    Lines are split on line feeds, and long texts are never truncated. Null, empty and single-line
    texts and whitespace-only chunks are left unchanged. Identical rows count as one document and
    produce the same output; different rows with the same id are ordered by row hash. The added
    columns overwrite existing columns of the same name. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spans_col = f"spans_{uuid4().hex}"
    row_key = col("doc_id"), row_hash(docs).alias("row_hash")

    with scratch_space(docs.sparkSession) as materialize_result:
        chunks = materialize_to_parquet(
            docs.filter(col("text").contains("\n"))
            .select(*row_key, "text")
            .select(
                "doc_id",
                "row_hash",
                _explode_chunks(lambda lines: chunk_spans(lines, window)),
            )
            .filter(col("passage").rlike(r"\S"))
            .select(
                *_OCCURRENCE_COLUMNS, fingerprint(col("passage")).alias("fingerprint")
            )
        )
        duplicate_fingerprints = materialize_to_parquet(
            chunks.groupBy("fingerprint").count().filter(col("count") > 1)
        )
        candidates = materialize_result(
            salted_join_by_count(chunks, duplicate_fingerprints, "fingerprint", "count")
            .select(*_OCCURRENCE_COLUMNS)
            .distinct()
        )

    # Grouping by passage compares exact bytes, and each task shuffles only one copy per passage.
    sort_key = struct(
        col("doc_id").isNull(), struct(*_OCCURRENCE_COLUMNS).alias("occurrence")
    )
    first_occurrences = (
        _with_spans(docs, candidates, spans_col)
        .select(*row_key, "text", spans_col)
        .select("doc_id", "row_hash", _explode_chunks(lambda _: col(spans_col)))
        .groupBy("passage")
        .agg(F.min(sort_key)["occurrence"].alias("first"))
    )
    duplicates = candidates.join(
        first_occurrences, struct(*_OCCURRENCE_COLUMNS) == col("first"), "left_anti"
    )

    removed_spans = col(spans_col)
    removed_line_count = aggregate(
        removed_spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        with_updated_text(
            _with_spans(docs, duplicates, spans_col),
            _remove_spans(removed_spans),
            removed_spans.isNotNull(),
        )
        .withColumn(
            "removed_chunks", coalesce(array_size(removed_spans), lit(0)).cast("long")
        )
        .withColumn("removed_lines", coalesce(removed_line_count, lit(0)).cast("long"))
        .drop(spans_col)
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks in the documents table, keeping the first occurrence of each."""
    return remove_repeated_chunks(read_corpus_table(spark, data_dir, "documents"))
