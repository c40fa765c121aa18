"""Tests for line chunk boundaries and deduplication against a pure Python reference."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    as_multiset,
    make_edge_case_docs,
    random_text,
    with_conflicting_columns,
)
from tests.support import input_rows, rows
from visitlens.llm.line_chunks import line_chunk_dedup, remove_repeated_chunks

SPARK_SEED = 42
RESULT_COLUMNS = ("doc_id", "text", "n_chars", "removed_chunks", "removed_lines")


def reference_chunks(text: str) -> list[list[str]]:
    lines = text.split("\n")
    hashes = [xxh64_intdigest(line.encode(), SPARK_SEED) for line in lines]
    # Add 2**63 so that unsigned hashes sort in the same order as Spark's signed hashes.
    rolling = [
        ((curr ^ prev << 1) + 2**63) % 2**64 for prev, curr in zip([0, *hashes], hashes)
    ]
    interior = range(2, len(lines) - 1)
    minima = [i for i in interior if rolling[i - 1] > rolling[i] < rolling[i + 1]]
    boundaries = sorted(
        minima
        + [i for i in interior[::2] if rolling[i - 1] == rolling[i] == rolling[i + 1]]
    )
    return [
        lines[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def reference_dedup(records: list[tuple]) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(records), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained, removed = [], []
        for chunk in reference_chunks(text or ""):
            passage = "\n".join(chunk)
            is_duplicate = passage in seen and len(chunk) > 1 and passage.strip()
            (removed if is_duplicate else retained).append(chunk)
            seen.add(passage)
        deduped_text = text and "\n".join(line for chunk in retained for line in chunk)
        length = None if deduped_text is None else len(deduped_text)
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            length,
            len(removed),
            sum(map(len, removed)),
        )
    return [results[row] for row in records]


def random_lines(rng, count: int) -> list[str]:
    return [random_text(rng, 6) for _ in range(count)]


def test_sample_documents_match_reference_and_are_shuffled_once(spark, sample_dir):
    records = [
        (row["doc_id"], row["text"]) for row in input_rows(sample_dir, "documents")
    ]
    result = line_chunk_dedup(spark, sample_dir)
    assert as_multiset(result.select(*RESULT_COLUMNS)) == as_multiset(
        reference_dedup(records)
    )
    assert_no_python_udfs(result)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        "ReusedExchange" in plan
        and plan.count("ReadSchema: struct<doc_id:bigint,text") == 1
    )


@pytest.mark.parametrize(
    "fingerprint", [xxhash64, lambda passage: F.length(passage) % 2]
)
def test_edge_cases_match_reference_despite_fingerprint_collisions(
    spark, rng, fingerprint
):
    line_pool = [*random_lines(rng, 4), "", "x\r"]
    records = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(15)))) for n in range(80)
    ]
    records += [
        *make_edge_case_docs(rng),
        (None, records[5][1]),
        (90, "\n\n\n"),
        (91, "\n\n\n"),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    result = remove_repeated_chunks(docs, fingerprint=fingerprint)
    expected = [(*row, "own spans") for row in reference_dedup(records)]
    assert as_multiset(result.select(*RESULT_COLUMNS, "spans")) == as_multiset(expected)


@pytest.mark.parametrize("window", [1, 3])
def test_removes_duplicate_passage_at_any_offset(spark, rng, window):
    passage = random_lines(rng, 60)
    padding = [
        (random_lines(rng, offset), random_lines(rng, 3)) for offset in range(12)
    ]
    records = [
        (n, "\n".join([*head, *passage, *tail]))
        for n, (head, tail) in enumerate(padding)
    ]
    result = remove_repeated_chunks(documents(spark, records), window=window)
    first_row, *remaining_rows = rows(result.select("doc_id", "text"))
    assert first_row == records[0]
    for (_, text), (head, tail) in zip(remaining_rows, padding[1:]):
        assert [line for line in text.split("\n") if line not in passage] == head + tail
        assert len(text.split("\n")) <= len(head + tail) + 15


def test_collapses_long_run_of_identical_lines(spark, rng):
    padding = [(random_lines(rng, offset), random_lines(rng, 2)) for offset in range(4)]
    records = [
        (n, "\n".join(head + ["buy now"] * 501 + tail))
        for n, (head, tail) in enumerate(padding)
    ]
    result = remove_repeated_chunks(documents(spark, records))
    for (_, text), (head, tail) in zip(
        rows(result.select("doc_id", "text")), padding, strict=True
    ):
        assert [line for line in text.split("\n") if line != "buy now"] == head + tail
        assert text.count("buy now") <= 8


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_chunks(documents(spark, []))) == []
