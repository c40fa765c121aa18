"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    make_edge_case_docs,
    random_text,
    list_shared_files,
    with_conflicting_columns,
)
from tests.support import assert_rows, simulate_executor_loss, rows
from visitlens.sources.workspace import materialize_to_parquet


def write_tables(spark, data_dir, docs, labels=(), benchmark=()) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    for name, data, schema in [
        ("labels", labels, "doc_id long, quality int"),
        ("benchmark", benchmark, "item_id long, text string"),
    ]:
        spark.createDataFrame(data, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_the_expected_documents(spark, rng, tmp_path):
    clean = [random_text(rng, 150) for _ in range(60)]
    listing = "\n".join(random_text(rng, 25) for _ in range(6))
    question = random_text(rng, 20)
    prefix = random_text(rng, 300)
    suffix = random_text(rng, 300)
    injected = {
        100: listing,
        101: listing,
        102: f"{clean[0]} extra",
        103: clean[1],
        104: f"{random_text(rng, 130)} {question}",
        105: f"{prefix} {question} {suffix}",
    }
    low_quality = {
        200 + n: random_text(rng, 150).upper().replace(" ", "!! ") for n in range(30)
    }
    corpus = dict(enumerate(clean)) | injected | low_quality
    data = [(n, text, f"s{n % 3}") for n, text in corpus.items()]
    labels = [(n, int(n < 200)) for n in (*range(40), 100, 105, *range(200, 220))]
    docs = with_conflicting_columns(documents(spark, data))
    data_dir = write_tables(spark, tmp_path, docs, labels, [(1, question)])

    remaining_ids = {row[0] for row in data}
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        simulate_executor_loss(spark)
        assert result.dtypes == docs.dtypes
        docs = materialize_to_parquet(result)
        texts = dict(rows(docs.select("doc_id", "text")))
        removed_by_stage.append(remaining_ids - texts.keys())
        remaining_ids = set(texts)
    assert removed_by_stage == [set(low_quality), {101}, {102, 103}, {104}]
    assert texts == dict(enumerate(clean)) | {100: listing, 105: f"{prefix}  {suffix}"}
    assert rows(docs.select("keep", "n_hit").distinct()) == [("own keep", "own n_hit")]

    mix = corpus_pipeline.mix(spark, docs, data_dir)
    assert rows(mix.select("size", "rate").distinct()) == [("own size", "own rate")]
    word_counts = [count for _, count in rows(mix.groupBy("source").sum("size_"))]
    assert [count / sum(word_counts) for count in word_counts] == pytest.approx(
        [1 / 6, 2 / 6, 3 / 6], abs=0.08
    )


def test_pipeline_filters_edge_case_rows_and_cleans_up_intermediate_tables(
    spark, rng, tmp_path
):
    edge_cases = make_edge_case_docs(rng)
    question = random_text(rng, 20)
    long_text = random_text(rng, 100_000)
    clean = [(n, random_text(rng, 30)) for n in range(60)]
    low_quality = [
        (n, random_text(rng, 30).upper().replace(" ", "!! "))
        for n in (*range(200, 230), None, None)
    ]
    contaminated = [(n, f"{random_text(rng, 10)} {question}") for n in (None, 300, 300)]
    data = [
        *edge_cases,
        *clean,
        *low_quality,
        *contaminated,
        *contaminated,
        (301, f"{long_text} {question}"),
    ]
    good_labels = [(doc_id, 1) for doc_id, _ in (*edge_cases, *clean[:40])]
    labels = [*good_labels, *((n, 0) for n in range(200, 220)), (50, None)] * 2
    benchmark = [(1, question), (1, question), (None, question), (2, None), (3, "")]
    docs = with_conflicting_columns(documents(spark, [(*row, None) for row in data]))
    data_dir = write_tables(spark, tmp_path, docs, labels, benchmark)
    files_before = list_shared_files(spark)

    mix = corpus_pipeline.run(spark, data_dir)
    expected = {row for row in edge_cases + clean if row[0] != 2**63 - 1} | {
        (301, f"{long_text} ")
    }
    assert_rows(mix.select("doc_id", "text"), expected)
    assert {path.as_uri() for path in list_shared_files(spark) - files_before} == set(
        mix.inputFiles()
    )


@pytest.mark.filterwarnings("ignore:the labels lack")
@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_pipeline_runs_with_empty_labels_and_benchmark(spark, rng, tmp_path, is_empty):
    data = [] if is_empty else make_edge_case_docs(rng)
    data_dir = write_tables(
        spark, tmp_path, with_conflicting_columns(documents(spark, data))
    )
    mix = rows(corpus_pipeline.run(spark, data_dir).select("doc_id", "text"))
    assert len(mix) == len(set(mix))
    assert set(mix) == {row for row in data if row[0] != 2**63 - 1}
