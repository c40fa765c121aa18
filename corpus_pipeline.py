"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last return the same columns as their
input, regardless of column names. No stage truncates long texts, and all accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitlens.llm.corpus import apply_preserving_columns, read_corpus_table
from visitlens.llm.decontamination import decontaminate
from visitlens.llm.line_chunks import remove_repeated_chunks
from visitlens.llm.mixing import mix_sources, round_robin_weights
from visitlens.llm.near_duplicates import drop_near_duplicates
from visitlens.llm.quality import drop_rejected
from visitlens.sources.workspace import scratch_space


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier co-trained on the documents and their labels.

    Null text is scored as empty text, and duplicate rows get the same score. A score of 0.5 passes,
    so if the labels are missing a class, all documents are kept and a warning is issued.
    """
    return drop_rejected(docs, read_corpus_table(spark, sf_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop documents that become blank as a result.

    Each chunk is kept in the document with the smallest id (nulls last). Identical rows produce
    identical output, and documents whose text was already null or blank are kept.
    """
    should_keep = (col("removed_chunks") == 0) | col("text").rlike(r"\S")
    return apply_preserving_columns(
        docs, lambda df: remove_repeated_chunks(df).filter(should_keep)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null ids sort last, and only one row is kept among tied or identical rows. All documents with
    null or blank text are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the remaining ones.

    Each row is evaluated on its text alone. Null and empty texts count as uncontaminated.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(docs, lambda df: decontaminate(df, benchmark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to round-robin weights of 1, 2, 3, one row per ``copy``.

    The null source sorts last. Null and empty texts are sampled at their source's rate, and
    duplicate rows get the same random draw. All input columns are preserved, followed by those
    added by :func:`mix_sources`, which get an underscore suffix on a name collision.
    """
    weights = round_robin_weights(docs)
    return apply_preserving_columns(
        docs, lambda df: mix_sources(df, weights), with_added=True
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", remove_benchmarks),
    ("source_mixing", mix),
]


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages and materialize the result, then delete the last stage's intermediate data."""
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with scratch_space(spark) as materialize:
        return materialize(
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on all documents, writing each stage's output to shared storage as Parquet.

    A stage's tables are deleted once the next stage is written, so only the final output remains.
    """
    return _run_stages(STAGES, spark, sf_dir)
