"""Mix sources to target weights by upsampling or downsampling each source's documents.

Only built-in Spark expressions are used. The texts are scanned twice, once to compute source totals
and once to produce the output. The number of sources is not assumed to be small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from visitlens.llm.corpus import quoted_columns, read_corpus_table
from visitlens.operators.joins import salted_join_by_count
from visitlens.sources.workspace import materialize_to_parquet

_ADDED_COLUMNS = ("size", "source_size", "target", "rate", "copies", "copy")


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. A null text counts as 0."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def _source_join_key() -> Column:
    """Build a null-safe join key that treats a null source as its own source."""
    return coalesce(concat(lit(":"), col("source")), lit("")).alias("source_key")


def round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``(source, weight)`` rows, assigned round-robin in code point order, nulls last."""
    order = asc_nulls_last("source")
    sources = materialize_to_parquet(
        docs.select("source")
        .distinct()
        .repartitionByRange(order)
        .withColumn("part", spark_partition_id())
    )
    # Number rows within each range partition, so only the partition counts need a global window.
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        sources.groupBy("part").count().select("part", offset.alias("before"))
    )
    position = (
        col("before") + row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (position % len(weights)).cast("int"),
    )
    return sources.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def compute_repetition_rates(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total_share: float,
    max_rate: float,
) -> DataFrame:
    """Compute ``documents``, ``source_size``, ``target`` size and repetition ``rate`` per source.

    A budget of ``total_share`` times the total size is allocated by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed until none exceeds its cap.
    """
    source_size = col("source_size")
    weight = col("weight")
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize_to_parquet(
        docs.groupBy(_source_join_key())
        .agg(count("*").alias("documents"), F.sum(size).alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )

    # Each iteration caps more sources, which raises the size per unit of weight for the rest.
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= source_size * max_rate
        remaining_budget = F.sum(
            source_size * (total_share - when(is_capped, max_rate).otherwise(0.0))
        )
        [next_size_per_weight] = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight

    target = least(weight * size_per_weight, source_size * max_rate)
    rate = (
        when(source_size == 0, 0.0)
        .when(is_capped, max_rate)
        .otherwise(target / source_size)
    )
    return sources.withColumns({"target": target, "rate": rate}).drop("weight")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    total_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Resample documents so that each source's share of the tokens follows ``(source, weight)``.

    Each document is emitted ``floor(rate)`` times, plus once more if a hash of its id and ``seed``
    falls below the fractional part of the rate, so reruns and task retries are deterministic. Adds
    ``size`` (word count unless another expression is given), ``source_size``, ``target``, ``rate``,
    the document's number of ``copies``, and the 1-based index ``copy``. With ``keep_unused``, an
    unsampled document is returned as one row with a null ``copy``.

    A null source is treated as its own source. Sources with no positive weight or no tokens are not
    sampled. Long texts are never truncated; null and empty texts have size 0 and are sampled at
    their source's rate. Duplicate rows are all counted and sampled identically, and rows with a null
    id are hashed by text. The added columns overwrite existing columns of the same name. Empty input
    produces an empty result.
    """
    if total_share < 0 or max_rate <= 0:
        raise ValueError("need total_share >= 0 and max_rate > 0")
    size = word_count() if size is None else coalesce(size.cast("long"), lit(0))
    rates = compute_repetition_rates(
        docs, weights, size, float(total_share), float(max_rate)
    )

    sampling_hash = xxhash64(
        lit(seed), "doc_id", when(col("doc_id").isNull(), col("text"))
    )
    docs_with_draw = docs.select(
        struct(*quoted_columns(docs.drop(*_ADDED_COLUMNS))).alias("doc"),
        _source_join_key(),
        size.alias("size"),
        (shiftrightunsigned(sampling_hash, 11) / 2.0**53).alias("draw"),
    )
    copies = (floor("rate") + (col("draw") < col("rate") % 1).cast("int")).cast("int")
    copy_indices = when(col("copies") > 0, sequence(lit(1), "copies"))
    explode_fn = explode_outer if keep_unused else explode
    return (
        salted_join_by_count(docs_with_draw, rates, "source_key", "documents", "left")
        .withColumn("copies", copies)
        .withColumn("copy", explode_fn(copy_indices))
        .select("doc.*", *_ADDED_COLUMNS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) for round-robin source weights 1, 2, 3.

    Each input row produces one output row, including duplicates and rows with a null id.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    copy_index = zeroifnull("copy")
    return (
        mix_sources(docs, round_robin_weights(docs), keep_unused=True)
        .filter(copy_index == col("copies"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * copy_index).alias("taken"),
        )
    )
