"""Global ranking and top-N selection without sorting the whole table in one partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, count, desc, lit


def with_count_rank(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Rank rows by a non-null count, descending. Ties share a rank and leave gaps.

    Only the distinct counts are sorted. Counts that sum to N have at most sqrt(2N) distinct
    values, or about 1.5 million for a trillion visits, regardless of how many rows are ranked.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("_tied").over(preceding_window), lit(0)) + 1
    ranks = (
        df.groupBy(count_col)
        .agg(count("*").alias("_tied"))
        .select(count_col, rank.cast("int").alias(rank_col))
    )
    return df.join(ranks, count_col).select(*df.columns, rank_col)


def take_ordered(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows, ordered by all columns so the result is deterministic.

    Only the first ``n`` rows of each partition are shuffled.
    """
    return df.orderBy(*(asc_nulls_last(column) for column in df.columns)).limit(n)
