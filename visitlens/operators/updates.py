"""Updates and upserts as transformations: each takes a DataFrame and returns the updated one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from visitlens.operators.joins import flag_matching


def update(
    df: DataFrame, column: str, value: Column, where: Column | None = None
) -> DataFrame:
    """Update an existing column, preserving its type. Rows not matching ``where`` are unchanged."""
    value = value.cast(df.schema[column].dataType)
    if where is not None:
        value = when(where, value).otherwise(col(column))
    return df.withColumn(column, value)


def update_matching(
    df: DataFrame, column: str, value: Column, source: DataFrame, on: str | list[str]
) -> DataFrame:
    """Update a column in rows whose join key is in ``source``, ignoring duplicate source keys."""
    flagged = flag_matching(df, source, on, "_matched")
    return update(flagged, column, value, where=col("_matched")).drop("_matched")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows of ``left`` whose key is not in ``right``, treating nulls as equal."""
    condition = [
        col(f"mine.{column}").eqNullSafe(col(f"theirs.{column}")) for column in key
    ]
    return left.alias("mine").join(right.alias("theirs"), condition, "left_anti")


def upsert(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing rows that match on key and inserting the rest."""
    return null_safe_anti_join(target, changes, key).unionByName(changes)
