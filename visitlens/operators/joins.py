"""Skew-aware joins between a large table and a derived lookup that grows with the data.

Broadcasts are never forced: Spark broadcasts the lookup if it is small enough, and otherwise
shuffles both sides. Skew is then handled in one of two ways. Aggregated rows rely on adaptive query
execution (AQE). Raw rows are salted, because AQE measures compressed bytes and so misses skew
caused by exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

from visitlens.operators.skew import (
    MAX_HOT_KEYS,
    MIN_HOT_ROWS,
    hot_keys,
    is_hot,
    row_salt,
)

_NUM_SALTS = 1024
_GRID_SIDE = 64


def _left_columns_first(joined: DataFrame, left: DataFrame) -> DataFrame:
    added_columns = [column for column in joined.columns if column not in left.columns]
    return joined.select(*left.columns, *added_columns)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregated ``lookup`` with a plan that allows AQE skew join optimization.

    AQE splits a skewed partition only when both sides read directly from the join's own shuffles.
    A lookup just grouped by the join key needs no shuffle, so all rows of a hot key would end up
    in one task. Rebalancing the lookup prevents that.
    """
    return _left_columns_first(df.join(lookup.hint("rebalance"), on, how), df)


def semi_join(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Return rows whose join key is in ``keys``, preserving duplicates. Null keys never match."""
    return join_lookup(df, keys.select(on).distinct(), on, "left_semi")


def flag_matching(
    df: DataFrame, keys: DataFrame, on: str | list[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the row's join key is in ``keys``."""
    flags = keys.select(on).distinct().withColumn(flag_col, lit(True))
    return join_lookup(df, flags, on).withColumn(flag_col, col(flag_col).isNotNull())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join raw rows to a ``lookup`` with one row per key, spreading hot keys across tasks.

    Rows with a hot key are salted, and their lookup row is replicated for every salt. Other keys
    are unaffected. Pass the ``hot`` keys if known; otherwise the join key is sampled eagerly.
    """
    is_hot_key = is_hot(on, hot_keys(df, on) if hot is None else hot)
    salt = when(is_hot_key, pmod(row_salt(df), lit(_NUM_SALTS)).cast("int")).otherwise(
        0
    )
    all_salts = explode(sequence(lit(0), when(is_hot_key, _NUM_SALTS - 1).otherwise(0)))
    joined = df.withColumn("_salt", salt).join(
        lookup.withColumn("_salt", all_salts), [on, "_salt"], how
    )
    return _left_columns_first(joined.drop("_salt"), df)


def salted_join_by_count(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    count_col: str,
    how: str = "inner",
    hot: Sequence = (),
) -> DataFrame:
    """Run :func:`salted_join`, finding hot keys from a stored lookup's row counts in ``count_col``.

    Use ``hot`` for any additional hot keys that the lookup does not count.
    """
    top_keys = (
        lookup.filter(col(count_col) >= MIN_HOT_ROWS)
        .orderBy(desc(count_col))
        .select(on)
    )
    lookup_hot_keys = [key for [key] in top_keys.take(MAX_HOT_KEYS)]
    return salted_join(df, lookup, on, how, [*lookup_hot_keys, *hot])


def salted_semi_join(
    df: DataFrame, keys: DataFrame, on: str, hot: Sequence | None = None
) -> DataFrame:
    """Filter raw rows like :func:`semi_join`, using :func:`salted_join` to handle skew."""
    return salted_join(df, keys.select(on).distinct(), on, "left_semi", hot)


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join raw rows when the first column of ``on`` may be skewed on either side.

    Each side salts its hot-key rows, including exact duplicates, and the other side replicates its
    rows for those keys once per salt. Each matching pair joins in exactly one cell of the grid.
    """
    key = on[0]
    is_hot_left, is_hot_right = (is_hot(key, hot_keys(df, key)) for df in (left, right))

    def assign_salt(df: DataFrame, is_hot_key: Column) -> Column:
        salt = pmod(F.hash(*df.columns, row_salt(df)), lit(_GRID_SIDE))
        return when(is_hot_key, salt).otherwise(0)

    def explode_salts(is_hot_key: Column) -> Column:
        return explode(sequence(lit(0), when(is_hot_key, _GRID_SIDE - 1).otherwise(0)))

    salted_left = left.withColumn("_row", assign_salt(left, is_hot_left))
    salted_right = right.withColumn("_column", assign_salt(right, is_hot_right))
    return (
        salted_left.withColumn("_column", explode_salts(is_hot_right))
        .join(
            salted_right.withColumn("_row", explode_salts(is_hot_left)),
            [*on, "_row", "_column"],
        )
        .drop("_row", "_column")
    )
