"""Purge users who have left the panel from every table that contains their data.

::

    <out_dir>/dormant_users/    users to purge, saved once so a resumed run uses the same list
    <out_dir>/<table>/          each table with those users' rows removed
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from visitlens.defaults import AS_OF
from visitlens.functions.dates import Period, utc_date
from visitlens.functions.measures import all_not_null
from visitlens.operators.joins import salted_join_by_count, flag_matching, salted_join
from visitlens.operators.skew import hot_keys
from visitlens.sources.stored import StoredTable
from visitlens.sources.tables import read_table
from visitlens.sources.workspace import (
    checkpoint_to_shared_dir,
    materialize_to_parquet,
    resolve_output_dir,
    scratch_space,
)

INACTIVE_MONTHS = 6

# Tables with user data, each mapped to the timestamp column that indicates activity, if any.
ACTIVITY_COLUMNS = {
    "raw_visits": "received_utc",
    "filtered_visits": "received_utc",
    "visits": "loaded_utc",
    "visits_history": None,
    "user_days_per_month": None,
    "user_devices": "first_seen_utc",
    "surveys": "offered_timestamp_utc",
    "survey_responses": "answered_timestamp_utc",
}
_LINK_KEYS = ("visit_id", "survey_id")


class PurgeError(RuntimeError):
    """Raised when a purged table still contains rows for a dormant user."""


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _first_existing_column(df: DataFrame, *columns: str) -> str | None:
    return next((column for column in columns if column in df.columns), None)


def count_rows_per_user(tables: Mapping[str, DataFrame], cutoff: date) -> DataFrame:
    """Count ``input_rows`` and ``recent_rows`` per table and user, including null user ids.

    A row is recent if the UTC date of its activity timestamp is on or after ``cutoff``.
    """

    def select_activity(name: str, timestamp_col: str | None) -> DataFrame:
        is_recent = utc_date(timestamp_col) >= cutoff if timestamp_col else lit(False)
        return tables[name].select(
            lit(name).alias("source_table"), "user_id", is_recent.alias("is_recent")
        )

    return (
        _union(select_activity(*entry) for entry in ACTIVITY_COLUMNS.items())
        .groupBy("source_table", "user_id")
        .agg(count("*").alias("input_rows"), count_if("is_recent").alias("recent_rows"))
    )


def dormant_users(user_counts: DataFrame) -> DataFrame:
    """Return the users from :func:`count_rows_per_user` with no recent row in any table."""
    return (
        user_counts.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.sum("recent_rows").alias("recent_rows"))
        .filter(col("recent_rows") == 0)
        .drop("recent_rows")
    )


def _find_linked_ids(
    tables: Mapping[str, DataFrame],
    dormant: DataFrame,
    hot_users: Sequence[int],
    key: str,
) -> DataFrame:
    """Find visit or survey ids shared by a dormant user's rows and ``count`` null-user rows."""
    user_links = _union(
        df.select("user_id", key) for df in tables.values() if key in df.columns
    )
    dormant_flags = dormant.withColumn("is_dormant", lit(True))
    is_null_user = ~all_not_null("user_id")
    return (
        salted_join(user_links, dormant_flags, "user_id", "left", [*hot_users, None])
        .filter(all_not_null(key) & (col("is_dormant") | is_null_user))
        .groupBy(key)
        .agg(
            count_if(is_null_user).alias("count"),
            bool_or("is_dormant").alias("is_dormant"),
        )
        .filter(col("is_dormant") & (col("count") > 0))
    )


def _find_ids_to_purge(
    dormant: DataFrame, linked_ids: DataFrame, key: str
) -> DataFrame:
    """Return one row per ``id``, flagged as a dormant user id, an id linked to one, or both."""
    users = dormant.select(col("user_id").alias("id"), lit(True).alias("is_user"))
    linked = linked_ids.select(
        col(key).alias("id"), lit(True).alias("is_traced"), "count"
    )
    return (
        users.unionByName(linked, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("is_user", "is_traced", "count")
            )
        )
    )


def _make_table_purger(
    tables: Mapping[str, DataFrame], user_counts: DataFrame, dormant: DataFrame
) -> Callable[[str], DataFrame]:
    """Return a function that drops a table's dormant-user rows and null-user rows linked by id.

    Intermediate results shared between tables are computed on first use and cached.
    """

    @cache
    def get_hot_users() -> list[int]:
        return hot_keys(user_counts, "user_id", "input_rows")

    @cache
    def get_purge_ids(key: str) -> DataFrame:
        linked_ids = _find_linked_ids(tables, dormant, get_hot_users(), key)
        return materialize_to_parquet(_find_ids_to_purge(dormant, linked_ids, key))

    def purge_table(name: str) -> DataFrame:
        df = tables[name]
        key = _first_existing_column(df, *_LINK_KEYS)
        if key is None:
            return salted_join(df, dormant, "user_id", "left_anti", get_hot_users())
        # Join on the user id, falling back to the visit or survey id, so one scan covers both.
        keyed = df.withColumn("id", coalesce("user_id", key))
        joined = salted_join_by_count(
            keyed, get_purge_ids(key), "id", "count", "left", get_hot_users()
        )
        purge_flag = when(all_not_null("user_id"), col("is_user")).otherwise(
            col("is_traced")
        )
        return joined.filter(purge_flag.isNull()).select(*df.columns)

    return purge_table


def summarize_purge(
    user_counts: DataFrame, purged_tables: Mapping[str, DataFrame], dormant: DataFrame
) -> DataFrame:
    """Count the kept and purged rows and users per table, and any remaining ``dormant_rows``."""
    remaining = _union(
        df.select(lit(name).alias("source_table"), "user_id", lit(1).alias("after"))
        for name, df in purged_tables.items()
    )
    table_names = explode(lit(list(purged_tables))).alias("source_table")
    input_count = coalesce(F.sum("input_rows"), lit(0))
    counts = (
        user_counts.unionByName(remaining, allowMissingColumns=True)
        .unionByName(
            dormant.sparkSession.range(1).select(table_names), allowMissingColumns=True
        )
        .groupBy("source_table", "user_id")
        .agg(
            count("after").alias("kept"), (input_count - count("after")).alias("purged")
        )
    )
    return (
        flag_matching(counts, dormant, "user_id", "is_dormant")
        .groupBy("source_table")
        .agg(
            *(F.sum(status).alias(f"{status}_rows") for status in ("kept", "purged")),
            *(
                count_if(all_not_null("user_id") & (col(status) > 0)).alias(
                    f"{status}_users"
                )
                for status in ("kept", "purged")
            ),
            F.sum(when(col("is_dormant"), col("kept"))).alias("dormant_rows"),
        )
    )


def dormant_user_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = INACTIVE_MONTHS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write every user table without dormant users and return a summary of row counts.

    A user is dormant if they have no received, loaded, first-seen, offered or answered timestamp
    since the start of the last full ``months``. Null-user rows are also removed if they share a
    visit or survey id with a dormant user's row. Inputs are not modified. Each table is published
    atomically, and rerunning with the same ``out_dir`` resumes the purge. The output tables are
    validated after writing.
    """
    root = resolve_output_dir(spark, out_dir)
    cutoff = Period.last_full_months(months, as_of).start
    purge_label = f"{data_dir} idle since {cutoff}"
    tables = {name: read_table(spark, data_dir, name) for name in ACTIVITY_COLUMNS}
    user_counts = checkpoint_to_shared_dir(count_rows_per_user(tables, cutoff))

    dormant_table = StoredTable(spark, f"{root}/dormant_users")
    if purge_label not in dormant_table.labels():
        dormant_table.replace(dormant_users(user_counts), [purge_label])
    dormant = dormant_table.read()

    with scratch_space(spark):
        purge_table = _make_table_purger(tables, user_counts, dormant)
        purged_tables = {}
        for name, df in tables.items():
            month_column = _first_existing_column(df, "shard_month", "visit_month")
            table = StoredTable(spark, f"{root}/{name}", month_column=month_column)
            if purge_label not in table.labels():
                table.replace(purge_table(name), [purge_label])
            purged_tables[name] = table.read()

    summary = checkpoint_to_shared_dir(
        summarize_purge(user_counts, purged_tables, dormant)
    )
    if failure := summary.filter(col("dormant_rows") > 0).first():
        raise PurgeError(
            f"{failure.source_table} keeps {failure.dormant_rows} dormant users' rows"
        )
    return summary.drop("dormant_rows")
