"""Test the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.datasets import HOT_USER
from tests.support import (
    UNOPTIMIZED_CONF,
    executed_plan,
    local,
    ordered_rows,
    response,
    rows,
    settings,
    stop,
    visit,
)
from visitlens.catalog import all_jobs
from visitlens.operators.joins import semi_join, flag_matching, salted_join
from visitlens.operators.skew import deduplicate_stream, repartition_by_key
from visitlens.operators.timelines import as_of_join, consecutive_pairs
from visitlens.sources.stored import StoredTable
from visitlens.sources.tables import read_table
from visitlens.streaming.answer_match import match_answers_to_offers

JOBS = all_jobs()

# Lower the thresholds so that Spark plans small inputs as it would large ones.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(spark, small_dir):
    def get_final_plan(name: str, data_dir: str = small_dir) -> str:
        return executed_plan(JOBS[name](spark, data_dir))

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield get_final_plan


@pytest.mark.parametrize(
    ("name", "pushed_filter", "columns"),
    [
        (
            "avg_weekly_volume",
            "LessThan(visit_week,2018-01-01)",
            "brand:string,visit_week:date",
        ),
        (
            "brand_share",
            "LessThan(visit_month,2020-01-01)",
            "brand:string,visit_month:date",
        ),
        (
            "category_brand_share",
            "StringContains(flavor,Burger)",
            "brand:string,flavor:string",
        ),
        (
            "app_day_rank",
            "GreaterThanOrEqual(visit_date,2019-09-01)",
            "brand:string,visit_date:date,app_id:bigint",
        ),
        (
            "answer_distribution",
            "EqualTo(shard_month,2019-11-01)",
            "question:string,answer_id:string,shard_month:date",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, name, pushed_filter, columns
):
    [scan] = [line for line in plan_of(name).splitlines() if pushed_filter in line]
    assert f"ReadSchema: struct<{columns}>" in scan


def test_month_filter_prunes_source_partitions(spark, small_dir, tmp_path, plan_of):
    surveys = read_table(spark, small_dir, "surveys")
    surveys.write.partitionBy("shard_month").parquet(str(tmp_path / "surveys.parquet"))
    plan = plan_of("survey_completion_rate", str(tmp_path))
    assert re.search(r"PartitionFilters: \[[^]]*shard_month#\d+ = 2019-11-01", plan)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("survey_completion_rate", "surveys"),
        ("brand_share_with_counts", "visits"),
        ("app_day_rank", "visits"),
        ("traffic_rollup", "visits"),
        ("cohort_sizes_by_month", "visits"),
        ("brand_share_change", "visits"),
        ("brand_switching", "visits"),
        ("brand_share_intervals", "visits"),
        ("monthly_visit_funnel", "raw_visits"),
    ],
)
def test_large_table_is_scanned_once_and_stays_in_the_jvm(plan_of, name, table):
    plan = plan_of(name)
    assert plan.count(f"/{table}.parquet") == 1
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)


def test_stable_panel_brand_share_scans_visits_twice(spark, plan_of):
    with settings(spark, UNOPTIMIZED_CONF):
        assert plan_of("stable_panel_brand_share").count("/visits.parquet") == 2


def test_cohort_filter_is_applied_before_daily_aggregation(plan_of):
    plan = plan_of("frequent_visitor_daily_visits")
    assert not re.search(r"keys=\[user_id#\w+, visit_date", plan)


def test_rollup_counts_users_before_exploding_levels(tables, plan_of):
    data_dir = tables(visits=[visit(user, "A", "2019-01-07") for user in range(3)])
    plan_after_explode, _ = plan_of("traffic_rollup", data_dir).split("Generate inline")
    assert "rollup_level" in plan_after_explode and "user_id" not in plan_after_explode


def test_funnel_shuffles_by_visit_id_once_without_partition_coalescing(tables, plan_of):
    data_dir = tables(raw_visits=[stop(1, "A", "2017-05-01") for _ in range(3)])
    plan = plan_of("monthly_visit_funnel", data_dir)
    assert re.findall(r"hashpartitioning\(visit_id.*?\), (\w+)", plan) == [
        "REPARTITION_BY_NUM"
    ]
    assert "keys=[visit_id" not in plan


def test_top_n_avoids_global_sort(plan_of):
    plan = plan_of("most_expensive_publisher")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    ["active_every_month_visits", "frequent_visitor_visits", "device_model_visits"],
)
def test_extracts_split_hot_user_across_partitions(spark, rough_dir, name):
    with settings(spark, UNOPTIMIZED_CONF):
        result = JOBS[name](spark, rough_dir).select("user_id", spark_partition_id())
        assert (
            len({partition for user, partition in rows(result) if user == HOT_USER}) > 1
        )


def test_salted_join_distributes_duplicates_and_preserves_all_rows(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1000)
    facts = spark.range(0, 96_000, numPartitions=16).select(key.alias("key"))
    lookup = spark.range(500).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with settings(spark, UNOPTIMIZED_CONF):
        joined = salted_join(facts, lookup, "key", "left")
        assert rows(joined) == rows(facts.join(lookup, "key", "left"))
        assert (
            max(Counter(rows(joined.select(spark_partition_id()))).values())
            < 96_000 / 6
        )


def test_filter_is_pushed_down_through_salted_join_with_hot_key(spark, tmp_path):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    facts = spark.range(0, 96_000, numPartitions=1).select(
        key, (col("id") % 2).alias("month")
    )
    facts.write.partitionBy("month").parquet(path := str(tmp_path / "facts"))
    with settings(spark, UNOPTIMIZED_CONF):
        joined = salted_join(
            spark.read.parquet(path), spark.range(1000).toDF("key"), "key"
        )
        filtered = joined.where("month = 1")
        assert re.search(
            r"PartitionFilters: \[[^]]*month#\d+ = 1", executed_plan(filtered)
        )
        partition_sizes = Counter(rows(filtered.select(spark_partition_id())))
    assert (
        partition_sizes.total() == 48_000
        and max(partition_sizes.values()) < 48_000 / 20
    )


def test_deduplicate_stream_removes_duplicates_before_shuffle(spark):
    df = spark.range(1000).select(when(col("id") % 2 == 0, "A").alias("brand"))
    plan = executed_plan(deduplicate_stream(df))
    assert plan.index("Exchange") < plan.index("MapInArrow")
    assert rows(deduplicate_stream(df)) == [("A",), (None,)]


def test_deduplicate_stream_sorts_rows_before_shuffle(spark, monkeypatch):
    brand = element_at(lit(["B", None, "A"]), (col("id") % 3 + 1).cast("int"))
    df = spark.range(12, numPartitions=1).select(
        brand.alias("brand"), expr("id % 2 visit")
    )
    monkeypatch.setattr(type(df), "dropDuplicates", lambda self: self)
    expected = [(name, visit_id) for name in ("A", "B", None) for visit_id in (0, 1)]
    assert deduplicate_stream(df).collect() == expected
    assert deduplicate_stream(df.where("visit > 1")).collect() == []


def test_aqe_splits_skewed_join_even_when_lookup_is_grouped_by_join_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    facts = spark.range(0, 30_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    lookup = spark.range(500).toDF("key")
    with settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in executed_plan(semi_join(facts, lookup, "key"))
        assert "skew=true" in executed_plan(
            flag_matching(facts, lookup, "key", "found")
        )


def max_partition_rows(df) -> int:
    return max(Counter(rows(df.select(spark_partition_id()))).values())


@pytest.mark.parametrize("growth", [1, 4])
def test_repartition_by_key_bounds_partition_size_as_skewed_input_grows(spark, growth):
    num_rows = growth * max(60_000, 6000 * spark.sparkContext.defaultParallelism)
    key = when(col("id") % 3 > 0, xxhash64(floor(col("id") / 3))).alias("key")
    facts = spark.range(num_rows).select(key, (col("id") % 2).alias("value"))
    repartitioned = repartition_by_key(facts, "key", "copies", rows_per_task=5000)
    assert max_partition_rows(repartitioned) < 5000
    assert (
        len(set(rows(repartitioned.select("key", spark_partition_id()))))
        == num_rows // 3 + 1
    )
    totals = repartitioned.groupBy("key", "value").sum("copies")
    assert rows(totals) == rows(facts.groupBy("key", "value").count())


def test_sort_splits_duplicate_responses_across_partitions(spark, tables):
    dupes = [response(7, 1, "Male", "2019-11-01")] * 3000
    data_dir = tables(
        survey_responses=dupes + [dupes[0] | {"survey_id": n} for n in range(6000)]
    )
    with settings(spark, UNOPTIMIZED_CONF):
        result = JOBS["question_responses"](spark, data_dir)
        assert (
            ordered_rows(result) == rows(result) and max_partition_rows(result) < 1000
        )


@pytest.mark.parametrize("hot_side", ["offers", "answers"])
@pytest.mark.parametrize("detail", ["id", "0L"], ids=["distinct", "copies"])
def test_answer_matching_splits_hot_survey_across_partitions(
    spark, tmp_path, hot_side, detail
):
    def make_source(side: str, *columns: str):
        key_expr = "if(id % 3 = 0, 0, id)" if side == hot_side else "id"
        df = spark.range(0, 60_000, numPartitions=1).selectExpr(
            f"{key_expr} survey_id", *columns
        )
        df.write.parquet(path := str(tmp_path / side))
        return spark.read.parquet(path)

    offers = make_source(
        "offers", f"{detail} app_id", "timestamp_seconds(0) offered_timestamp_utc"
    )
    time_expr = "timestamp_seconds(9) answered_timestamp_utc"
    answers = make_source(
        "answers", f"{detail} user_id", "'' question", "'' answer_id", time_expr
    )
    with settings(spark, UNOPTIMIZED_CONF):
        matches = match_answers_to_offers(offers, answers, timedelta(hours=24))
        assert matches.count() == 60_000 and max_partition_rows(matches) < 3000


def test_timeline_operators_split_hot_key_with_identical_timestamps(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 999).alias("key")
    events = spark.range(60_000).select(
        key, "id", lit(local("2000-01-01")).alias("time"), col("id").alias("value")
    )
    with settings(spark, UNOPTIMIZED_CONF):
        pairs = consecutive_pairs(events, key="key", time="time", values=["id"])
        id_gaps = Counter(rows(pairs.select(col("target.id") - col("source.id"))))
        assert (
            id_gaps == {(3,): 19_999, (999,): 40_000 - 666}
            and max_partition_rows(pairs) < 4000
        )

        time_cols = {"event_time": "time", "record_time": "time"}
        joined = as_of_join(
            events, events, key="key", **time_cols, values=["value"], name="last"
        )
        assert Counter(rows(joined.where("key = 0").select("last.value"))) == {
            (59_997,): 20_000
        }
        assert max_partition_rows(joined.where("last is not null")) < 6000


def test_load_writes_both_tables_without_recomputing_join(
    spark, small_dir, monkeypatch
):
    plans, original_replace = [], StoredTable.replace

    def record_plan_and_replace(table, new_rows):
        plans.append(executed_plan(new_rows))
        original_replace(table, new_rows)

    monkeypatch.setattr(StoredTable, "replace", record_plan_and_replace)
    JOBS["visit_table_load"](spark, small_dir)
    assert len(plans) == 2 and not re.search("Join|FileScan", "".join(plans))
