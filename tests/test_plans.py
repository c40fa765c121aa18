"""Test the output and failure recovery of jobs that write tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.support import (
    SimulatedJobFailure,
    append_rows,
    assert_matches_sql,
    day,
    offer,
    rows,
    stop,
    stopping_at_commit,
    utc,
    visit,
)
from visitlens.plans import (
    book,
    current_visits,
    monthly_tables,
    user_months,
    visit_load,
)
from visitlens.plans import weekly_brands as weekly
from visitlens.sources.stored import StoredTable
from visitlens.sources.tables import SchemaError, read_table


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (weekly.brand_weekly_top_by_volume, "brand_visits_per_week"),
        (weekly.brand_weekly_top_by_rank, "top_brands_visits_per_week"),
        (user_months.user_monthly_days, "user_monthly_data"),
    ],
)
def test_job_writes_registers_and_previews_table(
    spark, small_dir, out_dir, capsys, job, name
):
    result = rows(job(spark, small_dir, out_dir=out_dir))
    assert "only showing top 10 rows" in capsys.readouterr().out
    assert rows(spark.table(name)) == result
    assert rows(StoredTable(spark.newSession(), f"{out_dir}/{name}").read()) == result


def test_flag_update_is_visible_to_later_reads_and_idempotent(
    spark, small_dir, out_dir
):
    by_rank = rows(weekly.brand_weekly_top_by_rank(spark, small_dir))
    by_list = rows(weekly.reflag_in_one_update(spark, small_dir, out_dir=out_dir))
    assert rows(spark.table(weekly.FLAGGED_TABLE)) == by_list != by_rank
    table = StoredTable(spark, f"{out_dir}/{weekly.FLAGGED_TABLE}")
    top_brands = read_table(spark, small_dir, "top_brand_list")
    assert rows(weekly.recompute_flags(table, top_brands)) == by_list


def test_reflag_recovers_from_failure_between_reset_and_set(spark, small_dir, out_dir):
    job = weekly.reflag_reset_then_set
    with stopping_at_commit(3), pytest.raises(SimulatedJobFailure):
        job(spark, small_dir, out_dir=out_dir)
    assert rows(spark.table(weekly.FLAGGED_TABLE).select("top_brands").distinct()) == [
        (0,)
    ]
    assert_matches_sql(job(spark, small_dir, out_dir=out_dir), job, small_dir)


@pytest.mark.parametrize(
    "job",
    [
        weekly.brand_weekly_refresh,
        current_visits.raw_visit_upsert,
        visit_load.visit_table_load,
        monthly_tables.monthly_tables_publish,
    ],
)
def test_job_recovers_from_failure_and_is_idempotent(spark, small_dir, out_dir, job):
    with stopping_at_commit(2), pytest.raises(SimulatedJobFailure):
        job(spark, small_dir, out_dir=out_dir)
    for _ in range(2):
        assert_matches_sql(job(spark, small_dir, out_dir=out_dir), job, small_dir)


def test_refresh_merges_loads_incrementally(spark, tables, out_dir):
    def make_batch(*brands_and_dates):
        visits = [visit(1, brand, date) for brand, date in brands_and_dates]
        return read_table(spark, tables(visits=visits), "visits")

    counts = StoredTable(spark, out_dir)
    weekly.merge_load(
        counts, make_batch((None, "2016-07-04"), ("A", "2019-01-07")), "first"
    )
    for _ in range(2):
        weekly.merge_load(
            counts, make_batch((None, "2016-07-05"), ("B", "2019-01-07")), "second"
        )
    assert [row[2:] for row in rows(counts.read())] == [
        (1, 0, "unchanged"),
        (1, 1, "inserted"),
        (2, 1, "updated"),
    ]


def test_refresh_rejects_overlapping_loads(spark, small_dir, out_dir):
    refresh = weekly.brand_weekly_refresh
    refresh(spark, small_dir, out_dir=out_dir)
    with pytest.raises(ValueError, match="counted twice"):
        refresh(spark, small_dir, new_load_from=utc("2019-12-01"), out_dir=out_dir)


def test_upsert_is_independent_of_batch_boundaries(spark, rough_dir, out_dir):
    raw_visits = read_table(spark, rough_dir, "raw_visits")
    table = current_visits.current_table(spark, out_dir)
    for bucket in (1, 0, 1):
        batch = raw_visits.filter(pmod(F.hash(*raw_visits.columns), lit(2)) == bucket)
        current_visits.merge_delivery(table, batch)
    assert_matches_sql(
        table.read().drop("first_month"), current_visits.raw_visit_upsert, rough_dir
    )


def test_upsert_rewrites_only_affected_month_partitions(spark, tables, out_dir):
    def upsert_batch(*ids_and_times):
        raw_visits = [
            stop(1, "A", time, visit_id=visit_id) for visit_id, time in ids_and_times
        ]
        batch = read_table(spark, tables(raw_visits=raw_visits), "raw_visits")
        current_visits.merge_delivery(table, batch)

    table = current_visits.current_table(spark, out_dir)
    upsert_batch((1, "2019-01-05"), (2, "2019-02-05"), (3, "2019-06-05"))
    february_files = table.read([day("2019-02-01")]).inputFiles()
    upsert_batch((1, "2019-04-05"), (3, "2019-05-05"))
    assert table.read([day("2019-02-01")]).inputFiles() == february_files
    assert rows(table.read().select("visit_id", "received_utc", "first_month")) == [
        (1, utc("2019-04-05"), day("2019-01-01")),
        (2, utc("2019-02-05"), day("2019-02-01")),
        (3, utc("2019-06-05"), day("2019-05-01")),
    ]


def test_load_quarantines_duplicate_ids_without_losing_rows(spark, rough_dir, out_dir):
    visit_load.visit_table_load(spark, rough_dir, out_dir=out_dir)
    loaded = StoredTable(spark, f"{out_dir}/{visit_load.LOADED_TABLE}").read()
    quarantined = StoredTable(spark, f"{out_dir}/{visit_load.QUARANTINE_TABLE}").read()
    stored = loaded.unionByName(quarantined.drop("status"))
    assert rows(stored) == rows(read_table(spark, rough_dir, "visits"))
    assert loaded.count() == loaded.select("visit_id").distinct().count()
    assert all("/visit_month=" in path for path in loaded.inputFiles())


def test_published_tables_equal_their_sources(spark, small_dir, out_dir):
    monthly_tables.monthly_tables_publish(spark, small_dir, out_dir=out_dir)
    for source in monthly_tables.MONTHLY_SOURCES:
        published = monthly_tables.published_table(spark, out_dir, source).read()
        assert rows(published) == rows(read_table(spark, small_dir, source))


def test_publishing_one_month_leaves_other_months_unchanged(spark, tables, out_dir):
    offers = [offer(1, "2019-10-05"), offer(1, "2019-11-05")]
    data_dir = tables(surveys=offers)
    monthly_tables.monthly_tables_publish(spark, data_dir, out_dir=out_dir)
    append_rows(data_dir, "surveys", offers)
    summary = monthly_tables.monthly_tables_publish(
        spark, data_dir, month=day("2019-11-01"), out_dir=out_dir
    )
    assert [row[2:4] for row in rows(summary)] == [
        ("surveys_201910", 1),
        ("surveys_201911", 2),
    ]


def test_publish_includes_rows_appended_during_copy(spark, tables, monkeypatch):
    data_dir = tables(surveys=[offer(1, "2019-11-05")])
    original_publish_all = monthly_tables.publish_all

    def publish_then_append_rows(source_rows, table):
        original_publish_all(source_rows, table)
        if table.path.endswith("/surveys"):
            append_rows(data_dir, "surveys", [offer(2, "2019-11-06")])

    monkeypatch.setattr(monthly_tables, "publish_all", publish_then_append_rows)
    summary = monthly_tables.monthly_tables_publish(spark, data_dir)
    assert [row[3:] for row in rows(summary)] == [(2, 2)]


def test_report_book_reuses_visit_counts_for_share_and_market_reports(
    spark, small_dir, out_dir
):
    reports = dict(
        book._build_sections(spark, small_dir, out_dir, book.AS_OF)["brands"]
    )
    derived_names = [name for name in reports if "share" in name or "market" in name]
    assert len(derived_names) == 5
    for name in derived_names:
        assert not any(
            "visits.parquet" in file for file in reports[name]().inputFiles()
        )


def test_report_book_validates_all_input_schemas_before_writing(
    spark, tables, tmp_path
):
    data_dir = tables()
    invalid_table = pa.table({"app_publisher": [1]})
    pq.write_table(invalid_table, f"{data_dir}/publisher_costs.parquet/0.parquet")
    with pytest.raises(SchemaError, match="publisher_costs"):
        book.report_book_run(spark, data_dir, out_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())
