"""Tests for reading inputs, storing tables and exporting results."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, assert_true, col, lit

from tests.support import assert_matches_sql, day, response, rows, stop
from visitlens.catalog import all_jobs
from visitlens.sources import files
from visitlens.sources.schemas import SCHEMAS
from visitlens.sources.sinks import EXPORT_OPTIONS, export
from visitlens.sources.stored import StoredTable, save_snapshot
from visitlens.sources.tables import SchemaError, read_table, stream_table
from visitlens.sources.workspace import (
    materialize_to_parquet,
    resolve_output_dir,
    scratch_space,
    get_shared_dir,
)

JANUARY = day("2019-01-01")
FEBRUARY = day("2019-02-01")


@pytest.mark.parametrize("table", SCHEMAS)
def test_sample_tables_match_declared_schemas(spark, small_dir, table):
    assert read_table(spark, small_dir, table).dtypes == list(SCHEMAS[table].items())


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path, read):
    invalid_table = pa.table({"user_id": ["1"], "visit_month": [JANUARY]})
    pq.write_table(invalid_table, tmp_path / "user_days_per_month.parquet")
    with pytest.raises(SchemaError, match="user_id is string, .* days_data is missing"):
        read(spark, str(tmp_path), "user_days_per_month")


def test_read_table_supports_partitioned_input_and_drops_extra_columns(
    spark, small_dir, tmp_path
):
    original = read_table(spark, small_dir, "surveys")
    with_extra_column = original.withColumn("note", lit("x"))
    with_extra_column.write.partitionBy("shard_month").parquet(
        str(tmp_path / "surveys.parquet")
    )
    assert rows(read_table(spark, str(tmp_path), "surveys")) == rows(original)


@pytest.mark.parametrize("name", ["visit_table_load", "stream_frequent_visitor_alerts"])
def test_file_based_jobs_support_partitioned_input(spark, small_dir, tmp_path, name):
    visits = read_table(spark, small_dir, "visits")
    visits.write.partitionBy("visit_month").parquet(str(tmp_path / "visits.parquet"))
    job = all_jobs()[name]
    assert_matches_sql(job(spark, str(tmp_path)), job, small_dir)


@pytest.fixture
def monthly(spark, out_dir):
    def make_df(*values):
        return spark.createDataFrame(list(values), "month date, n int").coalesce(1)

    table = StoredTable(spark, out_dir, month_column="month")
    table.replace(make_df((JANUARY, 1), (FEBRUARY, 2), (None, 3)))
    return table, make_df


def test_reading_by_month_prunes_partitions(monthly):
    table, _ = monthly
    assert table.months() == {JANUARY, FEBRUARY, None}
    assert rows(table.read([JANUARY])) == [(JANUARY, 1)]
    assert all("2019-01-01" in path for path in table.read([JANUARY]).inputFiles())
    assert rows(table.read([None])) == [(None, 3)]
    assert rows(table.read([day("2000-01-01")])) == []


def test_partitions_are_overwritten_cleared_and_appended_independently(monthly):
    table, make_df = monthly
    february_files = table.read([FEBRUARY]).inputFiles()
    table.replace_months(make_df((JANUARY, 4)), [None])
    table.append(make_df((JANUARY, 5)))
    assert rows(table.read()) == [(JANUARY, 4), (JANUARY, 5), (FEBRUARY, 2)]
    assert table.read([FEBRUARY]).inputFiles() == february_files


def test_overwriting_table_from_itself_preserves_snapshot_isolation(monthly):
    table, _ = monthly
    snapshot = table.read()
    table.replace(snapshot.withColumn("n", col("n") * 10), ["scaled"])
    assert [n for _, n in rows(table.read())] == [10, 20, 30]
    assert [n for _, n in rows(snapshot)] == [1, 2, 3]
    assert table.labels() == ["scaled"]
    [superseded] = table.superseded_folders()
    assert all(superseded in path for path in snapshot.inputFiles())


def test_reader_sees_new_commits_from_another_writer(spark, monthly):
    table, make_df = monthly
    reader = StoredTable(spark, table.path)
    assert reader.read().count() == 3
    table.append(make_df((JANUARY, 4)))
    table.append(make_df((JANUARY, 5)))
    assert reader.read().count() == 5


def test_failed_write_leaves_table_unchanged(monthly):
    table, _ = monthly
    failing = table.read().filter(assert_true(col("n") < 3, "broken row").isNull())
    with pytest.raises(Exception, match="broken row"):
        table.replace(failing, ["never"])
    assert (len(rows(table.read())), table.labels()) == (3, [])


def test_reading_missing_table_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out_dir).read()


def test_snapshot_is_unaffected_by_source_changes(spark, tmp_path):
    source = tmp_path / "top_brand_list.parquet"
    pq.write_table(pa.table({"brand": ["old"]}), source)
    save_snapshot(read_table(spark, str(tmp_path), "top_brand_list"), "kept")
    pq.write_table(pa.table({"brand": ["new"]}), source)
    assert rows(spark.table("kept")) == [("old",)]


def test_published_file_is_never_overwritten(spark, out_dir):
    files.publish_text(spark, f"{out_dir}/note", "première")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{out_dir}/note", "second")
    assert files.list_folder(spark, out_dir) == ["note"]
    assert files.read_text(spark, f"{out_dir}/note") == "première"


def test_intermediate_data_is_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_dir(spark, None).startswith(checkpoint_dir)
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)
    assert all(
        checkpoint_dir in path
        for path in materialize_to_parquet(spark.range(3)).inputFiles()
    )


def is_materialized(df) -> bool:
    return any(files.exists(df.sparkSession, file) for file in df.inputFiles())


def test_scratch_space_deletes_only_its_own_tables_on_exit(spark):
    existing = materialize_to_parquet(spark.range(3))
    with scratch_space(spark) as persist_result:
        with scratch_space(spark) as persist_to_outer:
            inner = materialize_to_parquet(existing)
            outer = persist_to_outer(inner)
        assert is_materialized(outer) and not is_materialized(inner)
        persisted = persist_result(outer)
    assert not is_materialized(outer)
    assert (
        rows(persisted)
        == rows(existing)
        == rows(materialize_to_parquet(persisted))
        == [(0,), (1,), (2,)]
    )


def test_scratch_space_cleans_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), scratch_space(spark):
        temp_df = materialize_to_parquet(spark.range(3))
        raise ZeroDivisionError
    assert not is_materialized(temp_df) and is_materialized(
        materialize_to_parquet(spark.range(3))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("file_format", EXPORT_OPTIONS)
@pytest.mark.parametrize("table", ["survey_responses", "raw_visits"])
def test_export_round_trips_edge_case_values(
    spark, tables, out_dir, table, file_format
):
    # Synthetic free-text answer.
    text = 'Said "fine", then left\n🙂 \\'
    data_dir = tables(
        survey_responses=[
            response(1, None, " Male ", "2019-11-03T05:30:00.123456", answer_text=text),
            response(2, 2, "", "2019-11-03T06:30"),
        ],
        raw_visits=[stop(1, None, "2019-03-10T02:30:00.000001")],
    )
    original = read_table(spark, data_dir, table)
    export(original, out_dir, file_format)
    reader = spark.read.schema(original.schema).options(**EXPORT_OPTIONS[file_format])
    if file_format == "csv":
        # By default, the CSV reader parses a quoted empty string as null.
        reader = reader.options(multiLine=True, nullValue="\0")
    assert rows(reader.load(out_dir, file_format)) == rows(original)


def test_csv_export_serializes_arrays_and_fails_if_output_exists(spark, out_dir):
    brand_sets = (
        spark.range(1).select(array(lit("A"), lit("B")).alias("brands")).coalesce(1)
    )
    export(brand_sets, out_dir, "csv")
    [csv_path] = Path(out_dir).glob("*.csv")
    assert csv_path.read_text() == 'brands\n"[""A"",""B""]"\n'
    with pytest.raises(Exception, match="already exists"):
        export(brand_sets, out_dir, "csv")
