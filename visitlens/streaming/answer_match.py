"""Match the stream of survey answers to the stream of survey offers.

Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state and
could not mitigate skew from a hot survey. Instead, both streams are appended to one log partitioned
by month. Each micro-batch is matched against the nearby log partitions with a batch join.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from visitlens.functions.dates import (
    follows_within,
    month_of,
    month_start,
    utc_date,
    whole_seconds_between,
)
from visitlens.functions.measures import all_not_null
from visitlens.operators.joins import grid_join
from visitlens.sources.stored import StoredTable
from visitlens.sources.tables import stream_table
from visitlens.sources.workspace import resolve_output_dir
from visitlens.streaming.runner import (
    append_batch_idempotently,
    build_batch_writer,
    run_available_now,
    get_input_log,
    pin_parameters,
)

MATCH_WINDOW_HOURS = 24

_OFFERED = "offered_timestamp_utc"
_ANSWERED = "answered_timestamp_utc"
_OFFER_COLUMNS = ("app_id", _OFFERED)
_ANSWER_COLUMNS = ("user_id", "question", "answer_id", _ANSWERED)


def match_answers_to_offers(
    surveys: DataFrame, responses: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join each offer to the answers given at most ``max_delay`` later, preserving duplicates.

    Timestamps are grouped into buckets of width ``max_delay``, and each offer is joined only to
    answers in the same or the next bucket. This avoids a Cartesian product for a survey id that is
    hot on both sides. A grid join distributes the rows within each bucket across tasks.
    """

    def time_bucket(timestamp_column: str) -> Column:
        return floor(unix_seconds(timestamp_column) / max_delay.total_seconds())

    candidate_buckets = explode(array(time_bucket(_OFFERED), time_bucket(_OFFERED) + 1))
    surveys = surveys.filter(all_not_null(_OFFERED))
    responses = responses.filter(all_not_null(_ANSWERED))
    offers = surveys.select(
        "survey_id", *_OFFER_COLUMNS, candidate_buckets.alias("slot")
    )
    answers = responses.select(
        "survey_id", *_ANSWER_COLUMNS, time_bucket(_ANSWERED).alias("slot")
    )
    delay = whole_seconds_between(_OFFERED, _ANSWERED).alias("delay_seconds")
    return (
        grid_join(offers, answers, ["survey_id", "slot"])
        .filter(follows_within(_OFFERED, _ANSWERED, max_delay))
        .select("survey_id", *_OFFER_COLUMNS, *_ANSWER_COLUMNS, delay)
    )


def _read_nearby_log_months(
    batch: DataFrame, input_log: StoredTable, max_delay: timedelta
) -> DataFrame:
    """Read the log partitions within ``max_delay`` of any month in the batch."""
    margin = timedelta(days=max_delay.days + 1)
    date_ranges = [
        (month_start(m - margin), month_start(m, 1) + margin)
        for m in input_log.months_in(batch)
    ]
    return input_log.read(
        m
        for m in input_log.months()
        if any(start <= m < end for start, end in date_ranges)
    )


def build_matches_writer(
    surveys: DataFrame,
    responses: DataFrame,
    matches: StoredTable,
    max_delay: timedelta = timedelta(hours=MATCH_WINDOW_HOURS),
) -> DataStreamWriter:
    """Build a writer that appends each offer-answer pair to ``matches`` once both rows have arrived."""
    pin_parameters(matches, within=max_delay)
    events = (
        surveys.select("survey_id", *_OFFER_COLUMNS)
        .unionByName(
            responses.select("survey_id", *_ANSWER_COLUMNS), allowMissingColumns=True
        )
        .withColumn("month", month_of(utc_date(coalesce(_OFFERED, _ANSWERED))))
        .filter(all_not_null("survey_id", "month"))
    )
    input_log = get_input_log(matches)
    empty_df = matches.spark.createDataFrame([], events.schema).limit(0)
    matches.create_if_absent(
        match_answers_to_offers(empty_df, empty_df, max_delay).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        append_batch_idempotently(
            input_log,
            batch.withColumn("batch_id", lit(batch_id).cast("long")),
            batch_id,
        )
        candidates = _read_nearby_log_months(batch, input_log, max_delay)
        is_new = col("batch_id") == batch_id
        new_offer_matches = match_answers_to_offers(
            candidates.filter(is_new), candidates, max_delay
        )
        old_offer_matches = match_answers_to_offers(
            candidates.filter(~is_new), candidates.filter(is_new), max_delay
        )
        append_batch_idempotently(
            matches, new_offer_matches.unionByName(old_offer_matches), batch_id
        )

    return build_batch_writer(events, matches, process_batch)


def stream_survey_answer_match(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = MATCH_WINDOW_HOURS,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally match survey answers to offers within ``hours``, adding the app and response delay."""
    matches = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/matched_answers"
    )
    surveys = stream_table(spark, data_dir, "surveys", files_per_batch)
    responses = stream_table(spark, data_dir, "survey_responses", files_per_batch)
    run_available_now(
        spark, build_matches_writer(surveys, responses, matches, timedelta(hours=hours))
    )
    return matches.read()
