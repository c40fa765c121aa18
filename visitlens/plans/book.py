"""The report book: the standing questions, answered in order and stored under one folder.

::

    <out_dir>/answers/<section>/<question>/    one stored table per answer
    <out_dir>/tables/<name>/                   tables that later questions build on
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from visitlens.defaults import AS_OF, BURGER, LIMITED_SERVICE, SHARE_YEAR, STABLE_MONTHS
from visitlens.functions.dates import Period
from visitlens.plans import user_months, weekly_brands
from visitlens.reports import (
    answers,
    cohorts,
    devices,
    extracts,
    loyalty,
    publishers,
    rejections,
    sdk,
    shares,
    surveys,
    traffic,
)
from visitlens.sources.schemas import PANEL_TABLES
from visitlens.sources.stored import StoredTable
from visitlens.sources.tables import read_table
from visitlens.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir

_log = logging.getLogger(__name__)

Question = tuple[str, Callable[[], DataFrame]]


def answer_table(
    spark: SparkSession, out_dir: str, section: str, question: str
) -> StoredTable:
    """The table that holds one answer of the book under ``out_dir``."""
    return StoredTable(spark, f"{out_dir}/answers/{section}/{question}")


def _build_sections(
    spark: SparkSession, data_dir: str, folder: str, as_of: date
) -> dict[str, list[Question]]:
    # Reading every input first makes a faulty schema fail the run before it stores anything.
    inputs = {table: read_table(spark, data_dir, table) for table in PANEL_TABLES}
    brands = inputs["brands"]
    tables_dir = f"{folder}/tables"

    def ask(job: Callable[..., DataFrame], **options) -> Question:
        return job.__name__, partial(job, spark, data_dir, **options)

    def earlier_table(name: str) -> StoredTable:
        return StoredTable(spark, f"{tables_dir}/{name}", view=name)

    def sdk_months() -> DataFrame:
        visit_days = earlier_table(user_months.VISIT_DAYS_TABLE).read()
        period = Period.last_full_months(STABLE_MONTHS, as_of)
        return cohorts.regular_user_sdk_months(inputs["visits"], visit_days, period)

    @cache
    def monthly_counts() -> DataFrame:
        return checkpoint_to_shared_dir(shares.monthly_counts(inputs["visits"]))

    def brand_shares(category: DataFrame | None = None) -> DataFrame:
        return shares.shares_from_counts(
            monthly_counts(), Period.year(SHARE_YEAR), category
        )

    def market_visits(**options: bool) -> DataFrame:
        return traffic.market_totals(
            monthly_counts(), brands, LIMITED_SERVICE, **options
        )

    def daily_visits_of_frequent_visitors() -> DataFrame:
        extract = answer_table(
            spark, folder, "brands", "frequent_visitor_visits"
        ).read()
        return loyalty.count_daily_visits(extract, loyalty.DAILY_COLUMN)

    to_reflag = (earlier_table(weekly_brands.FLAGGED_TABLE), inputs["top_brand_list"])
    return {
        "food_service": [
            ask(extracts.vertical_visits),
            ask(extracts.vertical_visits_after),
            ask(extracts.latest_sdk_visits),
            ask(traffic.avg_weekly_volume),
            ask(traffic.monthly_platform_visits),
            ask(traffic.app_day_rank, as_of=as_of),
            ask(cohorts.active_any_month_visits, as_of=as_of),
            ask(cohorts.active_every_month_visits, as_of=as_of),
            ask(weekly_brands.brand_weekly_top_by_volume, out_dir=tables_dir),
        ],
        "brands": [
            (
                "brand_share",
                lambda: brand_shares().drop("visits", "total_monthly_visits"),
            ),
            ("brand_share_with_counts", brand_shares),
            (
                "category_brand_share",
                partial(brand_shares, shares.filter_by_flavor(brands, BURGER)),
            ),
            ask(loyalty.frequent_visitor_visits),
            ("frequent_visitor_daily_visits", daily_visits_of_frequent_visitors),
            ("market_visits_join", partial(market_visits, once_per_record=True)),
            ("market_visits_listed", market_visits),
            ask(weekly_brands.brand_weekly_top_by_rank, out_dir=tables_dir),
            (
                "reflag_in_one_update",
                partial(weekly_brands.recompute_flags, *to_reflag),
            ),
            (
                "reflag_reset_then_set",
                partial(weekly_brands.reset_then_set_flags, *to_reflag),
            ),
        ],
        "panel": [
            ask(sdk.user_sdk_pairs, as_of=as_of),
            ask(user_months.user_monthly_days, out_dir=tables_dir),
            ("active_user_sdk_months", sdk_months),
            ask(devices.device_model_visits),
            ask(rejections.filtered_visits_by_rule, as_of=as_of),
            ask(rejections.visit_reconciliation),
        ],
        "surveys": [
            ask(surveys.survey_completion_rate, as_of=as_of),
            ask(surveys.survey_termination_rate, as_of=as_of),
            ask(surveys.survey_viewed_only_rate, as_of=as_of),
            ask(answers.question_responses),
            ask(answers.answer_distribution),
            ask(publishers.survey_app_list),
            ask(publishers.publisher_cost_totals, as_of=as_of),
            ask(publishers.most_expensive_publisher, as_of=as_of),
        ],
    }


def report_book_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Answer the 33 standing questions in order, store each answer, and count their rows.

    An answer becomes visible only once it is complete. Run again on the same ``out_dir``, the
    book keeps the answers that it finished for the same input folder and ``as_of``, and
    computes the others. To answer afresh from changed inputs, choose a new ``out_dir``.
    """
    folder = resolve_output_dir(spark, out_dir)
    edition = f"{data_dir} as of {as_of}"
    row_counts = []
    for section, questions in _build_sections(spark, data_dir, folder, as_of).items():
        for name, compute in questions:
            answer = answer_table(spark, folder, section, name)
            if edition in answer.labels():
                _log.info("keeping %s", answer.path)
            else:
                _log.info("computing %s", answer.path)
                answer.replace(compute(), [edition])
            row_counts.append(
                answer.read().select(
                    lit(section).alias("section"),
                    lit(name).alias("query_name"),
                    count("*").alias("row_count"),
                )
            )
    return reduce(DataFrame.unionByName, row_counts)
