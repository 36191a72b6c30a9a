"""The weekly sales report: call topic trends, CRM stage accuracy and meeting outcomes."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.dates import date_literal, week_start
from clickwalk.functions.pages import contains_identifier
from clickwalk.jobs.output import Output
from clickwalk.jobs.sections import mask_identifying_name
from clickwalk.operators.reshape import union_with_label
from clickwalk.parallel import run_concurrently
from clickwalk.reports import sales
from clickwalk.reports.quality import FEED_DATE_COLUMNS
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import records, render_list
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

DOCUMENT_KEY = "sales-report"

_SOURCES = ("sales_calls", "leads", "deals")
_SUMMARY_SCHEMA = (
    "week_start date, calls bigint, trend_rows bigint, top_objection string, top_competitor string, "
    "top_feature_gap string, judged bigint, overstated bigint, meetings bigint, with_deal bigint, deals bigint, "
    "won bigint"
)


def _get_top_labels(mentions: DataFrame, site: SiteSettings) -> DataFrame:
    """Return the most mentioned non-identifying label per week and topic, across all segments."""
    grouped_mentions = mentions.where(
        ~contains_identifier(F.col("label"), site)
    ).groupBy("week_start", "topic", "label")
    sort_key = F.struct(-F.col("calls"), "label")
    top_label_cols = (
        F.min(F.when(F.col("topic") == topic, sort_key))["label"].alias(
            f"top_{topic.removesuffix('s')}"
        )
        for topic in sales.CALL_TOPICS
    )
    return (
        grouped_mentions.agg(F.sum("calls").alias("calls"))
        .groupBy("week_start")
        .agg(*top_label_cols)
    )


@scratch_scope()
def build_sales_report(
    tables: Tables, site: SiteSettings, output: Output, today: date | None = None
) -> DataFrame:
    """Publish counts and shares for the weeks that ended before ``today``, and return one summary row per week.

    ``today`` defaults to the latest date across the three source tables. Labels are extracted from calls, so they can
    contain an address or an ID. Such labels are *flagged*: they are still counted, but masked as null in the document.
    """
    require_settings(tables=tables, site=site, output=output)
    spark = output.spark
    calls = tables.sales_calls
    deals = tables.deals
    feed_dates = {
        feed: getattr(tables, feed).select(
            F.to_date(FEED_DATE_COLUMNS[feed]).alias("day")
        )
        for feed in _SOURCES
    }
    date_ranges_df = (
        union_with_label("feed", feed_dates)
        .groupBy("feed")
        .agg(F.min("day"), F.max("day"))
    )
    date_ranges = {feed: date_range for feed, *date_range in date_ranges_df.collect()}
    today = today or max(
        (last_day for _, last_day in date_ranges.values()), default=None
    )
    is_complete_week = F.col("week_start") < week_start(date_literal(today))

    analysed_calls = sales.get_analysed_calls(calls, deals).where(is_complete_week)
    mentions, stage_gaps, deal_movement = run_concurrently(
        spark,
        lambda: materialize(sales.count_call_mentions(analysed_calls)),
        lambda: materialize(sales.call_stage_gap(calls, deals).where(is_complete_week)),
        lambda: materialize(
            sales.meeting_deal_movement(tables.leads, deals).where(is_complete_week)
        ),
    )
    trends = materialize(sales.get_top_mentions(mentions, analysed_calls))
    weekly_aggregates = (
        analysed_calls.groupBy("week_start").agg(F.count("*").alias("calls")),
        trends.groupBy("week_start").agg(F.count("*").alias("trend_rows")),
        _get_top_labels(mentions, site),
        stage_gaps.groupBy("week_start").agg(
            F.sum("deals").alias("judged"), F.sum("overstated").alias("overstated")
        ),
        deal_movement.select("week_start", "meetings", "with_deal", "deals", "won"),
    )
    weekly_summary = reduce(
        lambda left, right: left.join(right, "week_start", "full"), weekly_aggregates
    ).fillna(0)

    is_flagged = contains_identifier(F.col("label"), site)
    masked_label = mask_identifying_name("label", site)
    masked_segment = mask_identifying_name("segment", site)
    section_builders = {
        "weeks": lambda: records(weekly_summary.orderBy("week_start")),
        "flagged_labels": mentions.where(is_flagged).select("label").distinct().count,
        "flagged_rows": trends.where(is_flagged).count,
        "sales_call_trends": lambda: render_list(
            trends.orderBy("week_start", "segment", "topic", "place").withColumns(
                {"label": masked_label, "segment": masked_segment}
            )
        ),
        "call_stage_gap": lambda: render_list(
            stage_gaps.orderBy("week_start", "segment").withColumn(
                "segment", masked_segment
            )
        ),
        "meeting_deal_movement": lambda: records(deal_movement.orderBy("week_start")),
    }
    document = dict(
        zip(
            section_builders,
            run_concurrently(spark, *section_builders.values()),
            strict=True,
        )
    )
    meta = {
        "today": today,
        "date_ranges": {feed: date_ranges.get(feed, [None, None]) for feed in _SOURCES},
    }
    output.publish({DOCUMENT_KEY: {"meta": meta, **document}})
    return create_local_df(spark, document["weeks"], _SUMMARY_SCHEMA)
