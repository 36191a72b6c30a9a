"""Sales activity after form submission: meetings, deals and sales calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwalk.reports import sales
from clickwalk.sources.tables import Tables


def deals_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the deals resulting from kept meetings by company size segment."""
    tables = Tables.in_folder(spark, data_dir)
    return sales.deals_by_segment(tables.leads, tables.deals)


def meeting_deal_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked meetings per week and how many converted to deals, including wins and losses."""
    tables = Tables.in_folder(spark, data_dir)
    return sales.meeting_deal_movement(tables.leads, tables.deals)


def sales_call_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently mentioned objections, competitors and missing features, per week and segment."""
    tables = Tables.in_folder(spark, data_dir)
    return sales.compute_call_trends(tables.sales_calls, tables.deals)


def call_stage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a deal's CRM stage is ahead of or behind the stage indicated by its latest call."""
    tables = Tables.in_folder(spark, data_dir)
    return sales.call_stage_gap(tables.sales_calls, tables.deals)
