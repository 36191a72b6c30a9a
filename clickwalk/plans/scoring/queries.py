"""Propensity scores. Each query logs evaluation metrics for its model and baseline on the held-out weeks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from clickwalk.jobs import inputs
from clickwalk.operators.pageviews import build_site_steps, get_sessions_with_views
from clickwalk.operators.reshape import union_with_label
from clickwalk.parallel import run_concurrently
from clickwalk.reports import scoring
from clickwalk.settings import EXAMPLE_SITE, SiteSettings
from clickwalk.sources.tables import Tables

log = logging.getLogger(__name__)


def _report_and_get_scores(model_name: str, result: scoring.ScoringResult) -> DataFrame:
    for metrics in result.quality.collect():
        log.info("%s, held out: %s", model_name, metrics.asDict())
    return result.scores


def form_reach_model(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Predict each recent session's probability of ending on the form, using features known at its first page."""
    events = Tables.in_folder(spark, data_dir).web_events
    return _report_and_get_scores(
        "form reach",
        scoring.form_reach(
            get_sessions_with_views(events, site), build_site_steps(events, site), site
        ),
    )


def visitor_booking_model(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Predict each recent lead's booking probability from their app and docs usage."""
    activity = inputs.load_lead_activity(Tables.in_folder(spark, data_dir), site)
    return _report_and_get_scores(
        "visitor booking", scoring.score_visitor_booking(*activity)
    )


def icp_rule_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the routing rule would assign each lead to the enterprise team."""
    return _report_and_get_scores(
        "enterprise routing",
        scoring.score_enterprise_routing(Tables.in_folder(spark, data_dir).leads),
    )


def model_quality(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return the held-out evaluation metrics of all three models and their baselines in one table."""
    tables = Tables.in_folder(spark, data_dir)
    sessions = get_sessions_with_views(tables.web_events, site)
    steps = build_site_steps(tables.web_events, site)
    evaluators = {
        "form reach": lambda: scoring.form_reach(sessions, steps, site).quality,
        "visitor booking": lambda: scoring.score_visitor_booking(
            *inputs.load_lead_activity(tables, site)
        ).quality,
        "enterprise routing": lambda: scoring.score_enterprise_routing(
            tables.leads
        ).quality,
    }
    return union_with_label(
        "model",
        dict(
            zip(evaluators, run_concurrently(spark, *evaluators.values()), strict=True)
        ),
    )
