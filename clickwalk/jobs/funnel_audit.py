"""Audit flow conservation in all five funnels: each column's session inflow must equal its outflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickwalk.functions.pages import SITE
from clickwalk.jobs import inputs
from clickwalk.operators.funnel import compute_column_balance, validate_column_balance
from clickwalk.operators.pageviews import SESSION_KEY, get_site_views, build_site_walk
from clickwalk.operators.reshape import union_with_label
from clickwalk.parallel import run_concurrently
from clickwalk.reports import exports, lead_sessions, paid, traffic
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

_AUDIT_SCHEMA = "funnel string, c int, inflow bigint, onward bigint, ended bigint, booked bigint, balanced boolean"


@scratch_scope()
def audit_funnels(tables: Tables, site: SiteSettings) -> DataFrame:
    """Return one audit row per funnel and column. Each funnel's population is counted independently of its steps.

    Raises:
        ConservationError: If a column does not balance. Reports the first such funnel and column, and both totals.
    """
    events = tables.web_events

    def collect_balance(
        name: str, funnel: DataFrame, population: DataFrame
    ) -> list[Row]:
        return union_with_label(
            "funnel", {name: compute_column_balance(funnel, population, site.max_steps)}
        ).collect()

    def audit_site() -> list[Row]:
        sessions = get_site_views(events, site).select(*SESSION_KEY).distinct()
        return collect_balance(
            "site", traffic.site_funnel(build_site_walk(events, site), site), sessions
        )

    def audit_paid() -> list[Row]:
        sessions = inputs.paid_sessions(tables, site)
        views = materialize(
            get_site_views(paid.filter_paid_page_views(events, sessions, site), site)
        )
        transitions = paid.count_paid_transitions(views, sessions, site)
        included = materialize(
            paid.compute_paid_conversions(views, sessions, site)
            .where(F.col("in_funnel"))
            .select("reached")
        )
        paid_rows = collect_balance(
            "paid", paid.paid_funnel(transitions, site), included
        )
        form_sessions = included.where(F.col("reached"))
        return paid_rows + collect_balance(
            "paid form",
            paid.paid_funnel(transitions, site, form_only=True),
            form_sessions,
        )

    def audit_leads() -> list[Row]:
        walk = inputs.load_ordered_lead_views(tables, site)
        site_sessions = (
            walk.where(F.col("prop") == SITE)
            .select(*lead_sessions.LEAD_SESSION_KEY)
            .distinct()
        )
        return collect_balance(
            "leads", lead_sessions.build_lead_funnel(walk, site), site_sessions
        )

    def audit_exports() -> list[Row]:
        visits = materialize(
            inputs.load_export_steps(tables, site).select("paths", "origin")
        )
        return collect_balance(
            "exports",
            exports.build_export_funnel(visits, site),
            visits.where(F.size("paths") > 0),
        )

    audits = run_concurrently(
        events.sparkSession, audit_site, audit_paid, audit_leads, audit_exports
    )
    audit_rows = sorted(row for audit in audits for row in audit)
    for row in audit_rows:
        validate_column_balance(row.funnel, row.c, row.inflow, row.onward + row.ended)
    return create_local_df(events.sparkSession, audit_rows, _AUDIT_SCHEMA)
