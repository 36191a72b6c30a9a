"""The two paid-traffic documents: all paid sessions, and those that reached the form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickwalk.jobs.output import Output
from clickwalk.jobs.sections import FunnelChart, pseudonymize_document
from clickwalk.operators.pageviews import filter_page_view_events, get_site_views
from clickwalk.operators.skew import get_hot_key_threshold
from clickwalk.parallel import run_concurrently
from clickwalk.reports import paid, traffic
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import RenderedList, records, render_list
from clickwalk.sinks.scratch import get_cached_copy, materialize, scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

DOCUMENT_KEYS = {"all": "paid-journey-all", "form": "paid-journey-form"}
SESSION_TABLE = "paid_sessions"

_SUMMARY_SCHEMA = (
    "variant string, included bigint, ended bigint, submitted bigint, first_day date, last_day date, "
    "pageviews bigint, form_touched bigint, confirmation_only bigint, spend bigint"
)


def write_paid_sessions(
    events: DataFrame, campaigns: DataFrame, site: SiteSettings, output: Output
) -> DataFrame:
    """Create or replace the paid-session table, so the full event scan it requires runs only once."""
    return output.replace_table(
        SESSION_TABLE, paid.paid_sessions(events, campaigns, site)
    )


def _may_have_skewed_sessions(events: DataFrame, site: SiteSettings) -> bool:
    """Return True unless this run's cached all-traffic stats show every session is below the hot-key threshold."""
    cached_coverage = get_cached_copy(
        traffic.summarize_feed_coverage(filter_page_view_events(events, site))
    )
    if cached_coverage is None:
        return True
    coverage = cached_coverage.first()
    return coverage.longest_session >= get_hot_key_threshold(
        events.sparkSession, coverage.pageviews
    )


def _build_funnels(
    views: DataFrame, sessions: DataFrame, site: SiteSettings
) -> dict[str, FunnelChart]:
    transitions = paid.count_paid_transitions(views, sessions, site)
    return {
        variant: FunnelChart.of(
            paid.paid_funnel(transitions, site, form_only=variant == "form"),
            site.max_steps,
        )
        for variant in DOCUMENT_KEYS
    }


def _summarize_conversions(
    views: DataFrame, sessions: DataFrame, site: SiteSettings
) -> tuple[Row, list[dict]]:
    conversions = materialize(paid.compute_paid_conversions(views, sessions, site))
    return paid.count_form_sessions(conversions).first(), records(
        paid.campaign_outcomes(conversions).orderBy("place")
    )


def _summarize_spend(
    coverage: DataFrame, stats: DataFrame, campaigns: DataFrame
) -> tuple[Row, int, RenderedList]:
    coverage = materialize(coverage)
    spend = materialize(paid.campaign_spend(stats, campaigns, coverage))
    total_spend = spend.agg(F.sum("spend")).first()[0] or 0
    return (
        coverage.first(),
        total_spend,
        render_list(spend.orderBy(F.desc("spend"), "label")),
    )


@scratch_scope()
def build_paid_journey(tables: Tables, site: SiteSettings, output: Output) -> DataFrame:
    """Write the paid sessions, publish both documents, and return one summary row per document.

    Paid-session page views are materialized first, so the reports don't each scan all events.
    Both funnels are validated against an independent session count before either is written.
    """
    require_settings(tables=tables, site=site, output=output)
    events = tables.web_events
    stats = tables.campaign_stats
    campaigns = paid.current_campaigns(tables.campaign_history, site)
    sessions = write_paid_sessions(events, campaigns, site, output)
    page_views = materialize(
        paid.filter_paid_page_views(
            events, sessions, site, _may_have_skewed_sessions(events, site)
        )
    )
    views = get_site_views(page_views, site)
    funnels, (session_counts, outcomes), (coverage, total_spend, spend_list) = (
        run_concurrently(
            output.spark,
            lambda: _build_funnels(views, sessions, site),
            lambda: _summarize_conversions(views, sessions, site),
            lambda: _summarize_spend(
                paid.summarize_paid_coverage(page_views), stats, campaigns
            ),
        )
    )
    funnels["all"].check("paid", session_counts.in_funnel)
    funnels["form"].check("paid form", session_counts.form_touched)

    documents, summary_rows = {}, []
    for variant, funnel in funnels.items():
        meta = {
            "date_range": [coverage.first_day, coverage.last_day],
            "sessions": funnel.entered,
            "pageviews": coverage.pageviews,
        }
        sankey = funnel.section(
            "ads",
            {"began on the confirmation page": session_counts.confirmation_only},
            formOnly=variant == "form",
            formTouched=session_counts.form_touched,
            reachedForm=funnel.booked,
        )
        documents[DOCUMENT_KEYS[variant]] = {
            "meta": meta,
            "sankey": pseudonymize_document(sankey, site),
            "campaign_spend": spend_list,
            "campaign_outcomes": outcomes,
        }
        totals = {
            "included": funnel.entered,
            "ended": funnel.ended,
            "submitted": funnel.booked,
        }
        summary_rows.append(
            {"variant": variant, "spend": total_spend}
            | totals
            | coverage.asDict()
            | session_counts.asDict()
        )
    output.publish(documents)
    return create_local_df(output.spark, summary_rows, _SUMMARY_SCHEMA)
