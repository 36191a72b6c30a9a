"""Build the one-page briefing that combines traffic, form, meeting, gravity, channel and deal metrics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.jobs.output import Output
from clickwalk.jobs.sections import pseudonymize_document
from clickwalk.operators import funnel, markov, pageviews
from clickwalk.operators.reshape import union_with_label
from clickwalk.operators.sessions import drop_reloads
from clickwalk.parallel import run_concurrently
from clickwalk.reports import (
    exports,
    gravity,
    lead_records,
    lead_sessions,
    leads,
    sales,
    trends,
)
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import records, render_list
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

DOCUMENT_KEY = "funnel-briefing"

# Each metric has its own population and date range. The briefing states both so that readers don't compute ratios
# of incompatible metrics. Sections and tiles reference a window by name; its dates are derived from the data.
_SCOPES = {
    "stage_weekly_rates": (
        "site events or routed leads, per stage; window_days end on the last day",
        "recent leads",
    ),
    "depth_survival": ("all sessions on the marketing site", "tracking"),
    "site_page_gravity": (
        "all sessions on the marketing site; the form itself is left out",
        "tracking",
    ),
    "attribution_gap": (
        "sessions that viewed the form, and separately the leads of those days",
        "tracking",
    ),
    "deals_by_segment": ("deals of leads who kept their meeting", "leads"),
    "cohort_rates": (
        "all sessions, identified visits and lead sessions, each over all its days",
        "cohorts",
    ),
    "visitors": ("visitors, of their sessions on the marketing site", "recent traffic"),
    "form reach": (
        "sessions that end on the form, of all on the marketing site",
        "tracking",
    ),
    "booked": ("leads who booked, of all who submitted", "recent leads"),
    "kept": ("leads who kept their meeting, of all who submitted", "recent leads"),
    "lead sessions": (
        "lead sessions that book, of those that touch the site",
        "lead sessions",
    ),
}


def _get_date_ranges(
    tables: Tables, lead_views: DataFrame
) -> dict[str, list[date | None]]:
    """Return the first and last date of each window referenced in ``_SCOPES``."""
    source_dates = {
        "tracking": tables.web_events.select(F.col("event_date").alias("day")),
        "leads": tables.leads.select(F.to_date("submitted_at").alias("day")),
        "lead sessions": lead_views.select(F.to_date("ts").alias("day")),
        "exports": exports.filter_export_records(tables.visitor_exports).select(
            F.to_date("visited_at").alias("day")
        ),
    }
    bounds = union_with_label(
        "source",
        {name: df.agg(F.min("day"), F.max("day")) for name, df in source_dates.items()},
    )
    date_ranges = {source: date_range for source, *date_range in bounds.collect()}
    last_day = date_ranges["tracking"][1]
    for name, stage in (
        ("recent traffic", "sessions"),
        ("recent leads", "submissions"),
    ):
        date_ranges[name] = [
            last_day and last_day - timedelta(trends.STAGE_DAYS[stage] - 1),
            last_day,
        ]
    cohort_dates = [
        day
        for name in ("tracking", "lead sessions", "exports")
        for day in date_ranges[name]
        if day
    ]
    return date_ranges | {
        "cohorts": [min(cohort_dates, default=None), max(cohort_dates, default=None)]
    }


def _build_sections(
    tables: Tables, lead_views: DataFrame, site: SiteSettings
) -> dict[str, Any]:
    events = tables.web_events
    walk = materialize(
        pageviews.build_site_walk(events, site).drop("start_date", "previous_path")
    )
    sessions = walk.where(F.col("view_no") == 1).select(
        F.col("booked").alias("reached")
    )
    form_sessions = (
        walk.where(F.col("path") == site.form_path)
        .select(*pageviews.SESSION_KEY, "origin")
        .distinct()
    )

    def build_page_gravity() -> list[dict]:
        chain = gravity.fit_site_chain(walk, site)
        scores = markov.compute_page_gravity(chain)
        markov.require_sound(
            gravity.chain_checks(
                chain, scores, gravity.site_population(walk), site
            ).collect()
        )
        pages = scores.where(F.col("page") != site.form_path)
        return sorted(
            records(pages.drop(*gravity.MODEL_KEY)),
            key=lambda page: (-page["gravity"], page["page"]),
        )

    def build_cohort_rates() -> list[dict]:
        export_visits = exports.with_steps(
            exports.deduplicate_visits(tables.visitor_exports), site
        )
        lead_walk = lead_sessions.build_lead_walk(
            lead_views, lead_records.get_latest_outcomes(tables.visitor_outcomes), site
        )
        return records(
            trends.cohort_rates(sessions, export_visits, lead_walk, site).orderBy(
                "cohort"
            )
        )

    def build_stage_rates() -> list[dict]:
        rates = records(trends.stage_weekly_rates(events, tables.leads, site))
        return sorted(
            rates, key=lambda rate: list(trends.STAGE_DAYS).index(rate["stage"])
        )

    sections = {
        "stage_weekly_rates": build_stage_rates,
        "depth_survival": lambda: records(
            funnel.depth_survival(drop_reloads(walk), site.max_steps).orderBy("depth")
        ),
        "site_page_gravity": build_page_gravity,
        "attribution_gap": lambda: records(
            leads.attribution_gap(form_sessions, events, tables.leads).orderBy(
                "channel"
            )
        ),
        "deals_by_segment": lambda: render_list(
            sales.deals_by_segment(tables.leads, tables.deals).orderBy(
                "cohort", F.desc("deals"), "segment"
            )
        ),
        "cohort_rates": build_cohort_rates,
    }
    return dict(
        zip(
            sections,
            run_concurrently(events.sparkSession, *sections.values()),
            strict=True,
        )
    )


def _tiles(
    sections: Mapping[str, Any], visitor_count: int, session_count: int
) -> list[dict]:
    stage_counts = {
        stage["stage"]: stage["n"] for stage in sections["stage_weekly_rates"]
    }
    cohort_counts = {
        row["cohort"]: (row["converted"], row["sessions"])
        for row in sections["cohort_rates"]
    }
    fractions = {
        "visitors": (visitor_count, session_count),
        "form reach": cohort_counts["all traffic"],
        "booked": (stage_counts["meetings booked"], stage_counts["submissions"]),
        "kept": (stage_counts["meetings kept"], stage_counts["submissions"]),
        "lead sessions": cohort_counts["lead site sessions"],
    }
    return [
        {"tile": tile, "n": n, "total": total, "rate": n / total if total else None}
        for tile, (n, total) in fractions.items()
    ]


@scratch_scope()
def build_funnel_briefing(
    tables: Tables, site: SiteSettings, output: Output
) -> DataFrame:
    """Write the briefing as a dated snapshot and return its five tiles. Raises if the Markov chain fails validation."""
    require_settings(tables=tables, site=site, output=output)
    lead_views = lead_records.clean_lead_views(tables.journey_pages, site)
    date_ranges = _get_date_ranges(tables, lead_views)
    recent_sessions = trends.get_recent_sessions(
        tables.web_events,
        site,
        trends.STAGE_DAYS["sessions"],
        date_ranges["tracking"][1],
    )
    sections, traffic_counts = run_concurrently(
        output.spark,
        lambda: _build_sections(tables, lead_views, site),
        recent_sessions.agg(F.count_distinct("visitor_id"), F.count("*")).first,
    )
    tiles = _tiles(sections, *traffic_counts)

    scopes = {
        name: {"population": population, "window": date_ranges[window]}
        for name, (population, window) in _SCOPES.items()
    }
    document = {
        "tiles": [tile | scopes[tile["tile"]] for tile in tiles],
        **{name: scopes[name] | {"rows": rows} for name, rows in sections.items()},
    }
    output.write_snapshot(DOCUMENT_KEY, pseudonymize_document(document, site))
    return create_local_df(
        output.spark, tiles, "tile string, n bigint, total bigint, rate double"
    )
