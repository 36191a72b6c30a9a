"""Builds in the same run execute concurrently and reuse intermediate results without changing their output."""

import json
from itertools import product
from pathlib import Path
from threading import Barrier

import pytest

from clickwalk.functions.channels import CHATGPT, DIRECT, GOOGLE_ADS
from clickwalk.jobs import dashboards, nightly, paid_journey
from clickwalk.jobs.nightly import NightlyJob, NightlyRun
from clickwalk.jobs.output import Output
from clickwalk.operators import pageviews
from clickwalk.operators.skew import HOT_KEY_ROWS_CONF
from clickwalk.reports import lead_journeys, paid, traffic, trends
from clickwalk.sinks.scratch import (
    reuse_scope,
    materialize_once,
    scratch_scope,
    shared_folder,
)
from clickwalk.sources.tables import Tables
from tests.builders import SITE, event, rows, table, visit

EDGE_CASE_EVENTS = [
    *visit("/careers", SITE.form_path, "/about-us", event_source="google") * 2,
    *visit("/careers", session_id=2, event_source="google"),
    *visit(None, "/", session_id=3, days=20, ts=None),
    event("/", session_id=4, event_name="scroll"),
    event("/", session_id=5, event_date=None, loaded_at=None),
    event("/", session_id=None),
    event("/", visitor_id=None, days=8),
    event("/", host=None, days=-9),
    event("/", event_name=None, days=30),
    *[event("/", event_name="form_submit", days=7, session_id=None)] * 2,
    event("/", event_name="form_submit", host="docs.example.com"),
]


def with_scan_counter(events):
    scan_count = events.sparkSession.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    return events.coalesce(1).mapInArrow(count_scan, events.schema), scan_count


def test_reports_build_concurrently_and_monitoring_job_runs_last(output, monkeypatch):
    start_barrier = Barrier(3, timeout=60)

    def make_job(job_name, watches_others=False):
        def build(_tables, _site, target):
            if not watches_others:
                start_barrier.wait()
            if job_name == "shaky":
                raise OSError("no feed")
            target.publish(
                {
                    job_name: {
                        "n": target.store.build_times().count() if watches_others else 1
                    }
                }
            )

        return NightlyJob(job_name, build, [job_name], "n bigint", "n", watches_others)

    monkeypatch.setattr(
        nightly,
        "LIVE_REPORTS",
        [make_job("a"), make_job("shaky"), make_job("b"), make_job("watcher", True)],
    )
    status = NightlyRun.of_reports(output).start(Tables(None), SITE)
    assert rows(status, "job", "builds", "failures", "headline") == [
        ("a", 1, 0, 1),
        ("b", 1, 0, 1),
        ("shaky", 0, 1, None),
        ("watcher", 1, 0, 2),
    ]


def test_run_computes_sessions_once_and_cleans_up_scratch_tables(spark, output):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    events = table(
        spark, "web_events", visit("/", SITE.form_path) + visit("/", visitor_id="w")
    )
    tables = Tables(
        lambda _name: events.coalesce(1).mapInArrow(count_scan, events.schema)
    )

    def make_job(job_name):
        @scratch_scope()
        def build(tables, site, target):
            target.publish(
                {
                    job_name: {
                        "n": pageviews.get_session_outcomes(tables.web_events, site)
                        .where("reached")
                        .count()
                    }
                }
            )

        return NightlyJob(job_name, build, [job_name], "n bigint", "n")

    paths_before = set(Path(shared_folder(spark)).iterdir())
    assert rows(
        NightlyRun(output, [make_job("a"), make_job("b")]).start(tables, SITE),
        "headline",
    ) == [(1,), (1,)]
    assert (
        scan_count.value == 1
        and set(Path(shared_folder(spark)).iterdir()) == paths_before
    )


@pytest.mark.parametrize("feed", [EDGE_CASE_EVENTS, []], ids=["odd", "empty"])
def test_run_scans_feed_once_for_dates_and_once_for_outcomes_and_landings(spark, feed):
    def collect_results(events):
        dates = spark.range(1).select(
            pageviews.latest_event_date(events), pageviews.latest_delivery_date(events)
        )
        sessions = pageviews.get_session_outcomes(
            events, SITE
        ), lead_journeys.get_organic_landings(events, SITE)
        return [
            rows(result)
            for result in (dates, trends.get_complete_weeks(events), *sessions)
        ]

    events = table(spark, "web_events", feed)
    instrumented_events, scan_count = with_scan_counter(events)
    with reuse_scope():
        results_with_reuse = collect_results(instrumented_events)
    assert results_with_reuse == collect_results(events) and scan_count.value <= 2


@pytest.mark.parametrize("feed", [EDGE_CASE_EVENTS, []], ids=["odd", "empty"])
def test_feed_health_computes_all_counts_in_one_scan(spark, awkward, tmp_path, feed):
    def build_health_document(events, folder):
        output = Output(spark, str(tmp_path / folder))
        tables = Tables(
            lambda name: events if name == "web_events" else getattr(awkward, name)
        )
        dashboards.build_feed_health(tables, SITE, output)
        return json.loads(Path(output.document_path(dashboards.HEALTH_KEY)).read_text())

    events = table(spark, "web_events", feed)
    instrumented_events, scan_count = with_scan_counter(events)
    with reuse_scope():
        document_with_reuse = build_health_document(instrumented_events, "shared")
    # The other two scans are for the ad-click sessions and the confirmations.
    assert (
        document_with_reuse == build_health_document(events, "alone")
        and scan_count.value <= 3
    )


def test_nightly_run_scans_large_feed_eight_times(
    spark, awkward, at_scale, configure, output
):
    configure(HOT_KEY_ROWS_CONF, 100_000)
    events, scan_count = with_scan_counter(
        table(
            spark, "web_events", visit("/", "/a", click_id="c") + EDGE_CASE_EVENTS[-7:]
        )
    )
    tables = Tables(
        lambda name: events if name == "web_events" else getattr(awkward, name)
    )
    headlines = dict(rows(NightlyRun(output).start(tables, SITE), "job", "headline"))
    assert (headlines["site_journey_build"], headlines["paid_journey_build"]) == (1, 1)
    assert scan_count.value == 8


@pytest.mark.parametrize(
    ("feed", "hot"),
    [([], False), (EDGE_CASE_EVENTS, False), (EDGE_CASE_EVENTS * 4, True)],
)
def test_paid_views_skip_hot_key_detection_only_when_skew_is_ruled_out(
    spark, at_scale, feed, hot
):
    events = table(spark, "web_events", feed)
    sessions = table(spark, "web_events", visit("/"))
    with reuse_scope():
        assert paid_journey._may_have_skewed_sessions(events, SITE)
        materialize_once(
            traffic.summarize_feed_coverage(
                pageviews.filter_page_view_events(events, SITE)
            )
        )
        assert paid_journey._may_have_skewed_sessions(events, SITE) == hot
    baseline, skew_aware = (
        rows(paid.filter_paid_page_views(events, sessions, SITE, may_be_skewed))
        for may_be_skewed in (False, True)
    )
    assert baseline == skew_aware


def test_session_origin_and_outcome_plan_has_no_sort(awkward, capsys):
    pageviews.get_sessions_with_views(awkward.web_events, SITE).select(
        "origin", "start_date", "reached"
    ).explain()
    assert "Sort" not in capsys.readouterr().out


def test_timestamp_ties_resolve_to_higher_priority_channel_and_greater_path(spark):
    form_path = SITE.form_path
    sessions = [
        [event("/"), event(form_path, click_id="c")],
        [event(form_path, event_source="chatgpt.com"), event(f"{form_path}/more")],
        [
            event(f"{form_path}/more"),
            event(form_path, 1, click_id="c"),
            event("/z", 2, event_name="scroll"),
        ],
        [event(form_path, event_name="scroll")],
    ]
    events = table(
        spark,
        "web_events",
        [
            row | {"session_id": n}
            for n, session in enumerate(sessions)
            for row in session
        ],
    )
    assert rows(
        pageviews.get_sessions_with_views(events, SITE),
        "session_id",
        "origin",
        "reached",
    ) == [
        (0, GOOGLE_ADS, True),
        (1, CHATGPT, False),
        (2, DIRECT, True),
    ]


def test_views_for_paths_include_locale_and_trailing_slash_variants(spark):
    path_variants = map(
        "".join, product(["", "/es", "/x"], ["", "/a", "/ab"], ["", "/"])
    )
    events = table(spark, "web_events", visit(*path_variants))
    for paths in (["/"], ["/a"], ["/a", "/ab"]):
        expected = [
            view
            for view in rows(pageviews.get_site_views(events, SITE))
            if view[-1] in paths
        ]
        assert (
            len(expected) == 4 * len(paths)
            and rows(pageviews.get_views_for_paths(events, SITE, *paths)) == expected
        )
