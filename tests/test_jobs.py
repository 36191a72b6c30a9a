"""Test the output that build jobs write. The summaries they return are compared with SQL elsewhere."""

import json
import re
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickwalk.errors import ConservationError, MissingSettingError
from clickwalk.jobs.account_report import build_account_report, write_account_list
from clickwalk.jobs.export_journey import build_export_journey
from clickwalk.jobs.funnel_audit import audit_funnels
from clickwalk.jobs.funnel_briefing import build_funnel_briefing
from clickwalk.jobs.headline_tiles import build_headline_tiles
from clickwalk.jobs.lead_journey import build_lead_journey
from clickwalk.jobs.nightly import NIGHTLY_JOBS, NightlyJob, NightlyRun
from clickwalk.jobs.output import Output
from clickwalk.jobs.paid_journey import build_paid_journey, write_paid_sessions
from clickwalk.jobs.site_journey import build_site_journey
from clickwalk.operators.stand_ins import PagePseudonyms
from clickwalk.reports import gravity, paid
from clickwalk.settings import SiteSettings
from clickwalk.sources.csv_files import OUTCOMES_FILE, PAGES_FILE
from clickwalk.sources.schemas import EXPORTED_VISIT
from tests.builders import APP, SITE, START, at, make_export_record, rows, write_csv


def text_of(output, key):
    return Path(output.document_path(key)).read_text(encoding="utf-8")


def document(output, key):
    return json.loads(text_of(output, key))


def is_descending(items, field):
    values = [item[field] for item in items]
    return values == sorted(values, reverse=True)


@pytest.fixture(scope="module")
def night(spark, awkward, tmp_path_factory):
    """Return the output of an uninterrupted nightly run."""
    output = Output(spark, str(tmp_path_factory.mktemp("night")), START)
    NightlyRun(output).start(awkward, SITE)
    return output


def test_site_document_is_sorted_balanced_and_anonymized(night):
    site_doc = document(night, "site-journey")
    sankey = site_doc["sankey"]
    flows = [(flow["c"], flow["from"], flow["to"]) for flow in sankey["flows"]]
    ends = [
        (end.get("t", 0), end["c"], end["from"], end["end"]) for end in sankey["ends"]
    ]
    assert flows == sorted(flows) and ends == sorted(ends) and ends[-1][0] == 1
    assert sankey["origins"] == sorted({origin for c, origin, _ in flows if c == 0})
    assert (
        sum(end["n"] for end in sankey["ends"])
        == sankey["included"]
        == site_doc["meta"]["sessions"]
    )
    assert sum(entry["n"] for entry in site_doc["entryOrigins"]) == sankey["included"]
    assert is_descending(site_doc["pages"], "visits") and is_descending(
        site_doc["edges"], "n"
    )
    assert "robot" not in text_of(night, "site-journey")


def test_paid_documents_share_spend_and_outcomes(night):
    all_doc = document(night, "paid-journey-all")
    form_doc = document(night, "paid-journey-form")
    assert all_doc["campaign_spend"] == form_doc["campaign_spend"] != []
    assert is_descending(all_doc["campaign_outcomes"], "submitted")
    assert (
        all_doc["sankey"]["formTouched"]
        == form_doc["sankey"]["included"]
        < all_doc["sankey"]["included"]
    )
    assert "robot" not in text_of(night, "paid-journey-all")


def test_lead_report_has_every_section(night):
    report = document(night, "lead-report")
    breakdowns = [
        "weekly",
        "landing",
        "heard_about",
        "utm_source",
        "industry",
        "locale",
        "routing_team",
        "size_bands",
    ]
    assert all(report[section] for section in ("meta", "funnel", "shape", *breakdowns))
    assert (
        sum(week["routed"] for week in report["weekly"])
        == report["funnel"]["all"]["routed"]
    )
    assert [entry["place"] for entry in report["industry"]] == list(range(1, 16))


def test_resumed_nightly_run_matches_uninterrupted_run(awkward, output, night):
    def fail_build(*_args):
        raise RuntimeError("must not run")

    failing_jobs = [replace(job, build=fail_build) for job in NIGHTLY_JOBS]
    with pytest.raises(RuntimeError):
        NightlyRun(output, [*NIGHTLY_JOBS[:2], *failing_jobs[2:]]).start(awkward, SITE)
    status = NightlyRun(output, [*failing_jobs[:2], *NIGHTLY_JOBS[2:]]).start(
        awkward, SITE
    )

    assert rows(output.store.builds().drop("payload_file")) == rows(
        night.store.builds().drop("payload_file")
    )
    assert all(
        Path(file.path).read_text() == text_of(night, key)
        for key, (file, _) in output.store.files().items()
    )
    assert rows(status, "job", "finished_in", "documents", "headline") == [
        (
            "headline_tiles_build",
            2,
            1,
            document(night, "headline-tiles")["tiles"][0]["current_n"],
        ),
        ("lead_report_build", 2, 1, awkward.leads.count()),
        (
            "paid_journey_build",
            1,
            2,
            document(night, "paid-journey-all")["meta"]["sessions"],
        ),
        (
            "site_journey_build",
            1,
            1,
            document(night, "site-journey")["meta"]["sessions"],
        ),
    ]


def test_retry_after_post_publish_failure_does_not_republish(awkward, output):
    failures = [RuntimeError("stopped")]

    def build(_tables, _site, job_output):
        job_output.publish({"view": {"n": 5}})
        if failures:
            raise failures.pop()

    run = NightlyRun(output, [NightlyJob("job", build, ["view"], "n bigint", "n")])
    with pytest.raises(RuntimeError):
        run.start(awkward, SITE)
    assert rows(run.start(awkward, SITE)) == [("job", 2, 1, 1, 1, 5, START)]
    assert output.store.builds().count() == 1


def test_failed_job_does_not_block_others_and_downstream_job_reruns_on_change(
    spark, awkward, output
):
    failures = [OSError("feed is down")] * 2

    def make_job(key, watches_others=False):
        def build(_tables, _site, job_output):
            if key == "shaky" and failures:
                raise failures.pop()
            job_output.publish(
                {
                    key: {
                        "n": job_output.store.build_times()
                        .where(F.year("built_at") == START.year)
                        .count()
                    }
                }
            )

        return NightlyJob(key, build, [key], "n bigint", "n", watches_others)

    Output(spark, output.folder, at(days=-365)).publish({"shaky": {"n": -1}})
    run = NightlyRun(
        output,
        [make_job("shaky"), make_job("steady"), make_job("watcher", True)],
        keep_going=True,
    )
    run.start(awkward, SITE)
    assert rows(run.start(awkward, SITE).drop("documents", "built_at")) == [
        ("shaky", None, 0, 2, -1),
        ("steady", 1, 1, 0, 0),
        ("watcher", 1, 1, 0, 1),
    ]
    assert run.failures() == {"shaky": "OSError: feed is down"}
    assert rows(run.start(awkward, SITE).drop("documents", "built_at")) == [
        ("shaky", 3, 1, 2, 2),
        ("steady", 1, 1, 0, 0),
        ("watcher", 3, 2, 0, 3),
    ]
    assert run.failures() == {}


def test_unbalanced_funnel_fails_build_and_audit(awkward, output, monkeypatch):
    output.write("paid-journey-all", {"from": "yesterday"})
    original_fn = paid.paid_funnel
    monkeypatch.setattr(
        paid,
        "paid_funnel",
        lambda *args, **kwargs: original_fn(*args, **kwargs).where("NOT truncated"),
    )
    with pytest.raises(ConservationError, match="'paid', column 6"):
        build_paid_journey(awkward, SITE, output)
    assert document(output, "paid-journey-all") == {"from": "yesterday"}
    with pytest.raises(ConservationError, match="'paid', column 6"):
        audit_funnels(awkward, SITE)


def test_write_paid_sessions_is_idempotent(awkward, output):
    campaigns = paid.current_campaigns(awkward.campaign_history, SITE)
    first, second = (
        rows(write_paid_sessions(awkward.web_events, campaigns, SITE, output))
        for _ in range(2)
    )
    assert first == second == rows(output.read_table("paid_sessions")) != []


def test_missing_settings_fail_build(spark, awkward):
    with pytest.raises(MissingSettingError, match="form_path, confirmation_path"):
        SiteSettings.from_mapping({"host": "www.example.com"})
    with pytest.raises(MissingSettingError, match="output_folder"):
        Output(spark, "")
    with pytest.raises(MissingSettingError, match="site, output"):
        build_site_journey(awkward, None, None)


def test_lead_document_built_from_csv_excludes_pii(output, tmp_path):
    # The email address and entity ID are synthetic.
    email = "pat@firm.example"
    pages = ["/", "dashboard.example.com/items/item_9f3", "/gate", " "]
    records = [
        {
            "email": email,
            "session_key": "s",
            "ts_utc": at(second),
            "page": page,
            "dwell_s": 2,
        }
        for second, page in enumerate(pages)
    ]
    write_csv(
        tmp_path / PAGES_FILE,
        [*records, records[0] | {"session_key": "t", "page": APP}],
        "utf-8-sig",
    )
    write_csv(
        tmp_path / OUTCOMES_FILE,
        [{"email": email.upper(), "status": "Meeting Scheduled"}],
    )

    summary = build_lead_journey(str(tmp_path), SITE, output)
    assert rows(summary) == [(START.date(), START.date(), 1, 1, 2, 4, 1, 1, 0, 1, 1)]
    lead_doc = document(output, "lead-journey")
    assert [
        len(lead_doc[section])
        for section in ("pages", "edges", "edgesWww", "entryOrigins")
    ] == [4, 6, 4, 3]
    assert lead_doc["sankey"]["ends"] == [
        {"c": 2, "from": "/gate", "end": "booked", "n": 1}
    ]
    assert lead_doc["inclusion"] == {
        "sessionsAll": 2,
        "sessionsWww": 1,
        "excluded": {"pure app": 1, "docs, no site": 0},
    }
    assert not any(
        fragment in text_of(output, "lead-journey") for fragment in ("@", "9f3")
    )
    assert rows(output.read_table("rejected_lead_pages"), "reason", "line") == [
        ("missing page", 5)
    ]
    assert lead_doc["intake"] == {"rejected": {"missing page": 1}, "recovered": 0}


def test_pseudonymization_preserves_published_lead_graph_structure(output, tmp_path):
    # The email addresses are synthetic, and one page name deliberately collides with a pseudonym.
    pat_page = "/unsubscribe/pat@firm.example"
    sam_page = "/unsubscribe/sam%40firm.example"
    colliding_page = "(withheld 1)"
    pages = [pat_page, "/", sam_page, pat_page, sam_page, pat_page, colliding_page]
    write_csv(
        tmp_path / PAGES_FILE,
        [{"session_key": "s", "ts_utc": START, "page": p, "dwell_s": 2} for p in pages],
    )
    write_csv(tmp_path / OUTCOMES_FILE, [{"email": "a", "status": "Cancelled"}])
    build_lead_journey(str(tmp_path), SITE, output)

    lead_doc = document(output, "lead-journey")
    pseudonyms = dict(rows(output.read_table("lead_graph_stand_ins")))
    assert pseudonyms == {
        pat_page: "(withheld 1)",
        sam_page: "(withheld 2)",
        colliding_page: "(withheld 3)",
    }
    assert (
        "firm" not in text_of(output, "lead-journey")
        and lead_doc["meta"]["flagged_pages"] == 2
    )
    page_labels = [pseudonyms.get(page, page) for page in pages]
    assert {page["id"]: page["visits"] for page in lead_doc["pages"]} == Counter(
        page_labels
    )
    for section in ("edges", "edgesWww"):
        edges = {(edge["from"], edge["to"]): edge["n"] for edge in lead_doc[section]}
        assert edges == Counter(pairwise(["__START__", *page_labels, "__LOST__"]))
    assert [entry["page"] for entry in lead_doc["entryOrigins"]] == [page_labels[0]] * 2
    assert [flow["to"] for flow in lead_doc["sankey"]["flows"]] == [
        page_labels[0],
        "homepage",
        *page_labels[2:6],
    ]
    assert dict(
        rows(output.read_table("lead_graph_pages"), "page", "visits")
    ) == Counter(pages)


def test_flagged_pages_get_unique_pseudonyms_with_skewed_edges(spark, at_scale):
    pages = spark.range(3000).select(
        F.format_string("/u/%d@x", "id").alias("page"), F.lit(1).alias("visits")
    )
    edges = pages.select(F.lit("/u/7@x").alias("src"), F.col("page").alias("dst"))
    sources, targets = zip(
        *rows(PagePseudonyms.of(pages, SITE).apply(edges, "src", "dst")), strict=True
    )
    assert (
        sorted(targets) == sorted(f"(withheld {n + 1})" for n in range(3000))
        and len({*sources} & {*targets}) == 1
    )


def test_published_documents_have_no_pii_in_page_names(night):
    published_text = "".join(
        path.read_text() for path in Path(night.folder, "documents").glob("*.json")
    )
    assert "(withheld 3)" in published_text and not re.search(
        "a@b|a%40b|item_F", published_text
    )


def test_older_build_does_not_overwrite_newer_file_or_store_entry(spark, output):
    for day in (2, 1):
        Output(spark, output.folder, at(days=day)).publish(
            {"view": {"day": day}, f"only {day}": {}}
        )
    assert document(output, "view") == {"day": 2} and document(output, "only 1") == {}
    assert rows(output.store.read("day int", ["view"])) == [("view", at(days=2), (2,))]


def test_invalid_markov_chain_fails_briefing(awkward, output, monkeypatch):
    original_fn = gravity.site_population
    monkeypatch.setattr(
        gravity,
        "site_population",
        lambda views: original_fn(views.where(views.visitor_id != "v1")),
    )
    with pytest.raises(ConservationError, match="a chain fails its checks"):
        build_funnel_briefing(awkward, SITE, output)
    assert not Path(output.folder).exists()


def test_duplicate_export_file_changes_only_ingestion_counts(output, tmp_path):
    base_record = dict.fromkeys(EXPORTED_VISIT) | {
        "company_name": "Firm Ltd",
        "visited_at": START,
    }
    visits = [
        base_record | make_export_record(*paths)
        for paths in (["/", "/thanks"], ["/gate"], [])
    ]
    original = write_csv(tmp_path / "Visitors Export.csv", visits, delimiter=";")
    before = build_export_journey(str(tmp_path), SITE, output).first().asDict()
    shutil.copy(original, tmp_path / "Visitors Export (1).csv")
    after = build_export_journey(str(tmp_path), SITE, output).first().asDict()

    assert list(before.values()) == [1, 3, 0, 1, 2, 1, 2, START.date(), START.date()]
    assert after == before | {"files": 2, "rows_read": 6, "duplicate_rows": 3}
    assert (
        document(output, "export-journey")["sankey"]["excluded"][
            "duplicate export rows"
        ]
        == 3
    )
    assert "Firm" not in text_of(output, "export-journey")


def test_headline_tiles_exclude_incomplete_current_week(awkward, output):
    tiles = build_headline_tiles(awkward, SITE, output, today=date(2025, 3, 16))
    assert rows(tiles.select("week_start").distinct()) == [(date(2025, 3, 3),)]
    series = document(output, "headline-tiles")["weekly"]["sessions"]
    assert series[-1] == {
        "week_start": "2025-03-03",
        "n": tiles.where("metric = 'sessions'").first().current_n,
    }


def test_briefing_includes_population_and_window_for_each_figure(awkward, output):
    build_funnel_briefing(awkward, SITE, output)
    briefing = document(output, "funnel-briefing-2025-03-03")
    assert briefing.pop("snapshot_date") == "2025-03-03"
    figures = [*briefing.pop("tiles"), *briefing.values()]
    assert len(figures) == 11
    assert all(
        figure["population"] and figure["window"][0] <= figure["window"][1]
        for figure in figures
    )
    assert "/gate" not in [
        page["page"] for page in briefing["site_page_gravity"]["rows"]
    ]


def test_company_names_appear_only_in_private_account_list(awkward, output):
    build_account_report(awkward, output)
    companies = rows(write_account_list(awkward, output), "company")
    report = document(output, "account-report-2025-03-03")
    assert report["stages"][-1]["never_submitted"] == len(companies) > 0
    assert (
        report["meta"]["hit_row_cap"] is False
        and report["meta"]["date_range"][0] == "2025-02-02"
    )
    assert ".example" not in text_of(output, "account-report-2025-03-03")
