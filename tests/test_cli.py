"""Test the CLI in-process using the shared test Spark session."""

import json
from pathlib import Path

import pytest

from clickwalk.cli import main
from clickwalk.plans.catalog import discover_queries, load_standalone_sql
from clickwalk.streaming.merged_tables import CampaignTable
from tests.awkward_tables import write_table
from tests.builders import SITE, rows, visit
from tests.comparison import assert_matches_sql

EXAMPLE_SETTINGS = Path(__file__).parent.parent / "examples" / "site.json"

pytestmark = pytest.mark.usefixtures("spark")


def run(*args, site=EXAMPLE_SETTINGS, **options):
    main(
        [
            *args,
            f"--site={site}",
            *(f"--{name}={value}" for name, value in options.items()),
        ]
    )


def test_lists_every_query_with_a_description(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in entries] == list(discover_queries())


def test_queries_with_example_settings_match_sql(spark, awkward_dir, tmp_path):
    for name in ("lead_graph_pages", "paid_sessions_table", "signup_domain_split"):
        run("query", name, data=awkward_dir, save=tmp_path / name)
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)),
            load_standalone_sql(name),
            awkward_dir,
        )


def test_funnel_uses_custom_site_settings(spark, tmp_path):
    settings = {
        "host": "shop.example",
        "form_path": "/buy",
        "confirmation_path": "/done",
        "locales": ["fr"],
        "excluded_paths": [],
        "tail_buckets": [["(shelves)", ["/c/"]]],
        "funnel_pages": 0,
        "max_steps": 2,
    }
    (tmp_path / "shop.json").write_text(json.dumps(settings))
    write_table(
        tmp_path,
        "web_events",
        visit("/fr/c/1", "/careers", "/buy", host="shop.example"),
    )
    run(
        "query",
        "site_funnel",
        site=tmp_path / "shop.json",
        data=tmp_path,
        save=tmp_path / "funnel",
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "funnel")), "c", "dst", "truncated"
    ) == [
        (0, "(shelves)", False),
        (1, "(other pages)", False),
        (2, "booked", True),
    ]


def test_exits_with_name_of_missing_setting(awkward_dir, tmp_path):
    (tmp_path / "site.json").write_text(
        '{"form_path": "/gate", "confirmation_path": "/thanks"}'
    )
    with pytest.raises(SystemExit, match="missing setting: host"):
        run(
            "build",
            "site-journey",
            site=tmp_path / "site.json",
            data=awkward_dir,
            output=tmp_path,
        )


def test_build_writes_document(awkward_dir, tmp_path):
    run(
        "build", "headline-tiles", data=awkward_dir, output=tmp_path, today="2025-03-17"
    )
    document = json.loads((tmp_path / "documents" / "headline-tiles.json").read_text())
    assert document["tiles"][0]["week_start"] == "2025-03-10"


def test_nightly_publishes_successful_reports_and_exits_listing_failed_jobs(tmp_path):
    for name in ("sales_calls", "deals", "leads"):
        write_table(tmp_path, name, [])
    with pytest.raises(
        SystemExit,
        match="(?s)ads_funnel_build has failed.*weekly_digest_build has failed",
    ):
        run("nightly", "reports", data=tmp_path, output=tmp_path / "output")
    assert [file.name for file in tmp_path.glob("output/documents/*.json")] == [
        "sales-report.json"
    ]


def test_lists_expired_versions_without_deleting_them(tmp_path, capsys):
    versions = [
        tmp_path / f"private/scores/built-2025010{day}T000000.000000-000001-{'0' * 32}"
        for day in (1, 2, 3)
    ]
    for folder in versions:
        folder.mkdir(parents=True)
    run("expired", output=tmp_path, keep=2)
    assert (
        capsys.readouterr().out.split() == [str(versions[0])] and versions[0].exists()
    )


def test_stream_processes_available_events_and_prints_result(tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    write_table(tmp_path / "inbox", "web_events", visit("/", "/gate"))
    run("stream", "transitions", events=tmp_path / "inbox", state=tmp_path / "state")
    assert "__BOOKED__" in capsys.readouterr().out


def test_merges_batch_into_campaign_table(spark, awkward_dir, tmp_path):
    run(
        "merge",
        "campaigns",
        delivery=f"{awkward_dir}/campaign_history.parquet",
        name="first",
        state=tmp_path,
    )
    assert CampaignTable(spark, str(tmp_path), SITE).current().count() == 10
