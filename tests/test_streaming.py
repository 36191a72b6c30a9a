"""Incremental jobs must match a full batch recomputation, regardless of where they are interrupted."""

from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from clickwalk.operators import graph, pageviews
from clickwalk.operators.ranking import collect_top_values
from clickwalk.operators.sessions import drop_reloads
from clickwalk.plans.catalog import load_standalone_sql
from clickwalk.reports import paid
from clickwalk.sinks.files import Location
from clickwalk.sources.schemas import WEB_EVENTS
from clickwalk.sources.tables import stream_table
from clickwalk.streaming.campaign_sessions import CampaignSessions
from clickwalk.streaming.event_ingest import EventIngest
from clickwalk.streaming.gap_visits import GapVisits
from clickwalk.streaming.job import session_range_filter
from clickwalk.streaming.lead_form_match import LeadFormMatch
from clickwalk.streaming.merged_tables import CampaignTable, SessionTable
from clickwalk.streaming.session_counts import LiveFunnel, LiveTransitions
from tests.builders import SITE, at, event, rows, table, visit
from tests.comparison import assert_matches_sql, assert_same_rows

HALF_HOUR = timedelta(minutes=30)


def split_into_two_batches(events):
    """Split events by load time so that many sessions and duplicate events span both batches."""
    is_early = F.expr("loaded_at < TIMESTAMP_NTZ '2025-03-18'")
    return [events.where(is_early), events.where(~is_early)]


def ingest_feeds(spark, folder, job, **feeds):
    for name, batch in feeds.items():
        batch.write.mode("append").parquet(f"{folder}/inbox/{name}")
    job.catch_up(
        *(stream_table(spark, f"{folder}/inbox/{name}", name) for name in feeds)
    )


@pytest.fixture(params=["after one table", "after all tables"])
def feed(request, spark, tmp_path, monkeypatch):
    """Provide a runner that streams batches, injects a failure in the last one and returns the restarted job."""

    def run(job_factory, *batches):
        folder = str(tmp_path / "job")
        for batch in batches[:-1]:
            ingest_feeds(spark, tmp_path, job_factory(folder), **batch)

        failing_job, commits = job_factory(folder), []
        original_apply = failing_job.apply
        original_move_to = Location.move_to

        def commit_only_once(staging, target):
            commits.append(target)
            if commits[0] is not target:
                raise RuntimeError("stopped")
            original_move_to(staging, target)

        def apply_then_fail(batch_id, prepared):
            original_apply(batch_id, prepared)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(failing_job, "apply", apply_then_fail)
            if request.param == "after one table":
                patch.setattr(Location, "move_to", commit_only_once)
            ingest_feeds(spark, tmp_path, failing_job, **batches[-1])

        restarted_job = job_factory(folder)
        restarted_job.catch_up(
            *(
                stream_table(spark, f"{tmp_path}/inbox/{name}", name)
                for name in batches[-1]
            )
        )
        return restarted_job

    return run


@pytest.fixture
def feed_events(feed, awkward):
    return lambda job_factory: feed(
        job_factory,
        *(
            {"web_events": batch}
            for batch in split_into_two_batches(awkward.web_events)
        ),
    )


def test_ingest_deduplicates_events_keeping_earliest_load(spark, awkward, feed_events):
    job = feed_events(lambda folder: EventIngest(spark, folder))
    received = rows(awkward.web_events)
    earliest = [
        next(duplicates)
        for _, duplicates in groupby(received, key=lambda row: row[:-1])
    ]
    assert rows(job.events.read(), *WEB_EVENTS) == [
        row for row in earliest if None not in row[:2]
    ]
    assert rows(job.quarantine.read(), *WEB_EVENTS, "reason") == [
        (*row, "no visitor id" if row[0] is None else "no session id")
        for row in earliest
        if None in row[:2]
    ]
    totals = job.current().selectExpr(
        "sum(received)", "sum(stored + quarantined)", "sum(duplicates)"
    )
    assert rows(totals) == [
        (len(received), len(earliest), len(received) - len(earliest))
    ]


def test_ingest_shuffles_and_writes_events_once_without_shuffling_event_key(
    spark, tmp_path, monkeypatch, capsys
):
    written_dfs = []
    write_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    events = table(
        spark, "web_events", visit("/", "/a") * 2 + visit("/", session_id=None)
    )
    EventIngest(spark, str(tmp_path)).apply("0", events)
    event_dfs = [df for df in written_dfs if "page_path" in df.columns]
    assert sorted(df.count() for df in event_dfs) == [1, 2]
    for df in event_dfs:
        df.explain("formatted")
        shuffles = [
            section
            for section in capsys.readouterr().out.split("\n\n")
            if ") Exchange\n" in section
        ]
        assert len(shuffles) == 1 and "event_key" not in shuffles[0]


def test_ingest_counts_heavily_duplicated_events_within_and_across_batches(
    spark, tmp_path, at_scale
):
    job = EventIngest(spark, str(tmp_path / "job"))
    late_load = {"loaded_at": at(days=5)}
    first_batch = [event("/")] * 60 + [
        event("/", **late_load),
        event("/", session_id=None),
    ]
    second_batch = [event("/", **late_load)] * 60 + [
        event("/", session_id=None, **late_load),
        event("/a", **late_load),
    ] * 2
    for batch in (first_batch, [], second_batch):
        ingest_feeds(spark, tmp_path, job, web_events=table(spark, "web_events", batch))
    assert rows(job.events.read(), "page_path", "loaded_at") == [
        ("/", at(days=1)),
        ("/a", at(days=5)),
    ]
    assert rows(job.current()) == [(at().date(), 126, 2, 1, 123, 1)]


def test_ingest_scans_new_partly_late_and_redelivered_batches_three_times_each(
    spark, tmp_path, at_scale
):
    job = EventIngest(spark, str(tmp_path))
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    first_batch = [
        event(None),
        event(None),
        event("/", visitor_id=None),
        event("/", event_date=None, loaded_at=None),
    ]
    late_events = [
        event(None, loaded_at=at(days=5)),
        event("/a", loaded_at=at(days=5)),
        event("/", visitor_id=None),
    ]
    next_day_events = [event(f"/{n}", days=1) for n in range(15)] + [
        event("/", days=1, session_id=None)
    ]
    for batch_id, batch in enumerate(
        [first_batch, late_events + next_day_events, late_events], 1
    ):
        events = table(spark, "web_events", batch)
        job.apply(
            str(batch_id), events.coalesce(1).mapInArrow(count_scan, events.schema)
        )
        assert scan_count.value == 3 * batch_id
    assert rows(job.current()) == [
        (None, 1, 1, 0, 0, 0),
        (at().date(), 9, 2, 1, 6, 1),
        (at(days=1).date(), 16, 15, 1, 0, 0),
    ]


def test_ingest_balances_skewed_date_across_files_and_still_deduplicates(
    spark, tmp_path
):
    duplicated_events = table(spark, "web_events", visit("/") * 2).crossJoin(
        spark.range(20_000)
    )
    skewed_date = F.date_add(
        "event_date",
        F.when(F.col("id") < 300, F.col("id") % 3 + 1).otherwise(0).cast("int"),
    )
    job = EventIngest(spark, str(tmp_path))
    job.apply(
        "0",
        job.prepare(
            duplicated_events.withColumns(
                {"engagement_ms": F.col("id"), "event_date": skewed_date}
            )
        ),
    )
    files = rows(
        job.events.read()
        .withColumn("file", F.input_file_name())
        .groupBy("event_date", "file")
        .count()
    )
    row_counts = [n for _, _, n in files]
    assert (
        sum(row_counts) == 20_000
        and row_counts[4:] == [100] * 3
        and all(4_400 < n < 5_400 for n in row_counts[:4])
    )


def test_live_funnel_matches_batch_funnel(spark, awkward, awkward_dir, feed_events):
    top_paths = collect_top_values(
        drop_reloads(pageviews.build_site_walk(awkward.web_events, SITE)),
        "path",
        SITE.funnel_pages,
    )
    job = feed_events(lambda folder: LiveFunnel(spark, folder, SITE, top_paths))
    assert_matches_sql(job.current(), load_standalone_sql("site_funnel"), awkward_dir)


def test_live_transitions_match_batch_edges(spark, awkward, feed_events):
    job = feed_events(lambda folder: LiveTransitions(spark, folder, SITE))
    edges = graph.count_edges_and_entries(
        graph.count_hops(pageviews.build_site_walk(awkward.web_events, SITE))
    )
    assert rows(job.current()) == rows(edges.where("kind = 'edge'"), "src", "dst", "n")


def test_late_arriving_view_splits_existing_transition(spark, tmp_path, at_scale):
    job = LiveTransitions(spark, str(tmp_path / "job"), SITE)
    for batch in (visit("/", "/gate"), [], [event("/a", 0.5)] * 30):
        ingest_feeds(spark, tmp_path, job, web_events=table(spark, "web_events", batch))
    expected = [
        ("/", "/a", 1),
        ("/a", "/a", 29),
        ("/a", "/gate", 1),
        ("/gate", "__BOOKED__", 1),
        ("__START__", "/", 1),
    ]
    assert rows(job.current()) == expected


def test_files_read_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    ingest = EventIngest(spark, f"{tmp_path}/ingest")
    transitions = LiveTransitions(spark, f"{tmp_path}/counts", SITE)
    files_per_batch = []
    read_parquet = DataFrameReader.parquet

    def read_and_count_files(reader, *paths):
        df = read_parquet(reader, *paths)
        files_per_batch[-1] += len(df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count_files)
    # Each weekly batch has a new session, a view with a null session ID and a late view for the previous session.
    # Two batches are replayed.
    for week in sorted([*range(30), 7, 29]):
        batch = [
            event("/", days=7 * week, session_id=604_800 * (week + 1)),
            event("/", days=7 * week, session_id=None),
            event("/gate", 1, days=7 * (week - 1), session_id=604_800 * week),
        ]
        files_per_batch.append(0)
        for job in (ingest, transitions):
            job.apply(str(week), job.prepare(table(spark, "web_events", batch)))

    assert 0 < max(files_per_batch[17:]) <= max(files_per_batch[:17])
    assert rows(
        ingest.current().agg(F.sum("stored"), F.sum("quarantined"), F.sum("duplicates"))
    ) == [(60, 30, 0)]
    assert rows(transitions.current()) == [
        ("/", "/gate", 29),
        ("/", "__LOST__", 1),
        ("/gate", "__BOOKED__", 30),
        ("__START__", "/", 30),
        ("__START__", "/gate", 1),
    ]


def test_late_arriving_views_read_small_fraction_of_weekly_history(spark, tmp_path):
    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    job = LiveTransitions(spark, str(tmp_path), SITE)
    week_views = spark.range(600_000).selectExpr(
        "md5(string(id)) visitor_id",
        "id * 7 % 600000 session_id",
        "TIMESTAMP_NTZ '2025-03-03' ts",
        "'/' path",
    )
    job.apply("week", week_views)
    bytes_before = get_bytes_read()
    job.apply(
        "late",
        week_views.where("session_id IN (1000, 500000)").withColumn(
            "path", F.lit("/gate")
        ),
    )
    assert get_bytes_read() - bytes_before < 0.15 * sum(
        file.stat().st_size for file in tmp_path.glob("history/**/*.parquet")
    )
    assert rows(job.current().where("src = '/'"), "dst", "n") == [
        ("/gate", 2),
        ("__LOST__", 599_998),
    ]


def test_session_range_filter_covers_all_ids_including_negative_and_extreme_values(
    spark,
):
    ids = spark.range(2000).selectExpr(
        "explode(array(id * 7919, xxhash64(id), -id)) AS session_id"
    )
    assert ids.where(session_range_filter(ids)).count() == 6000


def test_campaign_sessions_count_each_session_once_per_day_and_label(
    spark, awkward, feed_events
):
    campaigns = paid.current_campaigns(awkward.campaign_history, SITE)
    job = feed_events(lambda folder: CampaignSessions(spark, folder, SITE, campaigns))
    labels = dict(rows(campaigns, "campaign_id", "label"))

    def get_label(campaign_id):
        if not campaign_id:
            return "google ads (untagged)"
        return labels.get(
            int(campaign_id) if campaign_id.isdigit() else None,
            f"campaign {campaign_id}",
        )

    clicks = {
        (
            (click.event_date, get_label(click.campaign_id)),
            click.visitor_id,
            click.session_id,
        )
        for click in awkward.web_events.collect()
        if click.click_id
        and click.host == SITE.host
        and None not in (click.visitor_id, click.session_id)
    }
    expected = [
        (*key, len(list(sessions)))
        for key, sessions in groupby(sorted(clicks), key=lambda click: click[0])
    ]
    assert rows(job.current()) == expected


def test_gap_visits_match_reference_sessionization(spark, awkward, feed_events):
    job = feed_events(lambda folder: GapVisits(spark, folder, SITE))
    views = pageviews.filter_page_view_events(awkward.web_events, SITE).where(
        "visitor_id IS NOT NULL"
    )
    visits = []
    for visitor_id, ts, session_id in rows(views, "visitor_id", "ts", "session_id"):
        is_same_visit = (
            visits and visits[-1][0] == visitor_id and ts - visits[-1][2] <= HALF_HOUR
        )
        _, started_at, _, view_count, untracked_count = (
            visits.pop() if is_same_visit else (visitor_id, ts, ts, 0, 0)
        )
        visits.append(
            (
                visitor_id,
                started_at,
                ts,
                view_count + 1,
                untracked_count + (session_id is None),
            )
        )
    assert any(
        start.isocalendar().week != end.isocalendar().week
        for _, start, end, *_ in visits
    )
    assert rows(job.current()) == visits


def test_leads_join_to_form_views_regardless_of_arrival_order(spark, awkward, feed):
    leads = [
        awkward.leads.where("lead_id < 130"),
        awkward.leads.where("lead_id >= 130"),
    ]
    events = split_into_two_batches(awkward.web_events)
    batches = [
        {"web_events": events[index], "leads": leads[index]} for index in range(2)
    ]
    job = feed(lambda folder: LeadFormMatch(spark, folder, SITE), *batches)

    form_views = pageviews.get_site_views(awkward.web_events, SITE).where(
        "path = '/gate'"
    )
    views = rows(form_views, "visitor_id", "ts", "session_id")
    expected = []
    for lead_id, visitor_id, ts in rows(
        awkward.leads, "lead_id", "visitor_id", "submitted_at"
    ):
        matches = [
            view[1:]
            for view in views
            if visitor_id and view[0] == visitor_id and ts - HALF_HOUR <= view[1] <= ts
        ]
        expected.append((lead_id, len(matches), *max(matches, default=(None, None))))
    assert rows(job.current()) == expected


def test_session_table_merge_is_idempotent_and_order_independent(
    spark, awkward, tmp_path
):
    early, late = split_into_two_batches(awkward.web_events)
    for name, batch in (("late", late), ("early", early), ("late", late)):
        sessions = SessionTable(spark, str(tmp_path), SITE)
        sessions.merge(name, batch)

    expected = []
    for session_key, views in groupby(
        rows(pageviews.get_site_views(awkward.web_events, SITE)),
        key=lambda view: view[:2],
    ):
        _, _, timestamps, paths = zip(*views, strict=True)
        summary = (timestamps[0], timestamps[-1], len(paths), paths[0], paths[-1])
        expected.append((*session_key, *summary, "/gate" in paths, "/thanks" in paths))
    assert sessions.deliveries() == ["late", "early"]
    assert_same_rows(sessions.current().collect(), expected)


def test_campaign_upsert_keeps_latest_version_when_batches_arrive_out_of_order(
    spark, awkward, awkward_dir, tmp_path
):
    campaigns = CampaignTable(spark, str(tmp_path), SITE)
    for until, since in pairwise(
        ["2026-01-01", "2025-03-20", "2025-02-20", "2024-01-01"]
    ):
        campaigns.merge(
            since,
            awkward.campaign_history.where(
                f"date(updated_at) BETWEEN '{since}' AND '{until}'"
            ),
        )
    assert_matches_sql(
        campaigns.current(), load_standalone_sql("current_campaigns"), awkward_dir
    )
