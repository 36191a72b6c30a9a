"""Tests for scratch tables, stored tables, documents and the document store. The corrupt payloads are synthetic."""

import json
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from clickwalk.errors import MissingSettingError
from clickwalk.jobs.output import Output
from clickwalk.jobs.weekly_volumes import read_served_volumes, build_volume_document
from clickwalk.parallel import run_concurrently
from clickwalk.sinks.document_store import DocumentStore
from clickwalk.sinks.documents import render_list, write_document
from clickwalk.sinks.scratch import materialize, scratch_scope, shared_folder
from clickwalk.sinks.stored_tables import AppendTable, SnapshotTable
from clickwalk.sources.literals import create_local_df
from tests.builders import at, rows, table

COUNTS_SCHEMA = {"key": "string", "day": "int", "n": "bigint"}


def counts(spark, *values):
    return create_local_df(spark, values, "key string, day int, n bigint")


def totals(both):
    return both.groupBy("key", "day").agg(F.sum("n").alias("n"))


def weekly(n):
    return {"weekly": [{"week_start": date(2025, 3, 3), "n": n}]}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch_scope():
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
    assert unscoped_file.exists()
    assert not any(file.exists() for file in scoped_files)


def test_append_is_idempotent_per_batch(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA, partition="day")
    append_table.append("first", counts(spark, ("a", 1, 1), ("a", 2, 2)))
    for _ in range(2):
        append_table.append("2025-03-03", counts(spark, ("b", 2, 3)))
    assert append_table.batches() == ["first", "2025-03-03"]
    assert rows(append_table.read([2, 9])) == [("a", 2, 2), ("b", 2, 3)]
    assert rows(append_table.read(without="first")) == [("b", 2, 3)]
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        AppendTable(spark, str(tmp_path), COUNTS_SCHEMA).append("../x", counts(spark))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA, partition="day")
    snapshot_table.merge(
        "one", counts(spark, ("a", 1, 1), ("a", 2, 1), ("b", 2, 1)), totals
    )
    snapshot_table.merge("two", counts(spark, ("a", 2, 5)), totals)
    snapshot_table.merge("one", counts(spark, ("a", 1, 1)), totals)
    assert rows(snapshot_table.read()) == [("a", 1, 1), ("a", 2, 6), ("b", 2, 1)]
    assert snapshot_table.superseded() == [f"{tmp_path}/batch=00000001-one/day=2"]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA)
    snapshot_table.merge("one", counts(spark, ("a", 1, 1)), totals)
    failing_batch = spark.range(8).selectExpr(
        "'b' AS key", "1 AS day", "if(id = 7, raise_error('lost'), id) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        snapshot_table.merge("two", failing_batch, totals)
    assert rows(snapshot_table.read()) == [("a", 1, 1)]


def test_render_list_preserves_order_across_files(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxRecordsPerFile", 30)
    items = spark.range(500).select(
        "id", F.lit('ü,"\n').alias("text"), F.lit(None).cast("int").alias("nothing")
    )
    long_list = render_list(items.orderBy(F.desc("id")))
    empty_list = render_list(items.where("false"))
    path = tmp_path / "out.json"
    write_document(
        spark,
        str(path),
        {"day": date(2025, 3, 3), "lists": {"long": long_list, "empty": empty_list}},
    )
    expected = [
        {"id": id_, "text": 'ü,"\n', "nothing": None} for id_ in reversed(range(500))
    ]
    assert len(long_list.parts) > 8
    assert json.loads(path.read_text()) == {
        "day": "2025-03-03",
        "lists": {"long": expected, "empty": []},
    }


def test_write_document_overwrites_atomically(spark, tmp_path):
    path = tmp_path / "out.json"
    for version in (1, 2):
        write_document(spark, str(path), {"version": version})
    with pytest.raises(ValueError):
        write_document(spark, str(path), {"version": 3, "rate": float("nan")})
    assert rows(spark.read.json(str(path))) == [(2,)]


def test_store_keeps_latest_build_per_key(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    builds = [("a", "old", 0), ("b", "other", 0), ("a", "new", 2)]
    for key, text, second in [*builds, ("a", "repeat", 2), ("a", "late", 1)]:
        store.publish({key: {"text": text}}, at(second))
    assert rows(store.read("text string")) == [
        ("a", at(2), ("new",)),
        ("b", at(0), ("other",)),
    ]
    assert store.builds().count() == len(list(tmp_path.rglob("*.json"))) == 3


def test_store_rows_hold_only_metadata_and_superseded_documents_are_not_read(
    spark, tmp_path
):
    store = DocumentStore(spark, str(tmp_path / "here"), keep=2)
    store.publish({"a": {"n": 1}}, at(1))
    superseded, _ = store.files()["a"]
    store.publish({"a": {"long": render_list(spark.range(200_000)), "n": 2}}, at(2))
    Path(superseded.path).unlink()
    copied_store = DocumentStore(
        spark, shutil.copytree(tmp_path / "here", tmp_path / "there").as_posix()
    )
    (entry,) = copied_store.current().collect()
    assert entry.bytes > 2_000_000 and len(str(entry)) < 300
    assert rows(copied_store.read("n int"), "document.n") == [(2,)]


def test_publish_is_atomic_across_documents(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    store.publish({"a": {"n": 1}, "b": {"n": 1}}, at(1))
    with pytest.raises(ValueError):
        store.publish({"a": {"n": 2}, "b": {"n": float("nan")}}, at(2))
    assert rows(store.read("n int"), "document.n") == [(1,), (1,)]
    assert (
        DocumentStore(spark, str(tmp_path), keep=1).expired()
        == []
        == list(tmp_path.rglob("_draft*"))
    )


def test_newer_failed_builds_do_not_evict_live_document(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path), keep=2)
    store.publish({"a": {"n": 1}}, at(1))
    previous, _ = store.files()["a"]
    for _ in range(2):
        with pytest.raises(ValueError):
            store.publish({"a": {"n": 3}, "b": {"n": float("nan")}}, at(3))
    store.publish({"a": {"n": 2}}, at(2))
    assert rows(store.read("n int"), "document.n") == [(2,)]
    assert previous.exists() and store.expired() == []
    for n in (4, 5):
        store.publish({"a": {"n": n}}, at(n))
    assert sorted(
        json.loads(file.read_text())["n"] for file in tmp_path.rglob("document.json")
    ) == [4, 5]


def test_read_falls_back_to_snapshot_when_live_document_is_missing_or_invalid(
    spark, tmp_path
):
    store, snapshots = (
        DocumentStore(spark, str(tmp_path / name)) for name in ("live", "snapshots")
    )
    documents = dict.fromkeys(["sound", "cut", "junk", "lost"], weekly(1)) | {
        "mistyped": {"weekly": 3},
        "bare": {},
    }
    store.publish(documents, at(9))
    snapshots.publish(dict.fromkeys([*documents, "missing"], weekly(2)), at(0))
    files = {key: file for key, (file, _) in store.files().items()}
    for key, corrupt_payload in {
        "cut": Path(files["cut"].path).read_bytes()[:-1],
        "junk": b"<html>",
    }.items():
        with files[key].writing() as stream:
            stream.write(corrupt_payload)
    Path(files["lost"].path).unlink()
    expected = [
        (key, 1, "live", at(9)) if key == "sound" else (key, 2, "snapshot", at(0))
        for key in snapshots.files()
    ]
    assert rows(
        read_served_volumes(store, snapshots), "payload_key", "n", "served", "built_at"
    ) == sorted(expected)


def test_volume_document_excludes_rows_after_build_time(spark):
    signups = table(
        spark,
        "signups",
        [{"created_at": ts} for ts in (at(days=-1), at(0), at(0), at(0.000001))],
    )
    assert build_volume_document(signups, "created_at", at(0)) == {
        "weekly": [
            {"week_start": date(2025, 2, 24), "n": 1},
            {"week_start": date(2025, 3, 3), "n": 2},
        ]
    }


def test_table_is_replaced_by_resumed_build_but_not_by_stale_or_failed_build(
    spark, tmp_path
):
    def build(day, df):
        return rows(
            Output(spark, str(tmp_path), at(days=day)).replace_table("scores", df)
        )

    reader = Output(spark, str(tmp_path))
    assert build(2, spark.range(2)) == [(0,), (1,)] and build(1, spark.range(7, 8)) == [
        (7,)
    ]
    with pytest.raises(Exception, match="lost"):
        build(3, spark.range(1).select(F.raise_error("lost").cast("long").alias("id")))
    assert (
        rows(reader.read_table("scores")) == [(0,), (1,)]
        and len(list(tmp_path.glob("private/scores/*"))) == 1
    )
    assert build(2, spark.range(5, 6)) == rows(reader.read_table("scores")) == [(5,)]


def test_retention_keeps_three_versions_and_does_not_delete_output_of_other_runs(
    spark, tmp_path
):
    other_run_dir = (
        tmp_path
        / "private"
        / "scores"
        / f"built-20240101T000000.000000-000001-{'0' * 32}"
    )
    other_run_dir.mkdir(parents=True)
    for day in range(30):
        output = Output(spark, str(tmp_path), at(days=day))
        output.replace_table("scores", spark.range(day, day + 1, numPartitions=1))
        if day % 7 == 1:
            output.publish({"view": {"day": day}})
    assert (
        rows(output.read_table("scores"))
        == rows(output.store.read("day int"), "document.day")
        == [(29,)]
    )
    assert (
        len(list(tmp_path.glob("private/scores/*/*.parquet")))
        == len(list(tmp_path.glob("store/**/*.json")))
        == 3
    )
    assert other_run_dir.exists() and output.expired() == [str(other_run_dir)]
