"""Run envelopes, archive paths, the stored archive and sidecar files."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lineloom.operators import archive as arc
from lineloom.sources.plan_documents import read_plans

HERE = os.path.dirname(__file__)
MSG_SCHEMA = "application_id string, seq bigint, kind string, plan_id string, body string, received_at timestamp_ntz"
APP_SCHEMA = (
    "application_id string, app_name string, program_name string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, archive_folder string, sidecar_file string, dispatcher string"
)


def sample_bodies():
    with open(os.path.join(HERE, "data", "sample_plans.jsonl"), encoding="utf-8") as fh:
        return {json.loads(line)["id"]: line for line in fh.read().splitlines()}


def test_envelope_and_path(spark):
    # A made-up run of a made-up application.
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 50000)
    plan = sample_bodies()["P1"]
    msgs = spark.createDataFrame([("app-7", 1, "plan", "P1", plan, at)], MSG_SCHEMA)
    apps = spark.createDataFrame(
        [("app-7", "Daily Load", " ", at, None, "s3://lake/runs/", "lineage.json", "aws")], APP_SCHEMA
    )
    (row,) = arc.run_envelopes(msgs, apps).collect()
    assert row.application == "app-7"
    assert row.timestamp == "2024-01-02 03:04:05.50"
    assert row.run_date == "20240102"
    assert row.path == "s3://lake/runs/DailyLoad_app-7_2024_01_02_03_04_05_050.json"
    assert row.fs_uri == "s3://lake"
    assert row.fs_path == "/runs/DailyLoad_app-7_2024_01_02_03_04_05_050.json"


def test_millisecond_text_is_unpadded(spark):
    rows = [("a", i, "plan", "P1", sample_bodies()["P1"], dt.datetime(2024, 1, 1, 0, 0, 0, ms * 1000)) for i, ms in enumerate([0, 5, 50, 999])]
    msgs = spark.createDataFrame(rows, MSG_SCHEMA)
    apps = spark.createDataFrame([], APP_SCHEMA)
    got = sorted(r.timestamp for r in arc.run_envelopes(msgs, apps).collect())
    assert got == ["2024-01-01 00:00:00.0", "2024-01-01 00:00:00.5", "2024-01-01 00:00:00.50", "2024-01-01 00:00:00.999"]


def test_archive_round_trip_through_plan_reader(spark, scratch):
    bodies = sample_bodies()
    at = dt.datetime(2024, 3, 1, 12, 0, 0)
    msgs = spark.createDataFrame(
        [("a", i, "plan", pid, body, at + dt.timedelta(days=i)) for i, (pid, body) in enumerate(sorted(bodies.items()))],
        MSG_SCHEMA,
    )
    apps = spark.createDataFrame([("a", "Job A", "label", at, None, "/archive", "x.json", "aws")], APP_SCHEMA)
    envelopes = arc.run_envelopes(msgs, apps)
    folder = os.path.join(scratch, "archive")
    arc.write_archive(envelopes, folder)
    assert sorted(d for d in os.listdir(folder) if d.startswith("run_date="))[0] == "run_date=20240301"
    stored = arc.read_archive(spark, folder)
    want = {(r.plan_id, r.application, r.timestamp, r.run_date, r.path) for r in envelopes.collect()}
    assert {(r.plan_id, r.application, r.timestamp, r.run_date, r.path) for r in stored.collect()} == want
    plans, rejected = read_plans(arc.archive_documents(spark, folder))
    assert rejected.count() == 0
    assert sorted(r.plan_id for r in plans.collect()) == sorted(bodies)
    arc.append_archive(envelopes, folder)
    assert arc.read_archive(spark, folder).count() == 2 * len(bodies)


def test_sidecars_last_write_wins(spark, scratch):
    bodies = sample_bodies()
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        ("a1", 1, "plan", "P1", bodies["P1"]), ("a1", 2, "event", "P1", '{"planId":"P1"}'),
        ("a1", 3, "event", "P1", '{"planId":"P1"}'), ("a1", 4, "plan", "P2", bodies["P2"]),
        ("a1", 5, "plan", "P4", bodies["P4"]), ("a1", 6, "event", "P2", '{"planId":"P2"}'),
        ("a1", 7, "event", "P4", '{"planId":"P4"}'),
    ]
    msgs = spark.createDataFrame([(a, s, k, p, b, t0 + dt.timedelta(minutes=s)) for a, s, k, p, b in rows], MSG_SCHEMA)
    apps = spark.createDataFrame([("a1", "Job", None, t0, None, "/x", "lineage.json", "s3")], APP_SCHEMA)
    writes, rejected = arc.sidecar_writes(msgs, apps)
    final = {r.path: r for r in arc.last_writes(writes).collect()}
    assert final["out/views/lineage.json"].plan_id == "P1"
    assert final["out/edge/lineage.json"].plan_id == "P4"
    assert final["lineage.json"].plan_id == "P4" and final["lineage.json"].kind == "bare"
    assert sorted(r.seq for r in rejected.collect()) == [3, 6]
    root = os.path.join(scratch, "files")
    stored = arc.store_files(arc.last_writes(writes), root).collect()
    assert len(stored) == len(final)
    with open(os.path.join(root, "out", "edge", "lineage.json"), encoding="utf-8") as fh:
        doc = json.load(fh)
    assert doc["executionPlan"]["id"] == "P4" and doc["executionEvent"]["planId"] == "P4"


def test_quarantine_reasons(spark):
    # Made-up damaged documents: NULL, blank, cut short, an HTML error page, JSON without a plan,
    # and plans followed by other text.
    docs = spark.createDataFrame(
        [("a", None), ("b", "  "), ("c", '{"id": "x",'), ("d", "<html>error</html>"), ("e", "[]"), ("f", '{"id": 5}'),
         ("g", '{"executionPlan": {"id": "s"}}'), ("h", '{"id": "x"} rest'), ("i", '{"id": "x"}{"id": "y"}'), ("j", ""), ("k", '{"id": "x"}]'),
         ("l", '{"id":"x"},"end"] rest'), ("m", '{"id": "x"}, 1')],
        "path string, body string",
    ).withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))
    from lineloom.sources.plan_documents import quarantine

    got = {r.path: r.reason for r in quarantine(docs).collect()}
    assert got == {"a": "missing", "j": "missing", "e": "no_plan", "f": "no_plan"} | dict.fromkeys("bcdhiklm", "not_json")


def test_every_path_gets_its_own_file(spark, scratch):
    root = "file:" + os.path.join(scratch, "store")
    paths = ["s3://b/a/x.json", "s3/b/a/x.json", "a/x.json", "a//x.json", "/a/x.json", "a/./x.json", "a/../x.json", "../x.json",
             "s3%3A/b/a/x.json", "a/%/x.json", "a/%2E/x.json", "s3:/b/a/x.json", "é x.json", "...", "d/"]
    stored = arc.store_files(spark.createDataFrame([(p, p) for p in paths], "path string, content string"), root).collect()
    assert len({r.file for r in stored}) == len(paths)
    for r in stored:
        assert os.path.realpath(r.file).startswith(os.path.realpath(os.path.join(scratch, "store")))
        with open(r.file, encoding="utf-8") as fh:
            assert fh.read() == r.path


def test_other_stores_and_missing_content(spark, scratch):
    from pyarrow.fs import LocalFileSystem

    # Stands in for a store that the test cannot reach.
    def connect(root):
        return LocalFileSystem(), os.path.join(scratch, root.replace("hdfs://", "cluster-"))

    files = spark.createDataFrame([("a.json", "{}")], "path string, content string")
    (row,) = arc.store_files(files, "hdfs://name/sidecars", connect).collect()
    assert row.file == os.path.join(scratch, "cluster-name/sidecars/a.json") and os.path.exists(row.file)
    with pytest.raises(Exception, match="no content for a.json"):
        arc.store_files(files.withColumn("content", F.lit(None).cast("string")), scratch).collect()


def test_appending_leaves_old_files_alone(spark, scratch):
    from lineloom.jobs.archive import append_to_archive

    at, folder = dt.datetime(2024, 3, 1), os.path.join(scratch, "archive")
    apps = spark.createDataFrame([("a", "Job", None, at, None, "/x", "f", "aws")], APP_SCHEMA)
    message = lambda seq, plan: spark.createDataFrame([("a", seq, "plan", plan, sample_bodies()[plan], at)], MSG_SCHEMA)
    arc.write_archive(arc.run_envelopes(message(1, "P1"), apps), folder)
    state = lambda: {(d, f, os.stat(os.path.join(d, f)).st_mtime_ns) for d, _, files in os.walk(folder) for f in files if f.endswith(".json")}
    before = state()
    found = append_to_archive(spark, message(2, "P2"), apps, folder).collect()
    assert sorted((r.plan_id, r.origin) for r in found) == [("P1", "existing"), ("P2", "new")]
    assert before < state()


def test_paths_without_trailing_slash_and_object_store_schemes(spark):
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 7000)
    plan = sample_bodies()["P2"]
    apps = spark.createDataFrame(
        [
            ("x", "A B", "p", at, None, "s3a://bucket/runs", "f", "aws"),
            ("y", "C", "p", at, None, "s3n://other", "f", "aws"),
            ("z", "D", "p", at, None, "hdfs:///lineage", "f", "aws"),
        ],
        APP_SCHEMA,
    )
    msgs = spark.createDataFrame([(a, 1, "plan", "P2", plan, at) for a in ("x", "y", "z", "w")], MSG_SCHEMA)
    got = {r.application_id: (r.path, r.fs_uri, r.fs_path) for r in arc.run_envelopes(msgs, apps).collect()}
    assert got["x"] == ("s3a://bucket/runs/AB_x_2024_01_02_03_04_05_007.json", "s3a://bucket", "/runs/AB_x_2024_01_02_03_04_05_007.json")
    assert got["y"] == ("s3n://other/C_y_2024_01_02_03_04_05_007.json", "s3n://other", "/C_y_2024_01_02_03_04_05_007.json")
    assert got["z"] == ("hdfs:///lineage/D_z_2024_01_02_03_04_05_007.json", None, "hdfs:///lineage/D_z_2024_01_02_03_04_05_007.json")
    assert got["w"] == (None, None, None)
