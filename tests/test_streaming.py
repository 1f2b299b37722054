"""Streaming jobs give the batch result whatever the arrival order, across a restart."""

import datetime as dt
import glob
import json
import os
import random

from pyspark.sql import functions as F

from lineloom.operators.pairing import pair_events
from lineloom.streaming import page_views as s_views
from lineloom.streaming.archive import start_archive_dispatch
from lineloom.streaming.lineage import lineage_of_messages, read_lineage_table, start_lineage_table
from lineloom.streaming.pairing import read_event_pairs, start_event_pairing

MSG_SCHEMA = "application_id string, seq bigint, kind string, plan_id string, body string, received_at timestamp_ntz"


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_pairing_stream_out_of_order_with_gaps_and_restart(spark, scratch):
    t, pick = dt.datetime(2026, 1, 1), random.Random(4)
    rows = []
    # Made-up messages; numbers start anywhere and leave gaps.
    for app, seq in (("a", 0), ("b", 5), ("c", 1)):
        for _ in range(40):
            seq += pick.choice([1, 1, 2, 6])
            kind = pick.choice(["plan", "event", "event"])
            rows.append((app, seq, kind, pick.choice(["p1", "p2", None] if kind == "event" else ["p1", "p2"]), "{}", t))
    rows.append(("only event", 3, "event", "p1", "{}", t))
    pick.shuffle(rows)
    landing, table, chk = (os.path.join(scratch, x) for x in ("landing", "table", "chk"))
    schema = spark.createDataFrame(rows, MSG_SCHEMA).schema
    # The later landings redeliver some messages of the first.
    for batch in (rows[:50], rows[40:90], rows[90:] + rows[:5]):
        land(spark, batch, MSG_SCHEMA, landing)
        start_event_pairing(spark.readStream.schema(schema).parquet(landing), table, chk).awaitTermination()
    got = sorted(map(str, read_event_pairs(spark, table).collect()))
    assert got == sorted(map(str, pair_events(spark.createDataFrame(rows, MSG_SCHEMA)).collect()))


def test_a_replayed_plan_replaces_all_its_lineage(spark, scratch):
    plan = lambda *columns: json.dumps(
        {"id": "p", "operations": {"write": {"outputSource": "out", "childIds": ["r"]}, "reads": [{"id": "r", "output": columns, "inputSources": ["in"]}]}}
    )
    t, table = dt.datetime(2026, 1, 1), os.path.join(scratch, "table")
    # The second body is a made-up damaged one.
    for seq, body in enumerate([plan("a", "b", "c"), '{"id": "p"},"end"] rest', plan("a")], 1):
        land(spark, [("app", seq, "plan", "p", body, t)], MSG_SCHEMA, os.path.join(scratch, "landing"))
        stream = spark.readStream.schema(spark.createDataFrame([], MSG_SCHEMA).schema).parquet(os.path.join(scratch, "landing"))
        start_lineage_table(stream, table, os.path.join(scratch, "chk")).awaitTermination()
    assert [r.position for r in read_lineage_table(spark, table).collect()] == [0]
    assert [r.seq for r in spark.read.parquet(f"{table}/rejected").collect()] == [2]


def test_rollup_counts_late_rows_once(spark, scratch):
    schema = "domain_code string, page_title string, count_views int, total_response_size int, view_hour timestamp_ntz"
    h = dt.datetime(2026, 1, 5, 10)
    early = [("en", "A", 2, 0, h), ("en", "B", None, 0, h), (None, "C", 1, 0, h)]
    late = [("en", "D", 3, 0, h - dt.timedelta(days=3)), ("en", "A", 2, 0, h)]
    landing, table, chk = (os.path.join(scratch, x) for x in ("landing", "table", "chk"))
    for batch in (early, late):
        land(spark, batch, schema, landing)
        stream = spark.readStream.schema(spark.createDataFrame([], schema).schema).parquet(landing)
        s_views.start_hourly_rollup(stream, table, chk).awaitTermination()
    got = {(r.domain_code, r.view_hour, r.views, r.row_count) for r in s_views.read_hourly_rollup(spark, table).collect()}
    assert got == {("en", h, 4, 3), (None, h, 1, 1), ("en", h - dt.timedelta(days=3), 3, 1)}


def test_archive_and_lineage_streams_resume(spark, scratch):
    from lineloom.operators.archive import run_envelopes
    from lineloom.streaming.archive import read_dispatch_index, start_archive_dispatch

    here = os.path.dirname(__file__)
    with open(os.path.join(here, "data", "sample_plans.jsonl"), encoding="utf-8") as fh:
        bodies = fh.read().splitlines()
    t = dt.datetime(2026, 1, 1)
    rows = [("a", i + 1, "plan", json.loads(b)["id"], b, t + dt.timedelta(minutes=i)) for i, b in enumerate(bodies)]
    rows.append(("a", 9, "plan", "bad", "{cut", t))  # a made-up damaged body
    first, second = rows[:3], rows[3:] + rows[:1]  # the second landing redelivers a message
    apps_schema = (
        "application_id string, app_name string, program_name string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, archive_folder string, sidecar_file string, dispatcher string"
    )
    apps = spark.createDataFrame([("a", "Job", None, t, None, "/archive", "x.json", "aws")], apps_schema)
    landing = os.path.join(scratch, "landing")
    schema = spark.createDataFrame(rows, MSG_SCHEMA).schema
    for batch in (first, second):
        land(spark, batch, MSG_SCHEMA, landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        start_archive_dispatch(stream, apps, os.path.join(scratch, "out"), os.path.join(scratch, "chk1")).awaitTermination()
        stream = spark.readStream.schema(schema).parquet(landing)
        start_lineage_table(stream, os.path.join(scratch, "lineage"), os.path.join(scratch, "chk2")).awaitTermination()
    whole = spark.createDataFrame(rows, MSG_SCHEMA)
    want = {(r.application_id, r.seq, r.path) for r in run_envelopes(whole, apps, dispatcher="aws").collect()}
    got = [(r.application_id, r.seq, r.path) for r in read_dispatch_index(spark, os.path.join(scratch, "out")).collect()]
    assert sorted(got) == sorted(want) and len(got) == len(bodies)
    assert spark.read.parquet(os.path.join(scratch, "out", "rejected")).count() == 1
    got_lineage = {tuple(r) for r in read_lineage_table(spark, os.path.join(scratch, "lineage")).collect()}
    assert got_lineage == {tuple(r) for r in lineage_of_messages(whole).collect()}


def test_a_run_date_gets_few_archive_files(spark, scratch):
    # Made up for the test: plan messages of one application on two days.
    messages = spark.range(0, 200, 1, 8).select(
        F.lit("app").alias("application_id"),
        F.col("id").alias("seq"),
        F.lit("plan").alias("kind"),
        F.expr("timestamp_ntz'2026-01-01 10:00:00' + make_interval(0, 0, 0, cast(id % 2 AS int))").alias("received_at"),
        F.format_string('{"id": "p%d"}', "id").alias("body"),
    )
    messages.write.parquet(f"{scratch}/landing")
    apps = spark.sql(
        "SELECT 'app' AS application_id, 'a' AS app_name, 'a' AS program_name, 's3://b/x' AS archive_folder, "
        "'s' AS sidecar_file, 'aws' AS dispatcher"
    )
    stream = spark.readStream.schema(messages.schema).parquet(f"{scratch}/landing")
    start_archive_dispatch(stream, apps, f"{scratch}/out", f"{scratch}/chk").awaitTermination()
    assert spark.read.json(f"{scratch}/out/archive").count() == 200
    assert len(glob.glob(f"{scratch}/out/archive/run_date=*/batch=*/*.json")) == 2
