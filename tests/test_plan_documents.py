"""Stored documents: one plan in any of the three layouts reads back the same."""

import json
import os

from pyspark.sql import functions as F

from lineloom.sources.plan_documents import read_plans

HERE = os.path.dirname(__file__)


def test_layouts_give_the_same_plan(spark):
    with open(os.path.join(HERE, "data", "sample_plans.jsonl"), encoding="utf-8") as fh:
        plan = json.loads(fh.readline())
    envelope = {"lineage": plan, "application": "a", "applicationId": "id", "timestamp": "t", "runDate": "20240101"}
    docs = [
        ("archive", json.dumps([envelope, {"lineage": "not a plan"}, envelope])),
        ("bare", json.dumps(plan)),
        ("sidecar", json.dumps({"executionPlan": plan, "executionEvent": {"planId": plan["id"]}})),
        ("bare", json.dumps(plan)),  # the same file stored twice
    ]
    df = spark.createDataFrame(docs, "path string, body string").withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))
    plans, rejected = read_plans(df)
    (row,) = plans.collect()
    assert row.plan_id == plan["id"] and row.files == 4 and rejected.count() == 0
    assert json.loads(row.plan_json) == plan
    per_layout = {}
    for path, body in docs:
        single, _ = read_plans(spark.createDataFrame([(path, body)], "path string, body string").withColumn(
            "modified_at", F.lit(None).cast("timestamp_ntz")))
        per_layout[path] = single.drop("files").collect()
    assert per_layout["archive"] == per_layout["bare"] == per_layout["sidecar"]
