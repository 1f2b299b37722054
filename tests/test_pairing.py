"""Event pairing: the stated cases, and random message sequences checked against a direct
run of the state machine."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lineloom.operators.pairing import pair_events

SCHEMA = "application_id string, seq bigint, kind string, plan_id string"


def brute_force(messages):
    """Walk each application's messages in seq order, holding one pending plan."""
    out = {}
    by_app = {}
    for app, seq, kind, plan in set(messages):
        by_app.setdefault(app, {})[seq] = (kind, plan)
    for app, msgs in by_app.items():
        pending = None
        for seq in sorted(msgs):
            kind, plan = msgs[seq]
            if kind == "plan":
                pending = (plan, seq)
            elif pending is not None and plan is not None and plan == pending[0]:
                out[(app, seq)] = (plan, pending[1], "paired")
                pending = None
            else:
                out[(app, seq)] = (plan, None, "rejected")
    return out


def run(spark, messages, range_size=4096):
    df = spark.createDataFrame(messages, SCHEMA)
    return {(r.application_id, r.seq): (r.plan_id, r.plan_seq, r.status) for r in pair_events(df, range_size).collect()}


def test_stated_cases(spark):
    msgs = [
        ("a1", 1, "plan", "P1"), ("a1", 2, "event", "P1"), ("a1", 3, "event", "P1"), ("a1", 4, "plan", "P2"),
        ("a1", 5, "plan", "P4"), ("a1", 6, "event", "P2"), ("a1", 7, "event", "P4"), ("a2", 1, "event", "P4"),
        ("a1", 7, "event", "P4"),  # a redelivery
    ]
    assert run(spark, msgs) == {
        ("a1", 2): ("P1", 1, "paired"),
        ("a1", 3): ("P1", None, "rejected"),
        ("a1", 6): ("P2", None, "rejected"),
        ("a1", 7): ("P4", 5, "paired"),
        ("a2", 1): ("P4", None, "rejected"),
    }


message = st.tuples(
    st.sampled_from(["x", "y"]),
    st.integers(min_value=1, max_value=40),
    st.sampled_from(["plan", "event"]),
    st.sampled_from(["p1", "p2", "p3", None]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(message, min_size=1, max_size=60))
def test_matches_state_machine(spark, msgs):
    # Keys must identify a message, as redeliveries are exact copies.
    first = {}
    for m in msgs:
        first.setdefault((m[0], m[1]), m)
    distinct = list(first.values())
    copies = distinct + random.Random(0).sample(distinct, k=min(3, len(distinct)))
    assert run(spark, copies, range_size=4) == brute_force(distinct)


@pytest.mark.parametrize("range_size", [1, 3, 4096])
def test_pending_plan_crosses_ranges(spark, range_size):
    msgs = [("a", 1, "plan", "p"), ("a", 2, "event", "q")] + [("a", s, "event", "q") for s in range(3, 12)]
    msgs.append(("a", 12, "event", "p"))
    got = run(spark, msgs, range_size)
    assert got[("a", 12)] == ("p", 1, "paired")
    assert all(v[2] == "rejected" for k, v in got.items() if k != ("a", 12))


def test_busy_application_is_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from lineloom.operators.pairing import ranged_messages

    # Made-up messages: one application sends 2000 of 2010 messages.
    rows = [("hot", s, "plan" if s % 5 == 1 else "event", f"p{s // 5}") for s in range(1, 2001)]
    rows += [(f"app{i}", 1, "plan", "q") for i in range(10)]
    ranged = ranged_messages(spark.createDataFrame(rows, SCHEMA), range_size=100)
    # Tiny inputs are merged into one partition by adaptive execution; look at the partitioning.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        tagged = ranged.withColumn("task", F.spark_partition_id())
        per_task = tagged.where(F.col("application_id") == "hot").groupBy("task").count().collect()
    finally:
        spark.conf.set(key, before)
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 2000
    assert run(spark, rows, range_size=100) == brute_force(rows)
