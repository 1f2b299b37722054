"""Jobs that follow data from run to run, against a plain walk over random made-up runs with
equal times, redelivered messages, long append chains and runs that read what they overwrite."""

import datetime as dt
import json
import random

import pytest

from lineloom.jobs import runs


def random_messages(seed: int, n: int = 260) -> list[tuple]:
    pick = random.Random(seed)
    sources = [f"s{i}" for i in range(7)]
    start, seq, rows = dt.datetime(2026, 1, 1), {}, []
    for i in range(n):
        app = pick.choice(["a", "a", "a", "b", "é", "B"])
        at = start + dt.timedelta(minutes=i // 4 - (30 if pick.random() < 0.05 else 0))
        # Sequence numbers may leave gaps.
        seq[app] = seq.get(app, 0) + pick.choice([1, 1, 1, 3])
        write = {"outputSource": "busy" if pick.random() < 0.4 else pick.choice([*sources, None]), "append": pick.choice([True, True, False, None])}
        attributes = [{"id": f"x{k}", "name": pick.choice(["c1", "C1", "c2", "c3", None])} for k in range(4)]
        reads = [{"id": f"r{k}", "output": ["x0"], "inputSources": pick.choices([*sources, "busy", "outside", None], k=pick.randint(0, 2))} for k in range(pick.randint(0, 2))]
        output = pick.choices(["x0", "x1", "x2", "x3", "lost"], k=pick.randint(0, 3))
        write["childIds"] = ["o1"]
        plan = {"id": f"p{i}", "operations": {"write": write, "reads": reads, "other": [{"id": "o1", "name": "Filter", "output": output}]}, "attributes": attributes}
        body = json.dumps(plan) if pick.random() > 0.04 else pick.choice([None, "{", "[]", '{"id": 3}'])
        rows.append((app, seq[app], "plan", f"p{i}", body, at))
        if pick.random() < 0.8:
            seq[app] += 1
            event = {"planId": f"p{i}", "durationNs": pick.randint(1, 9), "error": "lost disk" if pick.random() < 0.02 else None}
            rows.append((app, seq[app], "event", f"p{i}" if pick.random() < 0.9 else "other", json.dumps(event), at))
    rows += pick.choices(rows, k=20)
    pick.shuffle(rows)
    return rows


def plain_runs(rows: list[tuple]) -> list[dict]:
    """Runs in order, with outcomes from a walk over each application's messages."""
    found, pending = {}, {}
    for app, seq, kind, plan_id, body, at in sorted(set(rows), key=lambda r: (r[0], r[1])):
        if kind == "plan":
            pending[app] = (seq, plan_id)
            found[app, seq] = {"id": (app, seq), "plan_id": plan_id, "at": at, "body": body, "outcome": "unpaired", "ns": None}
        elif app in pending and pending[app] and pending[app][1] == plan_id:
            event = json.loads(body)
            found[app, pending[app][0]] |= {"outcome": "failed" if event["error"] else "succeeded", "ns": event["durationNs"]}
            pending[app] = None
    kept = []
    for run in found.values():
        try:
            plan = json.loads(run["body"] or "")
        except ValueError:
            continue
        if not isinstance(plan, dict) or not isinstance(plan.get("id"), str):
            continue
        write, names = plan["operations"]["write"], {a["id"]: a["name"] for a in plan["attributes"]}
        run["out"], run["appends"] = write["outputSource"], write["append"] is True
        run["sources"] = {s for r in plan["operations"]["reads"] for s in r["inputSources"] if s}
        run["columns"] = {names.get(a) for a in plan["operations"]["other"][0]["output"]} - {None}
        kept.append(run)
    return sorted(kept, key=lambda r: (r["at"], r["id"][0].encode(), r["id"][1]))


@pytest.fixture(scope="module", params=[1, 2])
def case(request, spark, tmp_path_factory):
    rows, folder = random_messages(request.param), str(tmp_path_factory.mktemp("runs"))
    schema = "application_id string, seq long, kind string, plan_id string, body string, received_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/listener_messages.parquet")
    return folder, plain_runs(rows)


def test_provenance(spark, case):
    folder, ordered = case
    last, expected = {}, set()
    for run in ordered:
        for s in run["sources"]:
            writer = last.get(s)
            expected.add((*run["id"], s, *(writer["id"] if writer else (None, None)), writer and writer["outcome"]))
        last[run["out"]] = run
    found = runs.run_provenance(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_suspicion(spark, case):
    folder, ordered = case
    last, expected = {}, set()
    for run in ordered:
        read = run["sources"] | ({run["out"]} if run["appends"] and run["out"] else set())
        hops = [last[s]["hops"] + 1 for s in read if s in last and last[s]["hops"] is not None]
        run["hops"] = 0 if run["outcome"] == "failed" else min(hops, default=None)
        if run["hops"] is not None:
            expected.add((*run["id"], run["plan_id"], run["out"], run["hops"]))
        if run["out"]:
            last[run["out"]] = run
    found = runs.suspect_runs(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert max(r.hops for r in found) > 3


def test_unread_outputs(spark, case):
    folder, ordered = case
    totals = {}
    for i, run in enumerate(ordered):
        if run["out"] is None:
            continue
        read = False
        for later in ordered[i + 1 :]:
            read = read or run["out"] in later["sources"]
            if read or (later["out"] == run["out"] and not later["appends"]):
                break
        total = totals.setdefault(run["out"], [0, 0, None])
        total[0] += 1
        if not read:
            total[1] += 1
            total[2] = total[2] if run["ns"] is None else (total[2] or 0) + run["ns"]
    assert {tuple(r) for r in runs.unread_outputs(spark, folder).collect()} == {(k, *v) for k, v in totals.items()}


def test_output_changes(spark, case):
    folder, ordered = case
    last, expected = {}, set()
    for run in ordered:
        before = last.get(run["out"])
        if before and run["out"]:
            for kind, now, old in (("column", run["columns"], before["columns"]), ("input", run["sources"], before["sources"])):
                expected |= {(*run["id"], run["out"], f"{kind}_added", x) for x in now - old}
                expected |= {(*run["id"], run["out"], f"{kind}_removed", x) for x in old - now}
        last[run["out"]] = run
    found = runs.output_change_log(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_data_dictionary(spark, case):
    folder, ordered = case
    schema = (
        "application_id string, app_name string, program_name string, archive_folder string, sidecar_file string, dispatcher string"
    )
    apps = [("a", "A", "label", "/x", "f", "aws"), ("b", "B", " ", "/x", "f", "aws")]
    spark.createDataFrame(apps, schema).write.mode("overwrite").parquet(f"{folder}/app_runs.parquet")
    last, expected = {r["out"]: r for r in ordered if r["out"] and r["outcome"] == "succeeded"}, set()
    for out, run in last.items():
        plan = json.loads(run["body"])
        names = {a["id"]: a["name"] for a in plan["attributes"]}
        sources = {i: (r["inputSources"] or [None])[0] for r in plan["operations"]["reads"] for i in r["output"]}
        app = run["id"][0]
        for position, i in enumerate(plan["operations"]["other"][0]["output"]):
            behind = (names.get(i), sources[i]) if i in sources else (None, None)
            expected.add((out, position, names.get(i), *behind, {"a": "label"}.get(app, app), app, run["at"]))
    found = runs.data_dictionary(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_a_failure_spreads_until_an_overwrite(spark):
    # Made-up runs: fail, append, read and write elsewhere, overwrite, append.
    at = dt.datetime(2026, 1, 1)
    rows = [
        ("a", 1, "x", False, [], "failed"),
        ("a", 2, "x", True, [], "succeeded"),
        ("a", 3, "y", False, ["x"], "succeeded"),
        ("a", 4, "x", False, [], "unpaired"),
        ("a", 5, "x", True, [], "succeeded"),
        ("a", 6, None, True, ["y"], "succeeded"),
    ]
    table = spark.createDataFrame(
        [(a, s, at + dt.timedelta(hours=s), out, appends, sources, outcome) for a, s, out, appends, sources, outcome in rows],
        "application_id string, seq long, received_at timestamp_ntz, output_source string, appends boolean, sources array<string>, outcome string",
    )
    assert {(r.seq, r.hops) for r in runs.suspicion(table).collect()} == {(1, 0), (2, 1), (3, 2), (6, 3)}
    assert runs.suspicion(table.where("outcome != 'failed'")).collect() == []
