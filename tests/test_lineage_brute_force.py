"""Column lineage and reachability on random plans, checked against a direct Python walk of
the stated rules. The plans are made up for the test: ids repeat, lists are cut short or
too long, fields go missing, links point nowhere and operations form loops."""

import json
import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from lineloom.plans import graph, lineage
from lineloom.sources.plan_documents import read_plans


def random_plan(rng: random.Random, pid: str) -> dict:
    n_ops = rng.randint(1, 6)
    op_ids = [f"op-{i}" for i in range(n_ops)]
    read_ids = ["r0", "r1"]
    attrs = [f"a{i}" for i in range(8)]
    exprs = [f"e{i}" for i in range(4)]
    targets = op_ids + read_ids + ["ghost"]

    def ref():
        roll = rng.random()
        if roll < 0.45:
            return {"__attrId": rng.choice(attrs)}
        if roll < 0.9:
            return {"__exprId": rng.choice(exprs + ["e9"])}
        return {}

    other = []
    for oid in op_ids + ([rng.choice(op_ids)] if rng.random() < 0.2 else []):
        op = {"id": oid, "name": rng.choice(["Project", "Project", "Filter", "Join", "project"])}
        if rng.random() < 0.9:
            op["childIds"] = rng.sample(targets, rng.randint(0, 2))
        if rng.random() < 0.9:
            op["output"] = [rng.choice(attrs) for _ in range(rng.randint(0, 4))]
        if op["name"] == "Project" and rng.random() < 0.85:
            op["params"] = {"projectList": [ref() for _ in range(rng.randint(0, 4))]}
        other.append(op)
    reads = []
    for rid in read_ids:
        if rng.random() < 0.8:
            read = {"id": rid, "output": rng.sample(attrs, rng.randint(0, 4))}
            if rng.random() < 0.85:
                read["inputSources"] = [f"in/{pid}/{rid}/{k}" for k in range(rng.randint(0, 2))]
            reads.append(read)
    operations = {"write": {"outputSource": f"out/{pid}", "childIds": rng.sample(targets, rng.randint(0, 2))}, "reads": reads}
    if rng.random() < 0.9:
        operations["other"] = other
    plan = {"id": pid, "operations": operations}
    if rng.random() < 0.9:
        plan["attributes"] = [{"id": a, "name": f"{pid}_{a}_{rng.randint(0, 1)}"} for a in rng.sample(attrs, 6)]
    if rng.random() < 0.85:
        plan["expressions"] = {
            "functions": [{"id": e, "childRefs": [ref() for _ in range(rng.randint(0, 3))]} for e in exprs for _ in range(rng.randint(0, 2))]
        }
    return plan


def walk(plan: dict):
    ops = plan["operations"]
    other, reads = ops.get("other") or [], ops.get("reads") or []
    op_ids = {o["id"] for o in other} | {r["id"] for r in reads}
    children = ops["write"].get("childIds") or []
    depth, q = {}, deque()
    for c in children:
        if c in op_ids and c not in depth:
            depth[c] = 1
            q.append(c)
    while q:
        u = q.popleft()
        for o in other:
            if o["id"] == u:
                for c in o.get("childIds") or []:
                    if c in op_ids and c not in depth:
                        depth[c] = depth[u] + 1
                        q.append(c)
    first = {}
    for o in other:
        first.setdefault(o["id"], o)
    names = {a["id"]: a["name"] for a in plan.get("attributes") or []}
    sources = {}
    for r in reads:
        src = (r.get("inputSources") or [None])[0]
        for a in r.get("output") or []:
            sources[a] = src
    expr_attr = {}
    for f in (plan.get("expressions") or {}).get("functions") or []:
        kids = [c["__attrId"] for c in f.get("childRefs") or [] if c.get("__attrId") is not None]
        if kids:
            expr_attr[f["id"]] = kids[-1]
    edges = []
    for oid, d in depth.items():
        o = first.get(oid)
        if o is None or o["name"] != "Project" or "params" not in o or o.get("output") is None:
            continue
        pl, out = o["params"]["projectList"], o["output"]
        for i in range(min(len(pl), len(out))):
            src = pl[i].get("__attrId") if pl[i].get("__attrId") is not None else expr_attr.get(pl[i].get("__exprId"))
            edges.append(((d, oid, i), out[i], src))
    best = {}
    for key, out_attr, src in edges:
        if src != out_attr and (out_attr not in best or key < best[out_attr][0]):
            best[out_attr] = (key, src)
    moved = {e[1] for e in edges}
    c0 = children[0] if children else None
    if c0 in first:
        written = first[c0].get("output")
    else:
        written = next((r.get("output") for r in reads if r["id"] == c0), None)
    rows = {}
    for pos, w in enumerate(written or []):
        cur, seen, computed = w, [w], False
        while cur in best:
            src = best[cur][1]
            if src is None:
                computed = True
                break
            cur = src
            if src in seen:
                break
            seen.append(src)
        if computed:
            rows[pos] = (None, None, names.get(w), "computed")
        elif w in moved and sources.get(cur) is not None:
            rows[pos] = (names.get(cur), sources[cur], names.get(w), "resolved")
        else:
            rows[pos] = (names.get(cur), None, names.get(w), "unresolved")
    return depth, rows


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_random_plans(spark, seed):
    rng = random.Random(seed)
    plans = [random_plan(rng, f"p{i}") for i in range(150)]
    docs = spark.createDataFrame([(p["id"], json.dumps(p)) for p in plans], "path string, body string").withColumn(
        "modified_at", F.lit(None).cast("timestamp_ntz")
    )
    table, _ = read_plans(docs)
    got_rows = {
        (r.plan_id, r.position): (r.from_column, r.input_source, r.to_column, r.status)
        for r in lineage.column_lineage(table).collect()
    }
    got_depth = {(r.plan_id, r.op_id): r.depth for r in graph.upstream_operations(table).collect()}
    want_rows, want_depth = {}, {}
    for p in plans:
        depth, rows = walk(p)
        want_depth.update({(p["id"], k): v for k, v in depth.items()})
        want_rows.update({(p["id"], k): v for k, v in rows.items()})
    assert got_depth == want_depth
    assert got_rows == want_rows
    assert {v[3] for v in want_rows.values()} == {"resolved", "computed", "unresolved"}
