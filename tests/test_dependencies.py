"""Input columns through nested expressions, against a plain search on random made-up plans."""

import json
import random

import pytest

from lineloom.jobs import lineage
from tests.test_lineage_brute_force import random_plan, walk


def plain_dependencies(plan: dict) -> set[tuple]:
    ops = plan["operations"]
    other, reads = ops.get("other") or [], ops["reads"]
    depth, _ = walk(plan)
    first, behind = {}, {}
    for o in other:
        first.setdefault(o["id"], o)
    as_nodes = lambda ref: [("a", ref["__attrId"])] if "__attrId" in ref else [("e", ref["__exprId"])] if "__exprId" in ref else []
    for op_id in depth:
        op = first.get(op_id, {})
        if op.get("name") == "Project":
            for ref, out in zip(op.get("params", {}).get("projectList", []), op.get("output") or []):
                behind.setdefault(("a", out), []).extend(as_nodes(ref))
    for f in plan.get("expressions", {}).get("functions", []):
        behind.setdefault(("e", f["id"]), []).extend(n for ref in f["childRefs"] for n in as_nodes(ref))
    names = {a["id"]: a["name"] for a in plan.get("attributes") or []}
    sources = {a: (r.get("inputSources") or [None])[0] for r in reads for a in r["output"]}
    child = (ops["write"]["childIds"] or [None])[0]
    written = first[child].get("output") if child in first else next((r["output"] for r in reads if r["id"] == child), None)
    rows = set()
    for position, w in enumerate(written or []):
        seen, front = {("a", w)}, [("a", w)]
        while front:
            for node in behind.get(front.pop(), []):
                if node not in seen:
                    seen.add(node)
                    front.append(node)
        found = {(names.get(i), sources[i]) for kind, i in seen if kind == "a" and i in sources} or {(None, None)}
        rows |= {(plan["id"], position, *pair, names.get(w), ops["write"]["outputSource"]) for pair in found}
    return rows


def dependencies(spark, folder, plans):
    docs = [(f"f/{p['id']}", json.dumps(p)) for p in plans]
    table = spark.createDataFrame(docs, "path string, body string").selectExpr("*", "timestamp_ntz'2026-01-01' AS modified_at")
    table.write.parquet(f"{folder}/plan_files.parquet")
    return [tuple(r) for r in lineage.column_dependencies(spark, str(folder)).collect()]


@pytest.mark.parametrize("seed", [21, 22])
def test_random_plans(spark, tmp_path, seed):
    pick = random.Random(seed)
    plans = [random_plan(pick, f"p{i}") for i in range(200)]
    found = dependencies(spark, tmp_path, plans)
    assert set(found) == set().union(*map(plain_dependencies, plans)) and len(found) == len(set(found))


def test_a_nested_sum_lists_all_its_columns(spark, tmp_path):
    # Made-up plan: total = (a + (b + c)), from two files; the inner sum also refers to the outer one.
    refs = lambda *ids: [{"__attrId" if i.startswith("x") else "__exprId": i} for i in ids]
    plan = {
        "id": "p",
        "operations": {
            "write": {"outputSource": "out", "childIds": ["o"]},
            "reads": [{"id": "r1", "output": ["xa", "xb"], "inputSources": ["f1"]}, {"id": "r2", "output": ["xc"], "inputSources": ["f2"]}],
            "other": [{"id": "o", "name": "Project", "childIds": ["r1", "r2"], "output": ["xt", "xn"], "params": {"projectList": refs("outer", "none")}}],
        },
        "attributes": [{"id": f"x{c}", "name": c} for c in "abctn"],
        "expressions": {"functions": [{"id": "outer", "childRefs": refs("xa", "inner")}, {"id": "inner", "childRefs": refs("xb", "xc", "outer")}]},
    }
    expected = {("p", 0, c, f, "t", "out") for c, f in (("a", "f1"), ("b", "f1"), ("c", "f2"))} | {("p", 1, None, None, "n", "out")}
    assert set(dependencies(spark, tmp_path, [plan])) == expected


def test_personal_data_is_followed_through_jobs(spark, tmp_path):
    # Made-up plans, each copying or combining columns of a file into the next one.
    def job(name, source, target, columns):
        ids = [f"i{k}" for k in range(len(columns))]
        return {
            "id": name,
            "operations": {
                "write": {"outputSource": target, "childIds": ["o"]},
                "reads": [{"id": "r", "output": ids, "inputSources": [source]}],
                "other": [{"id": "o", "name": "Project", "childIds": ["r"], "output": ["w"], "params": {"projectList": [{"__exprId": "e"}]}}],
            },
            "attributes": [{"id": i, "name": c} for i, c in zip(ids, columns)] + [{"id": "w", "name": target + "_out"}],
            "expressions": {"functions": [{"id": "e", "childRefs": [{"__attrId": i} for i in ids]}]},
        }

    plans = [job("1", "raw", "x", ["CUSTOMER_id", "n"]), job("2", "x", "y", ["x_out"]), job("3", "y", "x", ["y_out"]), job("4", "raw", "z", ["n"])]
    dependencies(spark, tmp_path, plans)
    assert {tuple(r) for r in lineage.personal_data_trace(spark, str(tmp_path)).collect()} == {("x", "x_out", 1), ("y", "y_out", 2)}
