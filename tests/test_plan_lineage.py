"""Column lineage and plan graphs on hand-written plans that reuse ids across plans."""

import json
import os

import pytest
from pyspark.sql import functions as F

from lineloom.plans import catalog, graph, lineage
from lineloom.sources.plan_documents import read_plans

HERE = os.path.dirname(__file__)


@pytest.fixture(scope="module")
def sample_plans(spark):
    with open(os.path.join(HERE, "data", "sample_plans.jsonl"), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    docs = spark.createDataFrame([(f"doc-{i}", line) for i, line in enumerate(lines)], "path string, body string")
    plans, rejected = read_plans(docs.withColumn("modified_at", F.lit(None).cast("timestamp_ntz")))
    assert rejected.count() == 0
    return plans


EXPECTED = {
    ("P1", 0): ("count_views", "in/views", "count", "resolved"),
    ("P1", 1): ("d_name", "in/domain", "domain", "resolved"),
    ("P1", 2): ("d_code", "in/domain", "d_code", "resolved"),
    ("P2", 0): ("dept_name", "in/dept", "dept_name", "resolved"),
    ("P2", 1): ("total_sal", None, "total_sal", "unresolved"),
    ("P3", 0): ("domain_code", None, "domain_code", "unresolved"),
    ("P4", 0): ("a", "in/first", "x", "resolved"),
    ("P4", 1): ("a", "in/first", "y", "resolved"),
    ("P4", 2): (None, None, "k", "computed"),
    ("P4", 3): (None, None, "s", "computed"),
    ("P5", 0): ("dept_name", None, "dept_name", "unresolved"),
}


def test_column_lineage_rows(sample_plans):
    got = {
        (r.plan_id, r.position): (r.from_column, r.input_source, r.to_column, r.status)
        for r in lineage.column_lineage(sample_plans).collect()
    }
    assert got == EXPECTED


def test_one_row_per_written_column(sample_plans):
    written = catalog.output_columns(sample_plans).count()
    assert lineage.column_lineage(sample_plans).count() == written


def test_upstream_depths(sample_plans):
    rows = graph.upstream_operations(sample_plans).where("plan_id in ('P1', 'P4')").collect()
    depths = {(r.plan_id, r.op_id): r.depth for r in rows}
    assert depths == {
        ("P1", "op-1"): 1, ("P1", "op-2"): 2, ("P1", "op-3"): 3, ("P1", "op-6"): 3,
        ("P1", "op-4"): 4, ("P1", "op-5"): 5, ("P4", "op-1"): 1, ("P4", "op-2"): 2,
    }


def test_expression_input_of_sum(sample_plans):
    rows = catalog.expression_inputs(sample_plans).where("plan_id = 'P4' AND expr_id = 'expr-3'").collect()
    assert [r.attr_id for r in rows] == ["attr-1"]


def test_unreachable_projection_is_an_orphan(sample_plans):
    rows = graph.orphan_operations(sample_plans).collect()
    assert [(r.plan_id, r.op_id) for r in rows] == [("P4", "op-9")]


def test_report_lines(sample_plans):
    lines = {(r.plan_id, r.position): r.line for r in lineage.report_lines(lineage.column_lineage(sample_plans)).collect()}
    assert lines[("P1", 0)] == "count_views,in/views,count,out/views"
    assert lines[("P4", 2)] == "-1,-1,k,out/edge/"


def test_report_quotes_fields(spark):
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', "line\nbreak", None)], "from_column string, input_source string, to_column string, output_source string"
    )
    (line,) = [r.line for r in lineage.report_lines(df).collect()]
    assert line == '"a,b","say ""hi""","line\nbreak",-1'


def _plan(pid, other, write_child="op-1"):
    return json.dumps(
        {
            "id": pid,
            "operations": {
                "write": {"outputSource": "out", "childIds": [write_child]},
                "reads": [{"id": "r", "inputSources": ["in"], "output": ["a0"]}],
                "other": other,
            },
            "attributes": [{"id": "a0", "name": "c"}],
        }
    )


def test_cycles_end_and_are_counted(spark):
    # Made-up plans: op-1 -> op-2 -> op-3 -> op-2 is a loop; a second plan is a plain chain.
    looped = _plan("L", [
        {"id": "op-1", "name": "Filter", "childIds": ["op-2"], "output": ["a0"]},
        {"id": "op-2", "name": "Filter", "childIds": ["op-3"], "output": ["a0"]},
        {"id": "op-3", "name": "Filter", "childIds": ["op-2", "r", "nowhere"], "output": ["a0"]},
    ])
    chain = _plan("C", [{"id": "op-1", "name": "Filter", "childIds": ["r"], "output": ["a0"]}])
    docs = spark.createDataFrame([("x", looped), ("y", chain)], "path string, body string").withColumn(
        "modified_at", F.lit(None).cast("timestamp_ntz")
    )
    plans, _ = read_plans(docs)
    assert {(r.plan_id, r.cycle_ops) for r in graph.cyclic_plans(plans).collect()} == {("L", 2)}
    ups = {(r.plan_id, r.op_id): r.depth for r in graph.upstream_operations(plans).collect()}
    assert ups[("L", "op-3")] == 3 and ups[("L", "r")] == 4 and ups[("C", "r")] == 2
    dangling = {(r.plan_id, r.parent_id, r.child_id) for r in graph.dangling_references(plans).collect()}
    assert dangling == {("L", "op-3", "nowhere")}


def test_rename_chain_resolves_to_first_column(spark):
    # Made-up plan: three stacked renames of one read column.
    other = [
        {
            "id": f"op-{i}", "name": "Project", "childIds": [f"op-{i + 1}" if i < 3 else "r"],
            "output": [f"a{4 - i}"], "params": {"projectList": [{"__attrId": f"a{3 - i}"}]},
        }
        for i in (1, 2, 3)
    ]
    body = json.loads(_plan("R", other))
    body["attributes"] = [{"id": f"a{i}", "name": f"n{i}"} for i in range(4)]
    docs = spark.createDataFrame([("x", json.dumps(body))], "path string, body string").withColumn(
        "modified_at", F.lit(None).cast("timestamp_ntz")
    )
    plans, _ = read_plans(docs)
    (row,) = lineage.column_lineage(plans).collect()
    assert (row.from_column, row.input_source, row.to_column, row.status) == ("n0", "in", "n3", "resolved")
