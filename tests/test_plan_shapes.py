"""Physical plans: filters and columns reach the scan, and the lineage jobs stay on the JVM
without cartesian products."""

import contextlib
import io
import os

import pytest

from lineloom.jobs import archive, lineage, messages, page_views, payroll
from tests.conftest import data_root


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_filter_and_projection_reach_the_scan(spark):
    df = page_views.threshold_filter(spark, os.path.join(data_root(), "sf0.001")).select("domain_code")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(total_response_size), IsNotNull(count_views), GreaterThan(total_response_size,1000)" in text
    assert "ReadSchema: struct<domain_code:string,count_views:int,total_response_size:int>" in text


@pytest.mark.parametrize(
    "job",
    [lineage.column_lineage, lineage.transitive_table_lineage, lineage.cyclic_plans, messages.pair_events,
     messages.run_outcomes, archive.run_envelope, archive.archive_paths, payroll.relation_alias,
     payroll.reporting_chain_depth, page_views.top_domains_by_views],
)
def test_no_cartesian_product_or_python(spark, job):
    text = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
