"""Every job with a reference SQL statement returns the same rows as DuckDB does over the
same tables: the smallest tables and the copy with nulls, repeats and repeated keys."""

import os

import pytest

from lineloom.jobs import archive, lineage, messages, page_views, payroll
from lineloom.jobs import archive_reference as A
from lineloom.jobs import lineage_reference as L
from lineloom.jobs import messages_reference as M
from lineloom.jobs import page_views_reference as P
from lineloom.jobs import payroll_reference as Y
from tests.conftest import data_root
from tests.support import assert_same_rows, duck

CASES = {
    "read_plans": (lineage.read_plans, L.READ_PLANS_SQL),
    "attribute_catalog": (lineage.attribute_catalog, L.ATTRIBUTE_CATALOG_SQL),
    "input_columns": (lineage.input_columns, L.INPUT_COLUMNS_SQL),
    "expression_inputs": (lineage.expression_inputs, L.EXPRESSION_INPUTS_SQL),
    "output_columns": (lineage.output_columns, L.OUTPUT_COLUMNS_SQL),
    "upstream_operations": (lineage.upstream_operations, L.UPSTREAM_OPERATIONS_SQL),
    "projection_edges": (lineage.projection_edges, L.PROJECTION_EDGES_SQL),
    "column_lineage": (lineage.column_lineage, L.COLUMN_LINEAGE_SQL),
    "lineage_report": (lineage.lineage_report, L.LINEAGE_REPORT_SQL),
    "column_lineage_dump": (lineage.column_lineage_dump, L.COLUMN_LINEAGE_DUMP_SQL),
    "lineage_status_summary": (lineage.lineage_status_summary, L.LINEAGE_STATUS_SUMMARY_SQL),
    "source_impact": (lineage.source_impact, L.SOURCE_IMPACT_SQL),
    "table_lineage_edges": (lineage.table_lineage_edges, L.TABLE_LINEAGE_EDGES_SQL),
    "transitive_table_lineage": (lineage.transitive_table_lineage, L.TRANSITIVE_TABLE_LINEAGE_SQL),
    "transitive_column_lineage": (lineage.transitive_column_lineage, L.TRANSITIVE_COLUMN_LINEAGE_SQL),
    "operation_name_counts": (lineage.operation_name_counts, L.OPERATION_NAME_COUNTS_SQL),
    "plan_shape_stats": (lineage.plan_shape_stats, L.PLAN_SHAPE_STATS_SQL),
    "orphan_operations": (lineage.orphan_operations, L.ORPHAN_OPERATIONS_SQL),
    "dangling_references": (lineage.dangling_references, L.DANGLING_REFERENCES_SQL),
    "cyclic_plans": (lineage.cyclic_plans, L.CYCLIC_PLANS_SQL),
    "output_schema_drift": (lineage.output_schema_drift, L.OUTPUT_SCHEMA_DRIFT_SQL),
    "source_column_catalog": (lineage.source_column_catalog, L.SOURCE_COLUMN_CATALOG_SQL),
    "plan_file_quarantine": (archive.plan_file_quarantine, A.PLAN_FILE_QUARANTINE_SQL),
    "latest_plan_per_path": (archive.latest_plan_per_path, A.LATEST_PLAN_PER_PATH_SQL),
    "runs_per_day": (archive.runs_per_day, A.RUNS_PER_DAY_SQL),
    "archive_compaction": (archive.archive_compaction, A.ARCHIVE_COMPACTION_SQL),
    "run_envelope": (archive.run_envelope, A.RUN_ENVELOPE_SQL),
    "archive_paths": (archive.archive_paths, A.ARCHIVE_PATHS_SQL),
    "write_archive": (archive.write_archive, A.WRITE_ARCHIVE_SQL),
    "lineage_archive_dispatch": (archive.lineage_archive_dispatch, A.LINEAGE_ARCHIVE_DISPATCH_SQL),
    "write_sidecars": (archive.write_sidecars, A.WRITE_SIDECARS_SQL),
    "sidecar_lineage_dispatch": (archive.sidecar_lineage_dispatch, A.SIDECAR_LINEAGE_DISPATCH_SQL),
    "message_dedup": (messages.message_dedup, M.MESSAGE_DEDUP_SQL),
    "pair_events": (messages.pair_events, M.PAIR_EVENTS_SQL),
    "unpaired_plans": (messages.unpaired_plans, M.UNPAIRED_PLANS_SQL),
    "pairing_rejections_by_app": (messages.pairing_rejections_by_app, M.PAIRING_REJECTIONS_BY_APP_SQL),
    "failed_runs": (messages.failed_runs, M.FAILED_RUNS_SQL),
    "event_duration_stats": (messages.event_duration_stats, M.EVENT_DURATION_STATS_SQL),
    "run_outcomes": (messages.run_outcomes, M.RUN_OUTCOMES_SQL),
    "conflicting_writers": (messages.conflicting_writers, M.CONFLICTING_WRITERS_SQL),
    "group_sum": (payroll.group_sum, Y.GROUP_SUM_SQL),
    "literal_column": (payroll.literal_column, Y.LITERAL_COLUMN_SQL),
    "relation_alias": (payroll.relation_alias, Y.RELATION_ALIAS_SQL),
    "unmatched_department_employees": (payroll.unmatched_department_employees, Y.UNMATCHED_DEPARTMENT_EMPLOYEES_SQL),
    "reporting_chain_depth": (payroll.reporting_chain_depth, Y.REPORTING_CHAIN_DEPTH_SQL),
    "threshold_filter": (page_views.threshold_filter, P.THRESHOLD_FILTER_SQL),
    "project_rename": (page_views.project_rename, P.PROJECT_RENAME_SQL),
    "left_lookup_join": (page_views.left_lookup_join, P.LEFT_LOOKUP_JOIN_SQL),
    "sql_over_views": (page_views.sql_over_views, P.SQL_OVER_VIEWS_SQL),
    "top_domains_by_views": (page_views.top_domains_by_views, P.TOP_DOMAINS_BY_VIEWS_SQL),
    "domain_views_daily": (page_views.domain_views_daily, P.DOMAIN_VIEWS_DAILY_SQL),
    "page_view_dedup": (page_views.page_view_dedup, P.PAGE_VIEW_DEDUP_SQL),
    "lost_lineage_links": (lineage.lost_lineage_links, L.LOST_LINEAGE_LINKS_SQL),
    "write_mode_conflicts": (lineage.write_mode_conflicts, L.WRITE_MODE_CONFLICTS_SQL),
    "archive_coverage": (archive.archive_coverage, A.ARCHIVE_COVERAGE_SQL),
    "lineage_by_application": (lineage.lineage_by_application, L.LINEAGE_BY_APPLICATION_SQL),
    "stale_outputs": (messages.stale_outputs, M.STALE_OUTPUTS_SQL),
    "column_impact": (lineage.column_impact, L.COLUMN_IMPACT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), duck(tables), sql)
