"""Reference SQL (DuckDB dialect) stating what the archive jobs return; tests compare the jobs
with it over the same tables."""

from lineloom.jobs.messages_reference import PAIRING_CTE, PLAN_MESSAGES_CTE

# Plan messages with their application's settings (one registration per application).
_ENVELOPE_CTE = "WITH " + PLAN_MESSAGES_CTE + """,
apps AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id) AS k FROM app_runs) WHERE k = 1),
env AS (
  SELECT pm.application_id, pm.seq, pm.pid AS plan_id, a.dispatcher, a.sidecar_file, pm.received_at, pm.j,
         CASE WHEN a.application_id IS NULL OR a.program_name IS NULL OR trim(a.program_name) = ''
              THEN pm.application_id ELSE a.program_name END AS application,
         strftime(pm.received_at, '%Y-%m-%d %H:%M:%S.')
           || CAST(CAST((epoch_us(pm.received_at) // 1000) % 1000 AS INT) AS VARCHAR) AS timestamp,
         strftime(pm.received_at, '%Y%m%d') AS run_date,
         a.archive_folder || CASE WHEN a.archive_folder LIKE '%/' THEN '' ELSE '/' END
           || replace(a.app_name, ' ', '') || '_' || pm.application_id || '_'
           || strftime(pm.received_at, '%Y_%m_%d_%H_%M_%S_')
           || lpad(CAST((epoch_us(pm.received_at) // 1000) % 1000 AS VARCHAR), 3, '0') || '.json' AS path
  FROM pm LEFT JOIN apps a ON a.application_id = pm.application_id
),
envp AS (
  SELECT *,
         CASE WHEN regexp_matches(path, '^s3[an]?://') THEN regexp_extract(path, '^(s3[an]?://[^/]*)', 1) END AS fs_uri,
         CASE WHEN regexp_matches(path, '^s3[an]?://') THEN regexp_extract(path, '^s3[an]?://[^/]*(.*)$', 1)
              ELSE path END AS fs_path
  FROM env
)
"""

RUN_ENVELOPE_SQL = _ENVELOPE_CTE + """
SELECT application_id, seq, plan_id, application, timestamp, run_date FROM envp
"""

ARCHIVE_PATHS_SQL = _ENVELOPE_CTE + """
SELECT application_id, seq, path, fs_uri, fs_path FROM envp
"""

WRITE_ARCHIVE_SQL = _ENVELOPE_CTE + """
SELECT plan_id, application, application_id, timestamp, run_date, path FROM envp
"""

LINEAGE_ARCHIVE_DISPATCH_SQL = _ENVELOPE_CTE + """
SELECT application_id, seq, plan_id, application, timestamp, run_date, path, fs_uri, fs_path
FROM envp WHERE dispatcher = 'aws'
"""

# Stored documents: parsed bodies, archive elements and the plans each document yields.
DOCUMENTS_CTE = """
docs AS (
  SELECT row_number() OVER () AS doc_id, path, modified_at, body,
         CASE WHEN json_valid(body) THEN json(body) END AS j
  FROM plan_files
),
elems AS (
  SELECT doc_id, path, modified_at, unnest(CAST(j AS JSON[])) AS e FROM docs WHERE json_type(j) = 'ARRAY'
),
found AS (
  SELECT doc_id, path, modified_at, 'archive' AS layout, json_extract(e, '$.lineage') AS p
  FROM elems WHERE json_type(e, '$.lineage.id') = 'VARCHAR'
  UNION ALL
  SELECT doc_id, path, modified_at, 'bare', j FROM docs
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR' AND json_type(j, '$.operations') = 'OBJECT'
  UNION ALL
  SELECT doc_id, path, modified_at, 'sidecar', json_extract(j, '$.executionPlan') FROM docs
  WHERE json_type(j) = 'OBJECT'
    AND NOT coalesce(json_type(j, '$.id') = 'VARCHAR' AND json_type(j, '$.operations') = 'OBJECT', false)
    AND json_type(j, '$.executionPlan.id') = 'VARCHAR'
),
envelopes AS (
  SELECT doc_id, path, json_extract(e, '$.lineage') AS lineage,
         json_extract_string(e, '$.lineage.id') AS plan_id,
         json_extract_string(e, '$.applicationId') AS application_id,
         json_extract_string(e, '$.application') AS application,
         json_extract_string(e, '$.timestamp') AS timestamp,
         json_extract_string(e, '$.runDate') AS run_date
  FROM elems WHERE json_type(e, '$.lineage.id') = 'VARCHAR'
)
"""

PLAN_FILE_QUARANTINE_SQL = "WITH " + DOCUMENTS_CTE + """
SELECT d.path, d.modified_at,
       CASE WHEN d.body IS NULL OR d.body = '' THEN 'missing'
            WHEN d.j IS NULL THEN 'not_json' ELSE 'no_plan' END AS reason
FROM docs d WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.doc_id = d.doc_id)
"""

LATEST_PLAN_PER_PATH_SQL = "WITH " + DOCUMENTS_CTE + """
SELECT path, arg_max(json_extract_string(p, '$.id'), (modified_at, json_extract_string(p, '$.id'))) AS plan_id,
       max(modified_at) AS modified_at, COUNT(*) AS versions
FROM found WHERE layout IN ('bare', 'sidecar') GROUP BY path
"""

_RUNS = "runs AS (SELECT DISTINCT ON (plan_id, application_id, timestamp) * FROM envelopes)"

RUNS_PER_DAY_SQL = "WITH " + DOCUMENTS_CTE + ", " + _RUNS + """
SELECT run_date, application_id, COUNT(*) AS runs, COUNT(DISTINCT plan_id) AS plans FROM runs GROUP BY 1, 2
"""

ARCHIVE_COMPACTION_SQL = "WITH " + DOCUMENTS_CTE + ", " + _RUNS + """
SELECT plan_id, application_id, timestamp, application, run_date FROM runs
"""

APPEND_ARCHIVE_SQL = _ENVELOPE_CTE.replace("WITH ", "WITH " + DOCUMENTS_CTE + ", ", 1) + """
SELECT plan_id, application_id, application, timestamp, run_date, 'existing' AS origin FROM envelopes
UNION ALL
SELECT plan_id, application_id, application, timestamp, run_date, 'new' FROM envp
"""

_SIDECAR_TEMPLATE = PAIRING_CTE + """,
apps AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_id) AS k FROM app_runs) WHERE k = 1
         {app_filter}),
pl AS (
  SELECT application_id, seq, received_at, j, json_extract_string(j, '$.id') AS pid
  FROM (SELECT application_id, seq, received_at, CASE WHEN json_valid(body) THEN json(body) END AS j
        FROM m WHERE kind = 'plan')
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR'
),
writes AS (
  SELECT CASE WHEN json_extract_string(pl.j, '$.operations.write.outputSource') LIKE '%/'
              THEN left(json_extract_string(pl.j, '$.operations.write.outputSource'),
                        length(json_extract_string(pl.j, '$.operations.write.outputSource')) - 1)
              ELSE json_extract_string(pl.j, '$.operations.write.outputSource') END
           || '/' || a.sidecar_file AS path,
         'sidecar' AS kind, pl.pid AS plan_id, p.application_id, p.seq, e.received_at
  FROM pairs p
  JOIN ev e ON e.application_id = p.application_id AND e.seq = p.seq
  JOIN pl ON pl.application_id = p.application_id AND pl.seq = p.plan_seq
  JOIN apps a ON a.application_id = p.application_id
  WHERE p.status = 'paired'
  UNION ALL
  SELECT a.sidecar_file, 'bare', pl.pid, pl.application_id, pl.seq, pl.received_at
  FROM pl JOIN apps a ON a.application_id = pl.application_id
)
SELECT path, arg_max(kind, (received_at, application_id, seq)) AS kind,
       arg_max(plan_id, (received_at, application_id, seq)) AS plan_id,
       arg_max(application_id, (received_at, application_id, seq)) AS application_id,
       arg_max(seq, (received_at, application_id, seq)) AS seq
FROM writes WHERE path IS NOT NULL GROUP BY path
"""

WRITE_SIDECARS_SQL = _SIDECAR_TEMPLATE.format(app_filter="")
SIDECAR_LINEAGE_DISPATCH_SQL = _SIDECAR_TEMPLATE.format(app_filter="AND dispatcher = 's3'")

ARCHIVE_COVERAGE_SQL = _ENVELOPE_CTE.replace("WITH ", "WITH " + DOCUMENTS_CTE + ", ", 1) + """,
stored AS (SELECT DISTINCT json_extract_string(p, '$.id') AS plan_id FROM found),
sent AS (
  SELECT DISTINCT pm.application_id, pm.pid AS plan_id FROM pm
  JOIN apps a ON a.application_id = pm.application_id WHERE a.dispatcher = 'aws'
)
SELECT s.application_id, COUNT(*) AS sent, COUNT(t.plan_id) AS stored, COUNT(*) - COUNT(t.plan_id) AS missing
FROM sent s LEFT JOIN stored t ON t.plan_id = s.plan_id GROUP BY s.application_id
"""
