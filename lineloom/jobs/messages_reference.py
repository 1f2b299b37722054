"""Reference SQL (DuckDB dialect) stating what the listener-message jobs return; tests
compare the jobs with it over the same tables.

Pairing is stated here as the state machine itself: a recursive walk through each
application's messages in ``seq`` order that carries the pending plan from row to row.
"""

MESSAGE_DEDUP_SQL = "SELECT DISTINCT * FROM listener_messages"

PAIRING_CTE = """
WITH RECURSIVE m AS (
  SELECT application_id, seq, kind, plan_id, received_at, body,
         row_number() OVER (PARTITION BY application_id ORDER BY seq) AS rn
  FROM (SELECT DISTINCT * FROM listener_messages)
),
walk(application_id, rn, seq, kind, plan_id, pending, pending_seq, status, plan_seq) AS (
  SELECT application_id, rn, seq, kind, plan_id,
         CASE WHEN kind = 'plan' THEN plan_id END,
         CASE WHEN kind = 'plan' THEN seq END,
         CASE WHEN kind = 'event' THEN 'rejected' END,
         CAST(NULL AS BIGINT)
  FROM m WHERE rn = 1
  UNION ALL
  SELECT n.application_id, n.rn, n.seq, n.kind, n.plan_id,
         CASE WHEN n.kind = 'plan' THEN n.plan_id
              WHEN n.plan_id = w.pending THEN NULL ELSE w.pending END,
         CASE WHEN n.kind = 'plan' THEN n.seq
              WHEN n.plan_id = w.pending THEN NULL ELSE w.pending_seq END,
         CASE WHEN n.kind = 'event' THEN
              CASE WHEN n.plan_id = w.pending THEN 'paired' ELSE 'rejected' END END,
         CASE WHEN n.kind = 'event' AND n.plan_id = w.pending THEN w.pending_seq END
  FROM walk w JOIN m n ON n.application_id = w.application_id AND n.rn = w.rn + 1
),
pairs AS (SELECT application_id, seq, plan_id, plan_seq, status FROM walk WHERE kind = 'event'),
ev AS (
  SELECT application_id, seq, plan_id, received_at,
         CASE WHEN json_valid(body) THEN json(body) END AS j
  FROM m WHERE kind = 'event'
),
evf AS (
  SELECT application_id, seq, plan_id, received_at,
         json_type(j) = 'OBJECT' AS ok,
         CASE WHEN json_type(j, '$.error') = 'VARCHAR' THEN json_extract_string(j, '$.error') END AS error,
         CASE WHEN json_type(j, '$.durationNs') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.durationNs') AS BIGINT)
              WHEN json_type(j, '$.durationNs') = 'DOUBLE'
                   AND TRY_CAST(json_extract_string(j, '$.durationNs') AS DOUBLE)
                       = floor(TRY_CAST(json_extract_string(j, '$.durationNs') AS DOUBLE))
                THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.durationNs') AS DOUBLE) AS BIGINT) END AS duration_ns,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT)
              WHEN json_type(j, '$.timestamp') = 'DOUBLE'
                   AND TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)
                       = floor(TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE))
                THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE) AS BIGINT) END AS event_ms
  FROM ev
)
"""

PAIR_EVENTS_SQL = PAIRING_CTE + "SELECT * FROM pairs"

UNPAIRED_PLANS_SQL = PAIRING_CTE + """
SELECT m.application_id, m.seq, m.plan_id FROM m
WHERE m.kind = 'plan' AND NOT EXISTS (
  SELECT 1 FROM pairs p WHERE p.status = 'paired' AND p.application_id = m.application_id AND p.plan_seq = m.seq)
"""

PAIRING_REJECTIONS_BY_APP_SQL = PAIRING_CTE + """
SELECT application_id, COUNT(*) AS events, count_if(status = 'paired') AS paired,
       count_if(status = 'rejected') AS rejected
FROM pairs GROUP BY application_id
"""

FAILED_RUNS_SQL = PAIRING_CTE + """
SELECT application_id, seq, plan_id, error, event_ms FROM evf WHERE ok AND error IS NOT NULL
"""

EVENT_DURATION_STATS_SQL = PAIRING_CTE + """
SELECT application_id, COUNT(*) AS events, min(duration_ns) AS min_ns, max(duration_ns) AS max_ns,
       avg(duration_ns) AS avg_ns, count(error) AS failed
FROM evf WHERE ok AND duration_ns IS NOT NULL GROUP BY application_id
"""

RUN_OUTCOMES_SQL = PAIRING_CTE + """
SELECT m.application_id, m.seq, m.plan_id,
       CASE WHEN p.seq IS NULL THEN 'unpaired'
            WHEN e.ok AND e.error IS NOT NULL THEN 'failed' ELSE 'succeeded' END AS outcome,
       CASE WHEN p.seq IS NOT NULL THEN e.duration_ns END AS duration_ns
FROM m
LEFT JOIN pairs p ON p.status = 'paired' AND p.application_id = m.application_id AND p.plan_seq = m.seq
LEFT JOIN evf e ON e.application_id = p.application_id AND e.seq = p.seq
WHERE m.kind = 'plan'
"""

PLAN_MESSAGES_CTE = """
pm AS (
  SELECT application_id, seq, received_at, j, json_extract_string(j, '$.id') AS pid
  FROM (SELECT application_id, seq, received_at, CASE WHEN json_valid(body) THEN json(body) END AS j
        FROM (SELECT DISTINCT * FROM listener_messages) WHERE kind = 'plan')
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR'
)
"""

CONFLICTING_WRITERS_SQL = "WITH " + PLAN_MESSAGES_CTE + """
SELECT json_extract_string(j, '$.operations.write.outputSource') AS output_source,
       COUNT(DISTINCT application_id) AS applications, COUNT(DISTINCT pid) AS plans
FROM pm WHERE json_extract_string(j, '$.operations.write.outputSource') IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT application_id) >= 2
"""

STALE_OUTPUTS_SQL = PAIRING_CTE + """,
outcomes AS (""" + RUN_OUTCOMES_SQL.replace(PAIRING_CTE, "") + """),
targets AS (
  SELECT application_id, seq, received_at, json_extract_string(j, '$.operations.write.outputSource') AS output_source
  FROM (SELECT application_id, seq, received_at, CASE WHEN json_valid(body) THEN json(body) END AS j FROM m WHERE kind = 'plan')
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR'
),
runs AS (
  SELECT t.output_source, t.application_id, t.seq, o.plan_id, o.outcome, t.received_at,
         row_number() OVER (PARTITION BY t.output_source ORDER BY t.received_at DESC, t.application_id DESC, t.seq DESC) AS k
  FROM targets t JOIN outcomes o ON o.application_id = t.application_id AND o.seq = t.seq
  WHERE t.output_source IS NOT NULL
)
SELECT output_source, application_id, seq, plan_id, outcome, received_at FROM runs
WHERE k = 1 AND outcome IN ('failed', 'unpaired')
"""
