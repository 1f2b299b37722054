"""Reference SQL (DuckDB dialect) stating what the lineage jobs return; tests compare the
jobs with it over the same tables.

The plan JSON is parsed by DuckDB, reachability and the column walk are recursive CTEs.
"""

from lineloom.jobs.archive_reference import DOCUMENTS_CTE

# Plans (one per id) and their parts, each with its list position.
PLAN_PARTS_CTE = "WITH RECURSIVE " + DOCUMENTS_CTE + """,
plans AS (
  SELECT pid, any_value(p) AS p, COUNT(DISTINCT doc_id) AS files
  FROM (SELECT doc_id, p, json_extract_string(p, '$.id') AS pid FROM found) GROUP BY pid
),
oth AS (
  SELECT pid, i AS pos, json_extract_string(o, '$.id') AS op_id, json_extract_string(o, '$.name') AS name, o
  FROM (SELECT pid, unnest(l) AS o, generate_subscripts(l, 1) AS i
        FROM (SELECT pid, TRY_CAST(json_extract(p, '$.operations.other') AS JSON[]) AS l FROM plans))
),
rds AS (
  SELECT pid, i AS pos, json_extract_string(r, '$.id') AS op_id, r
  FROM (SELECT pid, unnest(l) AS r, generate_subscripts(l, 1) AS i
        FROM (SELECT pid, TRY_CAST(json_extract(p, '$.operations.reads') AS JSON[]) AS l FROM plans))
),
attrs AS (
  SELECT pid, i AS pos, json_extract_string(a, '$.id') AS attr_id, json_extract_string(a, '$.name') AS attr_name
  FROM (SELECT pid, unnest(l) AS a, generate_subscripts(l, 1) AS i
        FROM (SELECT pid, TRY_CAST(json_extract(p, '$.attributes') AS JSON[]) AS l FROM plans))
),
fns AS (
  SELECT pid, i AS pos, json_extract_string(f, '$.id') AS expr_id, f
  FROM (SELECT pid, unnest(l) AS f, generate_subscripts(l, 1) AS i
        FROM (SELECT pid, TRY_CAST(json_extract(p, '$.expressions.functions') AS JSON[]) AS l FROM plans))
),
catalog AS (
  SELECT pid, attr_id, attr_name FROM (
    SELECT *, row_number() OVER (PARTITION BY pid, attr_id ORDER BY pos DESC) AS k FROM attrs WHERE attr_id IS NOT NULL)
  WHERE k = 1
),
read_cols AS (
  SELECT pid, pos, json_extract_string(r, '$.inputSources[0]') AS input_source,
         unnest(TRY_CAST(json_extract(r, '$.output') AS VARCHAR[])) AS attr_id
  FROM rds
),
sources AS (
  SELECT pid, attr_id, input_source FROM (
    SELECT *, row_number() OVER (PARTITION BY pid, attr_id ORDER BY pos DESC) AS k FROM read_cols WHERE attr_id IS NOT NULL)
  WHERE k = 1
),
fn_refs AS (
  SELECT pid, pos, expr_id, r, ri
  FROM (SELECT pid, pos, expr_id, unnest(l) AS r, generate_subscripts(l, 1) AS ri
        FROM (SELECT pid, pos, expr_id, TRY_CAST(json_extract(f, '$.childRefs') AS JSON[]) AS l FROM fns))
),
fn_attr AS (
  SELECT pid, pos, expr_id, arg_max(json_extract_string(r, '$.__attrId'), ri) AS attr_id
  FROM fn_refs WHERE json_extract_string(r, '$.__attrId') IS NOT NULL AND expr_id IS NOT NULL
  GROUP BY pid, pos, expr_id
),
expr_inputs AS (
  SELECT pid, expr_id, attr_id FROM (
    SELECT *, row_number() OVER (PARTITION BY pid, expr_id ORDER BY pos DESC) AS k FROM fn_attr)
  WHERE k = 1
),
first_other AS (SELECT pid, op_id, arg_min(o, pos) AS o FROM oth WHERE op_id IS NOT NULL GROUP BY pid, op_id),
first_read AS (SELECT pid, op_id, arg_min(r, pos) AS r FROM rds WHERE op_id IS NOT NULL GROUP BY pid, op_id),
wt AS (
  SELECT pl.pid, json_extract_string(pl.p, '$.operations.write.outputSource') AS os,
         CASE WHEN fo.op_id IS NOT NULL THEN json_extract(fo.o, '$.output') ELSE json_extract(fr.r, '$.output') END AS out
  FROM plans pl
  LEFT JOIN first_other fo ON fo.pid = pl.pid AND fo.op_id = json_extract_string(pl.p, '$.operations.write.childIds[0]')
  LEFT JOIN first_read fr ON fr.pid = pl.pid AND fr.op_id = json_extract_string(pl.p, '$.operations.write.childIds[0]')
),
outcols AS (
  SELECT pid, CAST(i - 1 AS INT) AS position, a AS attr_id, os
  FROM (SELECT pid, os, unnest(l) AS a, generate_subscripts(l, 1) AS i
        FROM (SELECT pid, os, TRY_CAST(out AS VARCHAR[]) AS l FROM wt))
),
opids AS (
  SELECT DISTINCT pid, op_id FROM (SELECT pid, op_id FROM oth UNION ALL SELECT pid, op_id FROM rds) WHERE op_id IS NOT NULL
),
nops AS (SELECT pid, COUNT(*) AS n FROM opids GROUP BY pid),
links AS (
  SELECT pid, op_id AS parent, unnest(TRY_CAST(json_extract(o, '$.childIds') AS VARCHAR[])) AS child FROM oth
),
starts AS (
  SELECT DISTINCT pid, unnest(TRY_CAST(json_extract(p, '$.operations.write.childIds') AS VARCHAR[])) AS child FROM plans
),
walk(pid, op_id, depth) AS (
  SELECT s.pid, s.child, 1 FROM starts s JOIN opids o ON o.pid = s.pid AND o.op_id = s.child
  UNION
  SELECT w.pid, l.child, w.depth + 1 FROM walk w
  JOIN links l ON l.pid = w.pid AND l.parent = w.op_id
  JOIN opids o ON o.pid = l.pid AND o.op_id = l.child
  JOIN nops n ON n.pid = w.pid
  WHERE w.depth < n.n
),
reach AS (SELECT pid, op_id, CAST(min(depth) AS INT) AS depth FROM walk GROUP BY pid, op_id),
proj AS (
  SELECT r.pid, r.op_id, r.depth, TRY_CAST(json_extract(fo.o, '$.params.projectList') AS JSON[]) AS pl,
         TRY_CAST(json_extract(fo.o, '$.output') AS VARCHAR[]) AS outl
  FROM reach r JOIN first_other fo ON fo.pid = r.pid AND fo.op_id = r.op_id
  WHERE json_extract_string(fo.o, '$.name') = 'Project' AND json_type(fo.o, '$.params.projectList') = 'ARRAY'
),
proj_pairs AS (
  SELECT pid, op_id, depth, CAST(i - 1 AS INT) AS position, pl[i] AS ref, outl[i] AS out_attr
  FROM (SELECT *, unnest(generate_series(1, least(len(pl), len(outl)))) AS i FROM proj)
),
edges AS (
  SELECT pp.pid, pp.op_id, pp.depth, pp.position, pp.out_attr,
         CASE WHEN json_extract_string(pp.ref, '$.__attrId') IS NOT NULL THEN json_extract_string(pp.ref, '$.__attrId')
              ELSE ei.attr_id END AS src_attr
  FROM proj_pairs pp
  LEFT JOIN expr_inputs ei ON ei.pid = pp.pid AND ei.expr_id = json_extract_string(pp.ref, '$.__exprId')
),
best AS (
  SELECT pid, out_attr, src_attr FROM (
    SELECT *, row_number() OVER (PARTITION BY pid, out_attr ORDER BY depth, op_id, position) AS k
    FROM edges WHERE src_attr IS DISTINCT FROM out_attr AND out_attr IS NOT NULL)
  WHERE k = 1
),
colwalk(pid, position, start_id, os, cur, seen, done, computed) AS (
  SELECT pid, position, attr_id, os, attr_id, [attr_id], false, false FROM outcols
  UNION ALL
  SELECT w.pid, w.position, w.start_id, w.os,
         CASE WHEN b.out_attr IS NULL OR b.src_attr IS NULL THEN w.cur ELSE b.src_attr END,
         CASE WHEN b.src_attr IS NOT NULL AND NOT list_contains(w.seen, b.src_attr)
              THEN list_append(w.seen, b.src_attr) ELSE w.seen END,
         b.out_attr IS NULL OR b.src_attr IS NULL OR list_contains(w.seen, b.src_attr),
         b.out_attr IS NOT NULL AND b.src_attr IS NULL
  FROM colwalk w LEFT JOIN best b ON b.pid = w.pid AND b.out_attr = w.cur
  WHERE NOT w.done
),
has_edge AS (SELECT DISTINCT pid, out_attr FROM edges),
lineage AS (
  SELECT e.pid AS plan_id, e.position,
         CASE WHEN NOT e.computed THEN fa.attr_name END AS from_column,
         CASE WHEN NOT e.computed AND he.out_attr IS NOT NULL THEN s.input_source END AS input_source,
         ta.attr_name AS to_column, e.os AS output_source,
         CASE WHEN e.computed THEN 'computed'
              WHEN he.out_attr IS NOT NULL AND s.input_source IS NOT NULL THEN 'resolved'
              ELSE 'unresolved' END AS status
  FROM (SELECT * FROM colwalk WHERE done) e
  LEFT JOIN has_edge he ON he.pid = e.pid AND he.out_attr = e.start_id
  LEFT JOIN catalog ta ON ta.pid = e.pid AND ta.attr_id = e.start_id
  LEFT JOIN catalog fa ON fa.pid = e.pid AND fa.attr_id = e.cur
  LEFT JOIN sources s ON s.pid = e.pid AND s.attr_id = e.cur
),
tedges AS (
  SELECT input_source, output_source, COUNT(DISTINCT pid) AS plans FROM (
    SELECT r.pid, unnest(TRY_CAST(json_extract(r.r, '$.inputSources') AS VARCHAR[])) AS input_source,
           json_extract_string(pl.p, '$.operations.write.outputSource') AS output_source
    FROM rds r JOIN plans pl ON pl.pid = r.pid)
  WHERE input_source IS NOT NULL AND output_source IS NOT NULL GROUP BY 1, 2
)
"""

READ_PLANS_SQL = PLAN_PARTS_CTE + """
SELECT pid AS plan_id, json_extract_string(p, '$.operations.write.outputSource') AS output_source,
       CAST(coalesce(json_array_length(json_extract(p, '$.operations.reads')), 0) AS INT) AS reads,
       CAST(coalesce(json_array_length(json_extract(p, '$.operations.other')), 0) AS INT) AS operations,
       CAST(coalesce(json_array_length(json_extract(p, '$.attributes')), 0) AS INT) AS attributes,
       files
FROM plans
"""

ATTRIBUTE_CATALOG_SQL = PLAN_PARTS_CTE + "SELECT pid AS plan_id, attr_id, attr_name FROM catalog"
INPUT_COLUMNS_SQL = PLAN_PARTS_CTE + "SELECT pid AS plan_id, attr_id, input_source FROM sources"
EXPRESSION_INPUTS_SQL = PLAN_PARTS_CTE + "SELECT pid AS plan_id, expr_id, attr_id FROM expr_inputs"
OUTPUT_COLUMNS_SQL = PLAN_PARTS_CTE + "SELECT pid AS plan_id, position, attr_id, os AS output_source FROM outcols"

UPSTREAM_OPERATIONS_SQL = PLAN_PARTS_CTE + """
SELECT r.pid AS plan_id, r.op_id, json_extract_string(fo.o, '$.name') AS name, r.depth
FROM reach r LEFT JOIN first_other fo ON fo.pid = r.pid AND fo.op_id = r.op_id
"""

PROJECTION_EDGES_SQL = PLAN_PARTS_CTE + "SELECT pid AS plan_id, op_id, position, out_attr, src_attr FROM edges"

COLUMN_LINEAGE_SQL = PLAN_PARTS_CTE + "SELECT * FROM lineage"

_LINE = """
CASE WHEN {c} IS NULL THEN '-1'
     WHEN regexp_matches({c}, '[,"\\r\\n]') THEN '"' || replace({c}, '"', '""') || '"'
     ELSE {c} END"""

REPORT_LINE_SQL = " || ',' || ".join(_LINE.format(c=c) for c in ("from_column", "input_source", "to_column", "output_source"))

LINEAGE_REPORT_SQL = PLAN_PARTS_CTE + f"SELECT plan_id, position, {REPORT_LINE_SQL} AS line FROM lineage"

COLUMN_LINEAGE_DUMP_SQL = PLAN_PARTS_CTE + f"SELECT *, {REPORT_LINE_SQL} AS line FROM lineage"

LINEAGE_STATUS_SUMMARY_SQL = PLAN_PARTS_CTE + """
SELECT output_source, COUNT(DISTINCT plan_id) AS plans, count_if(status = 'resolved') AS resolved,
       count_if(status = 'computed') AS computed, count_if(status = 'unresolved') AS unresolved
FROM lineage GROUP BY output_source
"""

SOURCE_IMPACT_SQL = PLAN_PARTS_CTE + """
SELECT input_source, COUNT(DISTINCT plan_id) AS plans, COUNT(*) AS columns, COUNT(DISTINCT output_source) AS outputs
FROM lineage WHERE status = 'resolved' GROUP BY input_source
"""

TABLE_LINEAGE_EDGES_SQL = PLAN_PARTS_CTE + "SELECT * FROM tedges"

# Hops are bounded by the number of distinct sources, so walks around a loop stop.
TRANSITIVE_TABLE_LINEAGE_SQL = PLAN_PARTS_CTE + """,
tw(upstream_source, output_source, hops) AS (
  SELECT input_source, output_source, 1 FROM tedges
  UNION
  SELECT t.upstream_source, e.output_source, t.hops + 1 FROM tw t JOIN tedges e ON e.input_source = t.output_source
  WHERE t.hops < (SELECT COUNT(DISTINCT s) FROM (SELECT input_source s FROM tedges UNION SELECT output_source FROM tedges))
)
SELECT output_source, upstream_source, CAST(min(hops) AS INT) AS hops FROM tw GROUP BY 1, 2
"""

TRANSITIVE_COLUMN_LINEAGE_SQL = PLAN_PARTS_CTE + """,
cedges AS (
  SELECT DISTINCT input_source, from_column, output_source, to_column FROM lineage
  WHERE status = 'resolved' AND input_source IS NOT NULL AND from_column IS NOT NULL
    AND output_source IS NOT NULL AND to_column IS NOT NULL
),
cw(us, uc, os, oc, hops) AS (
  SELECT input_source, from_column, output_source, to_column, 1 FROM cedges
  UNION
  SELECT w.us, w.uc, e.output_source, e.to_column, w.hops + 1 FROM cw w
  JOIN cedges e ON e.input_source = w.os AND e.from_column = w.oc
  WHERE w.hops < (SELECT COUNT(*) FROM cedges)
)
SELECT os AS output_source, oc AS to_column, us AS upstream_source, uc AS upstream_column, CAST(min(hops) AS INT) AS hops
FROM cw GROUP BY 1, 2, 3, 4
"""

OPERATION_NAME_COUNTS_SQL = PLAN_PARTS_CTE + """
SELECT name, COUNT(*) AS operations, COUNT(DISTINCT pid) AS plans FROM oth GROUP BY name
"""

PLAN_SHAPE_STATS_SQL = PLAN_PARTS_CTE + """
SELECT pl.pid AS plan_id,
       CAST(coalesce(json_array_length(json_extract(pl.p, '$.operations.reads')), 0) AS INT) AS reads,
       CAST(coalesce(json_array_length(json_extract(pl.p, '$.operations.other')), 0) AS INT) AS operations,
       CAST(coalesce(json_array_length(json_extract(pl.p, '$.attributes')), 0) AS INT) AS attributes,
       CAST(coalesce(json_array_length(json_extract(pl.p, '$.expressions.functions')), 0) AS INT) AS functions,
       CAST((SELECT COUNT(*) FROM reach r WHERE r.pid = pl.pid) AS INT) AS reachable,
       (SELECT max(depth) FROM reach r WHERE r.pid = pl.pid) AS max_depth,
       CAST((SELECT COUNT(*) FROM outcols o WHERE o.pid = pl.pid) AS INT) AS written
FROM plans pl
"""

ORPHAN_OPERATIONS_SQL = PLAN_PARTS_CTE + """
SELECT o.pid AS plan_id, o.op_id, arg_min(o.name, o.pos) AS name FROM oth o
WHERE o.op_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reach r WHERE r.pid = o.pid AND r.op_id = o.op_id)
GROUP BY o.pid, o.op_id
"""

DANGLING_REFERENCES_SQL = PLAN_PARTS_CTE + """
SELECT DISTINCT l.pid AS plan_id, l.parent_id, l.child_id FROM (
  SELECT pid, 'write' AS parent_id, child AS child_id FROM starts
  UNION ALL
  SELECT pid, parent, child FROM links) l
WHERE l.child_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM opids o WHERE o.pid = l.pid AND o.op_id = l.child_id)
"""

CYCLIC_PLANS_SQL = PLAN_PARTS_CTE + """,
loops(pid, start_id, op_id, hops) AS (
  SELECT r.pid, r.op_id, l.child, 1 FROM reach r
  JOIN links l ON l.pid = r.pid AND l.parent = r.op_id
  JOIN opids o ON o.pid = l.pid AND o.op_id = l.child
  UNION
  SELECT w.pid, w.start_id, l.child, w.hops + 1 FROM loops w
  JOIN links l ON l.pid = w.pid AND l.parent = w.op_id
  JOIN opids o ON o.pid = l.pid AND o.op_id = l.child
  JOIN nops n ON n.pid = w.pid
  WHERE w.hops < n.n
)
SELECT pid AS plan_id, CAST(COUNT(DISTINCT start_id) AS INT) AS cycle_ops FROM loops
WHERE start_id = op_id GROUP BY pid
"""

OUTPUT_SCHEMA_DRIFT_SQL = PLAN_PARTS_CTE + """,
schemas AS (
  SELECT pl.pid, json_extract_string(pl.p, '$.operations.write.outputSource') AS output_source,
         coalesce((SELECT list(c.attr_name ORDER BY o.position) FROM outcols o
                   LEFT JOIN catalog c ON c.pid = o.pid AND c.attr_id = o.attr_id WHERE o.pid = pl.pid),
                  []::VARCHAR[]) AS schema
  FROM plans pl
)
SELECT output_source, COUNT(DISTINCT pid) AS plans, COUNT(DISTINCT schema) AS schemas FROM schemas GROUP BY output_source
"""

SOURCE_COLUMN_CATALOG_SQL = PLAN_PARTS_CTE + """
SELECT x.input_source, c.attr_name AS column_name, COUNT(DISTINCT x.pid) AS plans FROM (
  SELECT pid, src AS input_source, unnest(outl) AS attr_id FROM (
    SELECT pid, unnest(TRY_CAST(json_extract(r, '$.inputSources') AS VARCHAR[])) AS src,
           TRY_CAST(json_extract(r, '$.output') AS VARCHAR[]) AS outl FROM rds)
  WHERE src IS NOT NULL) x
JOIN catalog c ON c.pid = x.pid AND c.attr_id = x.attr_id
WHERE c.attr_name IS NOT NULL
GROUP BY 1, 2
"""

# Plans carried by plan messages instead of stored documents.
_MESSAGE_PLANS_CTE = """
found AS (
  SELECT seq AS doc_id, j AS p FROM (
    SELECT DISTINCT application_id, seq, body, CASE WHEN json_valid(body) THEN json(body) END AS j
    FROM listener_messages WHERE kind = 'plan')
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR'
)
"""

STREAMING_COLUMN_LINEAGE_SQL = COLUMN_LINEAGE_SQL.replace(DOCUMENTS_CTE, _MESSAGE_PLANS_CTE)

WRITE_MODE_CONFLICTS_SQL = PLAN_PARTS_CTE + """
SELECT os AS output_source, count_if(ap) AS append_plans, count_if(NOT ap) AS overwrite_plans FROM (
  SELECT json_extract_string(p, '$.operations.write.outputSource') AS os,
         CASE WHEN json_type(p, '$.operations.write.append') = 'BOOLEAN'
              THEN CAST(json_extract_string(p, '$.operations.write.append') AS BOOLEAN) END AS ap
  FROM plans)
WHERE os IS NOT NULL AND ap IS NOT NULL
GROUP BY os HAVING count_if(ap) > 0 AND count_if(NOT ap) > 0
"""

LOST_LINEAGE_LINKS_SQL = PLAN_PARTS_CTE + """,
read AS (
  SELECT DISTINCT json_extract_string(p, '$.id') AS id, json_extract_string(s, '$') AS stored
  FROM (SELECT p, unnest(json_extract(p, '$.operations.reads[*].inputSources[*]')) AS s FROM plans)),
inputs AS (
  SELECT stored, count(*) AS n, regexp_replace(regexp_replace(stored, '^s3[an]://', 's3://'), '/$', '') AS path
  FROM read WHERE stored IS NOT NULL GROUP BY stored),
outputs AS (
  SELECT DISTINCT stored, regexp_replace(regexp_replace(stored, '^s3[an]://', 's3://'), '/$', '') AS path
  FROM (SELECT json_extract_string(p, '$.operations.write.outputSource') AS stored FROM plans) WHERE stored IS NOT NULL)
SELECT i.stored, o.stored, CASE WHEN i.path = o.path THEN 'same' WHEN starts_with(i.path, o.path || '/') THEN 'inside' ELSE 'around' END, n
FROM inputs i JOIN outputs o ON i.stored != o.stored
 AND (i.path = o.path OR starts_with(i.path, o.path || '/') OR starts_with(o.path, i.path || '/'))
"""

LINEAGE_BY_APPLICATION_SQL = PLAN_PARTS_CTE.replace(DOCUMENTS_CTE, _MESSAGE_PLANS_CTE) + """,
senders AS (
  SELECT DISTINCT application_id, json_extract_string(j, '$.id') AS pid FROM (
    SELECT DISTINCT application_id, seq, body, CASE WHEN json_valid(body) THEN json(body) END AS j
    FROM listener_messages WHERE kind = 'plan')
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR'
)
SELECT s.application_id, COUNT(DISTINCT s.pid) AS plans,
       count_if(l.status = 'resolved') AS resolved, count_if(l.status = 'computed') AS computed,
       count_if(l.status = 'unresolved') AS unresolved
FROM senders s LEFT JOIN lineage l ON l.plan_id = s.pid GROUP BY s.application_id
"""

COLUMN_IMPACT_SQL = f"""
SELECT upstream_source, upstream_column, COUNT(*) AS written_columns, COUNT(DISTINCT output_source) AS outputs,
       max(hops) AS max_hops
FROM ({TRANSITIVE_COLUMN_LINEAGE_SQL}) GROUP BY 1, 2
"""
