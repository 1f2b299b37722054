"""Reference SQL (DuckDB dialect) stating what the staff jobs return; tests compare the jobs
with it over the same tables."""

GROUP_SUM_SQL = """
SELECT dept_id, CAST(SUM(salary) AS BIGINT) AS total_sal FROM employees GROUP BY dept_id
"""

LITERAL_COLUMN_SQL = """
SELECT emp_id, name, manager_id, year_joined, dept_id, gender, salary, 'Example Org' AS org_name
FROM employees
"""

RELATION_ALIAS_SQL = """
SELECT s.emp_id, s.name, s.manager_id, b.name AS manager_name
FROM employees s
LEFT JOIN (SELECT DISTINCT emp_id, name FROM employees) b ON b.emp_id = s.manager_id
"""

UNMATCHED_DEPARTMENT_EMPLOYEES_SQL = """
SELECT emp_id, name, dept_id, salary FROM employees e
WHERE e.dept_id IS NULL OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id)
"""

# Depth is bounded by the number of employees, so walks around a loop stop.
REPORTING_CHAIN_DEPTH_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT emp_id FROM employees),
links AS (
  SELECT DISTINCT e.emp_id, e.manager_id FROM employees e JOIN ids i ON i.emp_id = e.manager_id
  WHERE e.emp_id <> e.manager_id
),
tops AS (SELECT emp_id FROM ids WHERE emp_id NOT IN (SELECT emp_id FROM links)),
walk(emp_id, depth) AS (
  SELECT emp_id, 0 FROM tops
  UNION
  SELECT l.emp_id, w.depth + 1 FROM walk w JOIN links l ON l.manager_id = w.emp_id
  WHERE w.depth < (SELECT count(*) FROM ids)
)
SELECT i.emp_id, CAST(min(w.depth) AS INT) AS depth FROM ids i LEFT JOIN walk w USING (emp_id) GROUP BY i.emp_id
"""

DEPARTMENT_TOTALS_SQL = """
SELECT d.dept_name, CAST(SUM(e.salary) AS BIGINT) AS total_sal
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
GROUP BY d.dept_name
"""
