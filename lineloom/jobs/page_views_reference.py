"""Reference SQL (DuckDB dialect) stating what the page-view jobs return; tests compare the
jobs with it over the same tables."""

THRESHOLD_FILTER_SQL = """
SELECT * FROM page_views WHERE total_response_size > 1000 AND count_views > 10
"""

PROJECT_RENAME_SQL = """
SELECT domain_code AS domain_code_1, count_views AS count_views_1, total_response_size FROM page_views
"""

LEFT_LOOKUP_JOIN_SQL = """
SELECT v.domain_code, v.page_title, v.count_views, v.view_hour, d.d_code, d.d_name
FROM page_views v LEFT JOIN domain_names d ON v.domain_code = d.d_code
"""

SQL_OVER_VIEWS_SQL = """
SELECT v.count_views AS count, d.d_name AS domain, d.d_code
FROM page_views v LEFT JOIN domain_names d ON v.domain_code = d.d_code
"""

DOMAIN_REPORT_SQL = """
SELECT v.count_views AS count, d.d_name AS domain, d.d_code
FROM page_views v LEFT JOIN domain_names d ON v.domain_code = d.d_code
WHERE v.total_response_size > 1000 AND v.count_views > 10
"""

TOP_DOMAINS_BY_VIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, domain_code) AS INT) AS rank, domain_code, views
FROM (
  SELECT domain_code, CAST(SUM(count_views) AS BIGINT) AS views FROM page_views
  WHERE domain_code IS NOT NULL GROUP BY domain_code HAVING SUM(count_views) IS NOT NULL
)
ORDER BY views DESC, domain_code LIMIT 10
"""

DOMAIN_VIEWS_DAILY_SQL = """
SELECT domain_code, CAST(view_hour AS DATE) AS day, CAST(SUM(count_views) AS BIGINT) AS views,
       COUNT(*) AS row_count
FROM page_views GROUP BY 1, 2
"""

PAGE_VIEW_DEDUP_SQL = """
SELECT DISTINCT domain_code, page_title, count_views, total_response_size, view_hour FROM page_views
"""

PAGE_VIEW_COPY_SQL = """
SELECT domain_code, page_title, count_views, total_response_size, view_hour FROM page_views
"""

HOURLY_ROLLUP_SQL = """
SELECT domain_code, view_hour, CAST(SUM(count_views) AS BIGINT) AS views, COUNT(*) AS row_count
FROM page_views GROUP BY 1, 2
"""
