"""The payroll, page-view and copy jobs on small CSV files with odd rows."""

import os

from pyspark.sql import functions as F

from lineloom.jobs import page_views as pv
from lineloom.jobs import payroll
from lineloom.sources.csv import csv_scan, csv_sink, single_file_csv_sink

# Made-up staff and department rows for the test, with an unknown department, an unused
# one, empty cells, -1 salaries and a repeated name.
EMP = """emp_id,name,manager_id,year_joined,dept_id,gender,Salary\r
1,Smith,-1,2018,10,M,3000\r
2,Rose,1,2010,20,M,4000\r
3,Williams,1,2010,10,M,1000\r
4,Jones,2,2005,10,F,2000\r
5,Brown,2,2010,40,,-1\r
6,Brown,2,2010,50,,-1\r
"""
DEPT = "dept_name,dept_id\r\nFinance,10\r\nMarketing,20\r\nSales,30\r\nIT,40\r\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return folder


def test_payroll_totals(spark, scratch):
    emp = write(os.path.join(scratch, "emp"), "emp.csv", EMP)
    dept = write(os.path.join(scratch, "dept"), "dept.csv", DEPT)
    target = os.path.join(scratch, "totals.csv")
    got = payroll.payroll_department_totals_csv(spark, emp, dept, target)
    assert {(r.dept_name, r.total_sal) for r in got.collect()} == {
        ("Finance", 6000), ("Marketing", 4000), ("IT", -1), (None, -1)
    }
    parts = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(target, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "dept_name,total_sal"


def test_single_file_sink_replaces_folder(spark, scratch):
    target = os.path.join(scratch, "one")
    df = spark.range(100).select(F.col("id").alias("n"))
    csv_sink(df, target)
    single_file_csv_sink(df.limit(3), target)
    assert len([f for f in os.listdir(target) if f.endswith(".csv")]) == 1
    assert csv_scan(spark, target, "n BIGINT").count() == 3


# Made-up page-view rows for the test.
VIEWS = [
    ("en", "A", 11, 1001), ("en", "B", 10, 5000), ("de", "C", 50, 1000), ("xx", "D", 20, 2000), ("de", "E", None, 2000),
    ("en ", "F", 99, 9999),  # a trailing blank: matches no code
]


def test_page_view_report(spark, scratch):
    views = spark.createDataFrame(VIEWS, "domain_code string, page_title string, count_views int, total_response_size int")
    views = views.withColumn("view_hour", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    domains = spark.createDataFrame([("en", "English"), ("de", "German")], "d_code string, d_name string")
    vdir, ddir = os.path.join(scratch, "v"), os.path.join(scratch, "d")
    csv_sink(views, vdir, header=True)
    csv_sink(domains, ddir, header=True)
    full, count = pv.page_view_domain_report_csv(spark, vdir, ddir, os.path.join(scratch, "full"), os.path.join(scratch, "count"))
    assert sorted(full.collect(), key=str) == sorted([(11, "English", "en"), (20, None, None), (99, None, None)], key=str)
    assert sorted(r["count"] for r in count.collect()) == [11, 20, 99]


def test_copy_keeps_text_and_nulls(spark, scratch):
    rows = [("en", 'Talk:"Quoted", title', 3, None), (None, "line\nbreak", None, 0), ("de", "  padded  ", 1, 1)]
    views = spark.createDataFrame(rows, "domain_code string, page_title string, count_views int, total_response_size int")
    views = views.withColumn("view_hour", F.lit("2026-02-03 04:00:00").cast("timestamp_ntz"))
    src = os.path.join(scratch, "src")
    csv_sink(views, src, header=True)
    got = pv.page_view_copy_csv(spark, src, os.path.join(scratch, "copy"))
    assert sorted(got.collect(), key=str) == sorted(views.collect(), key=str)


def test_broadcast_only_within_measured_size(spark):
    from lineloom.operators.relational import checked_broadcast, measured_size

    df = spark.createDataFrame([("abc", 1), (None, 2)], "s string, n int")
    assert measured_size(df) == (2, 3 + 4 + 4)
    assert checked_broadcast(df, max_bytes=5) is df
    assert checked_broadcast(df, max_rows=1) is df
    assert checked_broadcast(df) is not df


def test_declared_schema_matches_headers_by_name(spark, scratch):
    folder = write(os.path.join(scratch, "mixed"), "x.csv", "SALARY,Emp_Id,name\r\n10,1, Ann \r\n,2,\r\n")
    got = csv_scan(spark, folder, "emp_id BIGINT, name STRING, salary INT").collect()
    assert [tuple(r) for r in got] == [(1, " Ann ", 10), (2, None, None)]
