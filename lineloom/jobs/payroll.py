"""Staff and department jobs: payroll totals, manager lookups, reporting depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.operators import relational as rel
from lineloom.operators.reachability import shortest_hops
from lineloom.sources.csv import csv_scan, single_file_csv_sink
from lineloom.sources.tables import read_table

EMPLOYEE_COLUMNS = ["emp_id", "name", "manager_id", "year_joined", "dept_id", "gender", "salary"]
ORG_NAME = "Example Org"


def department_totals(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Total salary per department name: staff left-joined to departments by id.

    Unmatched staff fall under a NULL name, together with a department whose name is NULL.
    Column names resolve without regard to case, as CSV headers may differ in case.
    """
    joined = rel.lookup_join(employees, departments, "dept_id", "dept_id")
    named = rel.project_rename(joined, [("r.dept_name", "dept_name"), ("l.Salary", "salary")])
    return rel.group_sum(named, "dept_name", "salary", "total_sal").select(
        "dept_name", F.col("total_sal").cast("bigint")
    )


def payroll_department_totals_csv(spark: SparkSession, employees_csv: str, departments_csv: str, target: str) -> DataFrame:
    """The payroll job on CSV inputs: totals written as one headed CSV file, read back."""
    totals = department_totals(csv_scan(spark, employees_csv), csv_scan(spark, departments_csv))
    single_file_csv_sink(totals, target)
    return csv_scan(spark, target, schema="dept_name STRING, total_sal BIGINT")


def group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of salary per department id, NULL ids one group."""
    emp = read_table(spark, tables_dir, "employees")
    return rel.group_sum(emp, "dept_id", "salary", "total_sal").select("dept_id", F.col("total_sal").cast("bigint"))


def literal_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row with a constant organisation column."""
    return rel.literal_column(read_table(spark, tables_dir, "employees"), "org_name", ORG_NAME)


def relation_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee with the manager's name, from two aliases of the staff table."""
    emp = read_table(spark, tables_dir, "employees")
    staff = emp.select("emp_id", "name", "manager_id")
    boss = emp.select("emp_id", "name").distinct()
    # Rows without a manager id match nothing; they skip the join instead of all meeting in
    # the one partition that NULL keys hash to.
    joined = rel.lookup_join(
        staff.where(F.col("manager_id").isNotNull()), boss, "manager_id", "emp_id", names=("staff", "boss")
    )
    matched = joined.select(
        F.col("staff.emp_id").alias("emp_id"),
        F.col("staff.name").alias("name"),
        F.col("staff.manager_id").alias("manager_id"),
        F.col("boss.name").alias("manager_name"),
    )
    unmanaged = staff.where(F.col("manager_id").isNull()).withColumn("manager_name", F.lit(None).cast("string"))
    return matched.unionByName(unmanaged)


def unmatched_department_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows whose department id is NULL or not in the department list."""
    emp = read_table(spark, tables_dir, "employees")
    dept = read_table(spark, tables_dir, "departments").select("dept_id")
    return emp.join(rel.checked_broadcast(dept), "dept_id", "left_anti").select("emp_id", "name", "dept_id", "salary")


def reporting_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Management levels between each employee and the top of the chain (NULL if it loops)."""
    emp = read_table(spark, tables_dir, "employees")
    ids = emp.select("emp_id").distinct()
    pairs = emp.select("emp_id", "manager_id").distinct().where(F.col("emp_id") != F.col("manager_id"))
    links = pairs.join(ids.withColumnRenamed("emp_id", "manager_id"), "manager_id", "left_semi")
    tops = ids.join(links, "emp_id", "left_anti")
    seeds = tops.select(F.col("emp_id").alias("node"), F.lit(0).alias("hops"))
    down = links.select(F.col("manager_id").alias("src"), F.col("emp_id").alias("dst"))
    depth = shortest_hops(down, seeds, label_cols=())
    return ids.join(depth.withColumnRenamed("node", "emp_id"), "emp_id", "left").select(
        "emp_id", F.col("hops").cast("int").alias("depth")
    )


def approx_salary_quantiles_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile salary per department id (mergeable sketches)."""
    emp = read_table(spark, tables_dir, "employees").where(F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.5, 0.9], 10000)
    return emp.groupBy("dept_id").agg(F.count(F.lit(1)).alias("salaries"), q.alias("q")).select(
        "dept_id", "salaries", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )
