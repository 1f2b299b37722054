"""Page-view jobs: busy rows with domain names, copies, rollups and top domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineloom.operators import relational as rel
from lineloom.sources.csv import csv_scan, csv_sink, multi_sink
from lineloom.sources.tables import read_table

VIEW_COLUMNS = ["domain_code", "page_title", "count_views", "total_response_size", "view_hour"]
VIEW_SCHEMA = "domain_code STRING, page_title STRING, count_views INT, total_response_size INT, view_hour TIMESTAMP_NTZ"
REPORT_SCHEMA = "count INT, domain STRING, d_code STRING"
SIZE_THRESHOLD = 1000
VIEW_THRESHOLD = 10
# Pages listed per domain and day.
TRENDING = 10

# The report as SQL text over the views ``views`` and ``domain``.
DOMAIN_REPORT_SQL = """
SELECT v.count_views AS count, d.d_name AS domain, d.d_code AS d_code
FROM views v LEFT JOIN domain d ON v.domain_code = d.d_code
"""


def busy_rows(views: DataFrame) -> DataFrame:
    """Rows above both the response-size and the view-count threshold."""
    return rel.threshold_filter(views, {"total_response_size": SIZE_THRESHOLD, "count_views": VIEW_THRESHOLD})


def domain_report(views: DataFrame, domains: DataFrame) -> DataFrame:
    """Busy rows with their domain name: ``count, domain, d_code``."""
    renamed = rel.project_rename(
        busy_rows(views),
        [("domain_code", "domain_code_1"), ("count_views", "count_views_1"), ("total_response_size", "total_response_size")],
    )
    joined = rel.lookup_join(renamed, domains, "domain_code_1", "d_code")
    return rel.project_rename(joined, [("l.count_views_1", "count"), ("r.d_name", "domain"), ("r.d_code", "d_code")])


def page_view_domain_report_csv(
    spark: SparkSession, views_csv: str, domains_csv: str, full_target: str, count_target: str
) -> tuple[DataFrame, DataFrame]:
    """The page-view job on CSV inputs, written whole and as the count column alone.

    Returns both folders read back.
    """
    report = domain_report(csv_scan(spark, views_csv), csv_scan(spark, domains_csv))
    multi_sink(report, {full_target: ["count", "domain", "d_code"], count_target: ["count"]})
    return csv_scan(spark, full_target, REPORT_SCHEMA, header=False), csv_scan(
        spark, count_target, "count INT", header=False
    )


def page_view_copy_csv(spark: SparkSession, views_csv: str, target: str) -> DataFrame:
    """Copy a headed CSV folder to a header-less one; returns it read back with the view types."""
    csv_sink(csv_scan(spark, views_csv), target, header=False)
    return csv_scan(spark, target, VIEW_SCHEMA, header=False)


def threshold_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view rows with response size above 1000 and more than 10 views."""
    return busy_rows(read_table(spark, tables_dir, "page_views"))


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picked and renamed page-view columns."""
    views = read_table(spark, tables_dir, "page_views")
    return rel.project_rename(
        views,
        [("domain_code", "domain_code_1"), ("count_views", "count_views_1"), ("total_response_size", "total_response_size")],
    )


def left_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views with domain names by exact code, views without a match kept."""
    views = read_table(spark, tables_dir, "page_views")
    domains = read_table(spark, tables_dir, "domain_names")
    joined = rel.lookup_join(views, domains, "domain_code", "d_code")
    return joined.select("l.domain_code", "l.page_title", "l.count_views", "l.view_hour", "r.d_code", "r.d_name")


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The domain join written as SQL text over two registered views."""
    views = read_table(spark, tables_dir, "page_views")
    domains = read_table(spark, tables_dir, "domain_names")
    return rel.sql_over_views(spark, {"views": views, "domain": domains}, DOMAIN_REPORT_SQL)


def domain_totals(views: DataFrame) -> DataFrame:
    """Views per non-NULL domain code; codes whose counts are all NULL are left out."""
    return (
        views.where(F.col("domain_code").isNotNull())
        .groupBy("domain_code")
        .agg(F.sum("count_views").alias("views"))
        .where(F.col("views").isNotNull())
    )


def top_domains_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten domains with the most views, ties to the code first in code-point order."""
    top = domain_totals(read_table(spark, tables_dir, "page_views")).orderBy(
        F.desc("views"), F.asc("domain_code")
    ).limit(10)
    rank = F.row_number().over(Window.orderBy(F.desc("views"), F.asc("domain_code")))
    return top.select(rank.cast("int").alias("rank"), "domain_code", F.col("views").cast("bigint"))


def approx_top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest domains in one pass over the view log.

    Domain codes form a small key space, so each task keeps one running total per code it
    meets (map-side partial aggregation) and only those partial sums are shuffled; the totals
    are exact, which is within any estimate's tolerance, at the cost of a single scan.
    """
    top = domain_totals(read_table(spark, tables_dir, "page_views")).orderBy(
        F.desc("views"), F.asc("domain_code")
    ).limit(10)
    return top.select("domain_code", F.col("views").cast("bigint").alias("views_estimate"))


def approx_distinct_titles_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct page titles per domain code (HyperLogLog++, 1% relative error)."""
    views = read_table(spark, tables_dir, "page_views")
    return views.groupBy("domain_code").agg(F.approx_count_distinct("page_title", 0.01).cast("bigint").alias("titles"))


def domain_views_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and row counts per domain code and UTC day."""
    views = read_table(spark, tables_dir, "page_views")
    return views.groupBy("domain_code", F.to_date("view_hour").alias("day")).agg(
        F.sum("count_views").cast("bigint").alias("views"), F.count(F.lit(1)).alias("row_count")
    )


def page_view_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each identical page-view row."""
    return read_table(spark, tables_dir, "page_views").select(*VIEW_COLUMNS).distinct()


def trending_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain and day, the pages whose views rose most over the calendar day before.

    Re-ingested copies count once and late rows count on their own day. Each day's views also
    count as "before" on the next day, so one aggregation compares the days, gaps included.
    Ties go to the page with more views, then to the first title by code point. The first day
    of the table has no day to compare with.
    """
    table = read_table(spark, tables_dir, "page_views")
    day = F.to_date("view_hour")
    views = (
        table.select(*VIEW_COLUMNS).where("domain_code IS NOT NULL").distinct()
        .groupBy("domain_code", "page_title", day.alias("day"))
        .agg(F.coalesce(F.sum("count_views"), F.lit(0)).alias("views"))
    )
    uses = F.inline(
        F.array(
            F.struct(F.col("day"), F.col("views"), F.lit(0).cast("bigint").alias("before")),
            F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("views"), F.col("views").alias("before")),
        )
    )
    compared = (
        views.select("domain_code", "page_title", uses)
        .groupBy("domain_code", "page_title", "day")
        .agg(F.sum("views").alias("views"), F.sum("before").alias("before"))
        .withColumn("rise", F.col("views") - F.col("before"))
        .where((F.col("rise") > 0) & (F.col("day") > table.agg(F.min(day)).scalar()))
    )
    # Spark keeps the first rows of each group per task before it shuffles them for the ranking.
    best = Window.partitionBy("domain_code", "day").orderBy(F.desc("rise"), F.desc("views"), F.asc("page_title"))
    ranked = compared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TRENDING)
    return ranked.select("domain_code", "day", "rank", "page_title", "views", "rise")
