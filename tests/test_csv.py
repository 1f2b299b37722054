"""CSV folders: large files are read by several tasks, and fields with line breaks come back whole."""

from lineloom.sources.csv import csv_scan, csv_sink

# Made-up values with everything that CSV has to quote.
ODD = ["plain", 'a "quoted" word', "comma, inside", " blanks ", "", None, '"', '""', "é"]
BROKEN = ["two\nlines", 'quote"\n"and break', "\r\n", "carriage\rreturn"]


def round_trip(spark, folder, values):
    rows = [(i, v) for i, v in enumerate(values)]
    for header in (True, False):
        csv_sink(spark.createDataFrame(rows, "id int, text string").coalesce(1), folder, header=header)
        found = {(r.id, r.text or None) for r in csv_scan(spark, folder, "id int, text string", header=header).collect()}
        assert found == {(i, v or None) for i, v in rows}


def test_fields_come_back(spark, scratch):
    round_trip(spark, scratch + "/lines", ODD)
    round_trip(spark, scratch + "/breaks", ODD + BROKEN)


def test_a_large_file_is_split(spark, scratch):
    spark.range(200_000).selectExpr("id", "concat('\"', id, ', text') AS text").coalesce(1).write.csv(scratch + "/one", escape='"')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        found = csv_scan(spark, scratch + "/one", "id long, text string", header=False)
        assert found.rdd.getNumPartitions() > 1
        assert found.where("text = concat('\"', id, ', text')").count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
