"""CSV folders: headed scans with inferred or declared types, and overwriting sinks.

Text is kept as it is: leading and trailing blanks are not trimmed on either side, quotes
inside fields are doubled, and fields may span lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TEXT_OPTIONS = {
    # Times are written and parsed without a zone offset, so a time read back is the same
    # wall-clock value whether it is typed with or without a time zone.
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether any field of the CSV files under ``path`` holds a line break.

    Such a field is quoted, and its first line has an opening quote without a closing one: an odd
    number of quotes. The test stops at the first such line.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(F.col("value").contains('"') & (quotes % 2 == 1)).isEmpty()


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True) -> DataFrame:
    """Read a CSV folder.

    Without a ``schema`` the names come from the header row and the types are inferred from
    the values. With a ``schema`` and a header, each listed column is found by its header
    name, without regard to case, and cast to its type; without a header the columns are
    taken in order.

    Spark can only split files between tasks if every record is one line. That is looked up
    first, so large files are read by many tasks unless a field of theirs holds a line break.
    """
    reader = spark.read.options(**TEXT_OPTIONS).options(header=header, multiLine=spans_lines(spark, path))
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    struct = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema
    if not header:
        return reader.schema(struct).csv(path)
    text = reader.csv(path)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def csv_sink(df: DataFrame, path: str, header: bool = False) -> None:
    """Replace the folder's contents with ``df`` as CSV (no header unless asked for)."""
    df.write.mode("overwrite").options(**TEXT_OPTIONS).option("header", str(header).lower()).csv(path)


def single_file_csv_sink(df: DataFrame, path: str) -> None:
    """Replace the folder's contents with exactly one CSV part file that has a header.

    The result goes through one partition after the upstream work has run in parallel, so
    only small results (such as per-department totals) belong here.
    """
    csv_sink(df.repartition(1), path, header=True)


def multi_sink(df: DataFrame, outputs: Mapping[str, Sequence[str]], header: bool = False) -> None:
    """Write one result to several folders, each with its own columns.

    The result is computed once and kept for the writes, instead of once per output.
    """
    kept = df.persist()
    try:
        for path, columns in outputs.items():
            csv_sink(kept.select(*columns), path, header=header)
    finally:
        kept.unpersist()
