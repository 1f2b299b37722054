"""Relational building blocks of the batch jobs: filters, projections, lookups, sums, SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A lookup side is broadcast only when measured at or below both limits.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def threshold_filter(df: DataFrame, tests: Mapping[str, float]) -> DataFrame:
    """Keep rows where every column is strictly above its threshold; NULL fails."""
    cond = None
    for col, limit in tests.items():
        c = F.col(col) > F.lit(limit)
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def project_rename(df: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Pick, order and rename columns: ``[(source, target), ...]``. Duplicates are kept."""
    return df.select(*[F.col(src).alias(dst) for src, dst in columns])


def literal_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column."""
    return df.withColumn(name, F.lit(value))


# Bytes of one value of a fixed-width type.
_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4, T.DateType: 4,
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16,
}


def _width(field: T.StructField):
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0))
    for typ, size in _FIXED_WIDTH.items():
        if isinstance(field.dataType, typ):
            return F.lit(size)
    return F.coalesce(F.octet_length(F.to_json(col)), F.lit(0))


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and bytes of ``df`` in one pass: text and binary columns by their length, nested
    columns by the length of their JSON text, other columns by their type's fixed size."""
    widths = [_width(f) for f in df.schema.fields]
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    rows, size = df.select(row_bytes.alias("b")).agg(F.count(F.lit(1)), F.sum("b")).first()
    return int(rows), int(size or 0)


def checked_broadcast(
    small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``small`` for broadcast if it is measured within ``max_rows`` and ``max_bytes``.

    The measurement runs once over the lookup side; a larger side stays a shuffle join, where
    adaptive execution still splits skewed keys.
    """
    rows, size = measured_size(small)
    return F.broadcast(small) if rows <= max_rows and size <= max_bytes else small


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    names: tuple[str, str] = ("l", "r"),
) -> DataFrame:
    """Equi-join on one key, named alike or differently on each side.

    The sides are aliased ``names`` (``l`` and ``r`` unless given), so columns present on
    both are picked by side, e.g. ``F.col("r.dept_id")``. Unmatched left rows get NULLs,
    including the right-hand key. NULL keys match nothing.
    """
    ln, rn = names
    l, r = left.alias(ln), checked_broadcast(right, max_broadcast_rows).alias(rn)
    return l.join(r, F.col(f"{ln}.{left_key}") == F.col(f"{rn}.{right_key}"), how)


def group_sum(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """One row per key (NULL one group) with the sum of ``value``; NULL values skipped."""
    return df.groupBy(key).agg(F.sum(value).alias(alias))


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register DataFrames as temporary views and run SQL text over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
