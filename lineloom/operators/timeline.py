"""Running values along ordered rows of many keys, safe for keys with very many rows.

A window over a key scans all its rows in one task. Here the rows are first cut into
stretches: Spark ranges them by key and order, so a busy key fills several stretches and
quiet keys share one. Each stretch is scanned on its own, and a small table with one row per
key and stretch carries values from earlier stretches forward.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.session import materialize

STRETCH = "stretch"


def in_stretches(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with the number of their ``stretch``, stored so that every use sees the same cuts.

    ``key`` and ``order`` together should tell rows apart, or equal ones stay in one stretch.
    """
    return materialize(rows.repartitionByRange(*key, *order).withColumn(STRETCH, F.spark_partition_id()))


def _running(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    fold: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    last: int,
) -> tuple[DataFrame, Column]:
    """Rows with the fold of ``value`` inside their stretch and before it, and the merged column."""
    within = Window.partitionBy(STRETCH, *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy(*key).orderBy("begins").rowsBetween(Window.unboundedPreceding, -1)
    valued = rows.withColumn("value", value)
    carried = (
        valued.groupBy(*key, STRETCH)
        .agg(F.min(F.struct(*order)).alias("begins"), fold(F.col("value")).alias("total"))
        .select(*key, STRETCH, fold(F.col("total")).over(earlier).alias("carried"))
    )
    joined = valued.withColumn("near", fold(F.col("value")).over(within)).join(carried, [*key, STRETCH], "left")
    return joined, merge(F.col("near"), F.col("carried"))


def latest_before(rows: DataFrame, key: Sequence[str], order: Sequence[str], mark: Column, into: str) -> DataFrame:
    """Add ``into``: the latest non-NULL ``mark`` among earlier rows of the same key.

    ``rows`` come from :func:`in_stretches`; keys are never NULL. ``order`` must tell the rows of a
    key apart.
    """
    # With the order in front, the latest mark is the greatest.
    dated = F.when(mark.isNotNull(), F.struct(*order, mark.alias("mark")))
    found, merged = _running(rows, key, order, dated, F.max, F.coalesce, -1)
    return found.withColumn(into, merged["mark"]).select(*rows.columns, into)


def running_count(rows: DataFrame, key: Sequence[str], order: Sequence[str], test: Column, into: str) -> DataFrame:
    """Add ``into``: how many rows of the same key, up to and including this one, pass ``test``."""
    add = lambda near, carried: near + F.coalesce(carried, F.lit(0))
    found, merged = _running(rows, key, order, F.when(test, 1).otherwise(0), F.sum, add, 0)
    return found.withColumn(into, merged).select(*rows.columns, into)


def running_min(rows: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, into: str) -> DataFrame:
    """Add ``into``: the least ``value`` of the same key up to and including this row; NULLs are skipped."""
    found, merged = _running(rows, key, order, value, F.min, F.least, 0)
    return found.withColumn(into, merged).select(*rows.columns, into)
