"""Text formats of run metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_timestamp_text(ts: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.`` then the milliseconds as an unpadded integer.

    50 ms prints as ``.50`` and 5 ms as ``.5``: whole milliseconds, not a fraction. The text
    does not sort in time order.
    """
    millis = F.date_format(F.col(ts), "SSS").cast("int").cast("string")
    return F.concat(F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss."), millis)


def run_date_text(ts: str) -> Column:
    """``yyyyMMdd`` of the time."""
    return F.date_format(F.col(ts), "yyyyMMdd")


def file_stamp_text(ts: str) -> Column:
    """``yyyy_MM_dd_HH_mm_ss_SSS`` with milliseconds padded to three digits."""
    return F.date_format(F.col(ts), "yyyy_MM_dd_HH_mm_ss_SSS")
