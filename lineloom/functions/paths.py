"""Storage paths of archived runs and their object-store split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom.functions.text import file_stamp_text

# Schemes served by the object-store client: bucket URI and key are separated.
OBJECT_STORE_PATTERN = r"^(s3[an]?://[^/]*)(.*)$"


def archive_file_path(folder: str, app_name: str, application_id: str, ts: str) -> Column:
    """``<folder>/<app name without spaces>_<application id>_<yyyy_MM_dd_HH_mm_ss_SSS>.json``.

    A folder ending in ``/`` is not given another one. NULL folder gives NULL.
    """
    sep = F.when(F.col(folder).endswith("/"), F.lit("")).otherwise(F.lit("/"))
    return F.concat(
        F.col(folder),
        sep,
        F.replace(F.col(app_name), F.lit(" "), F.lit("")),
        F.lit("_"),
        F.col(application_id),
        F.lit("_"),
        file_stamp_text(ts),
        F.lit(".json"),
    )


def object_store_uri(path: str) -> Column:
    """Scheme and bucket of an s3, s3a or s3n path; NULL for any other path."""
    p = F.col(path)
    return F.when(p.rlike(OBJECT_STORE_PATTERN), F.regexp_extract(p, OBJECT_STORE_PATTERN, 1))


def object_store_key(path: str) -> Column:
    """Path inside the bucket (starting with ``/``) for object-store paths, else the path."""
    p = F.col(path)
    return F.when(p.rlike(OBJECT_STORE_PATTERN), F.regexp_extract(p, OBJECT_STORE_PATTERN, 2)).otherwise(p)


def sidecar_path(output_source: str, file_name: str) -> Column:
    """``<output source less one trailing '/'>/<file name>``."""
    out = F.col(output_source)
    base = F.when(out.endswith("/"), F.expr(f"substring({output_source}, 1, length({output_source}) - 1)")).otherwise(out)
    return F.concat(base, F.lit("/"), F.col(file_name))
