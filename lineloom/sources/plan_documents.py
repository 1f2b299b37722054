"""Stored lineage documents: parse every layout into one table of plans.

A document is a row ``(path, body, modified_at)``. Three layouts hold plans:

* archive  - a JSON array of run envelopes ``{lineage: <plan>, application, applicationId,
  timestamp, runDate}``; every element whose ``lineage`` is an object with a string id counts;
* bare     - the plan itself: an object with a string ``id`` and an object ``operations``;
* sidecar  - ``{executionPlan: <plan>, executionEvent: <event>}``.

Bodies are parsed once into a VARIANT on the executors. Anything else (NULL, empty, cut-short
text, HTML error pages, JSON without a plan) is set aside with a reason. Plan field types are
declared here and nowhere else, so a change of the recorded plan format is one edit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.json import as_array, is_object, is_string, whole_document
from lineloom.sources.tables import spread

# Declared types of the plan fields the lineage jobs read.
READS_TYPE = "array<struct<id:string,inputSources:array<string>,output:array<string>>>"
OTHER_TYPE = (
    "array<struct<id:string,name:string,childIds:array<string>,output:array<string>,"
    "params:struct<projectList:array<struct<__attrId:string,__exprId:string>>>>>"
)
ATTRIBUTES_TYPE = "array<struct<id:string,name:string>>"
FUNCTIONS_TYPE = "array<struct<id:string,childRefs:array<struct<__attrId:string,__exprId:string>>>>"

_ELEMENTS = as_array("doc")
_DOC_ID = "try_variant_get(doc, '$.id')"
_DOC_OPERATIONS = "try_variant_get(doc, '$.operations')"
_IS_BARE = f"({is_string(_DOC_ID)} AND {is_object(_DOC_OPERATIONS)})"
_IS_SIDECAR = is_string("try_variant_get(doc, '$.executionPlan.id')")
_HAS_ID = "p -> " + is_string("try_variant_get(p, '$.id')")

LAYOUT_SQL = f"""CASE WHEN {_ELEMENTS} IS NOT NULL THEN 'archive'
     WHEN {_IS_BARE} THEN 'bare'
     WHEN {_IS_SIDECAR} THEN 'sidecar' END"""

PLANS_SQL = f"""CASE WHEN {_ELEMENTS} IS NOT NULL
          THEN filter(transform({_ELEMENTS}, e -> try_variant_get(e, '$.lineage')), {_HAS_ID})
     WHEN {_IS_BARE} THEN array(doc)
     WHEN {_IS_SIDECAR} THEN array(try_variant_get(doc, '$.executionPlan'))
     ELSE cast(array() AS array<variant>) END"""


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add ``doc_id`` (row identity, repeats kept apart) and ``doc`` (the parsed body)."""
    ided = documents.select(F.monotonically_increasing_id().alias("doc_id"), "path", "modified_at", "body")
    return spread(ided).withColumn("doc", F.expr(whole_document("body")))


def document_plans(parsed: DataFrame) -> DataFrame:
    """One row per plan found in a document: ``doc_id, path, modified_at, layout, plan``."""
    return parsed.select(
        "doc_id",
        "path",
        "modified_at",
        F.expr(LAYOUT_SQL).alias("layout"),
        F.explode(F.expr(PLANS_SQL)).alias("plan"),
    )


def plan_columns(plan: str = "plan") -> list:
    """Typed columns of a plan VARIANT, with counts of the raw arrays (0 when missing)."""

    def get(path: str, typ: str):
        return F.expr(f"try_variant_get({plan}, '{path}', '{typ}')")

    def n(path: str, name: str):
        raw = F.expr(f"try_variant_get({plan}, '{path}', 'array<variant>')")
        return F.when(raw.isNull(), F.lit(0)).otherwise(F.size(raw)).alias(name)

    return [
        get("$.id", "string").alias("plan_id"),
        get("$.operations.write.outputSource", "string").alias("output_source"),
        get("$.operations.write.childIds", "array<string>").alias("write_children"),
        F.when(
            F.expr(f"schema_of_variant(try_variant_get({plan}, '$.operations.write.append')) = 'BOOLEAN'"),
            get("$.operations.write.append", "boolean"),
        ).alias("write_append"),
        get("$.operations.reads", READS_TYPE).alias("reads"),
        get("$.operations.other", OTHER_TYPE).alias("other"),
        get("$.attributes", ATTRIBUTES_TYPE).alias("attributes"),
        get("$.expressions.functions", FUNCTIONS_TYPE).alias("functions"),
        n("$.operations.reads", "n_reads"),
        n("$.operations.other", "n_operations"),
        n("$.attributes", "n_attributes"),
        n("$.expressions.functions", "n_functions"),
    ]


def typed_plans(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace the ``plan`` VARIANT column by typed plan columns; ``keep`` passes columns on."""
    return rows.select(*keep, *plan_columns("plan"), F.to_json("plan").alias("plan_json"))


def distinct_plans(plans: DataFrame) -> DataFrame:
    """One row per plan id. A plan stored in several files is one plan; copies are equal."""
    return plans.dropDuplicates(["plan_id"])


def read_plans(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans of all layouts, one per plan id, and the documents that yield none.

    Returns ``(plans, rejected)``. ``plans`` has the typed plan columns, ``plan_json`` (the
    full plan as JSON text) and ``files``, the number of documents (repeats included) that
    hold the plan. ``rejected`` has ``path, modified_at, reason`` as in
    :func:`quarantine`.
    """
    parsed = parse_documents(documents)
    found = typed_plans(document_plans(parsed), keep=("doc_id",))
    fields = [c for c in found.columns if c not in ("doc_id", "plan_id")]
    plans = found.groupBy("plan_id").agg(
        *[F.first(c).alias(c) for c in fields], F.count_distinct("doc_id").alias("files")
    )
    return plans, quarantine_parsed(parsed)


def plans_from_documents(documents: DataFrame, with_json: bool = True, parsed: DataFrame | None = None) -> DataFrame:
    """Typed plans of a document table, one per plan id (without file counts).

    ``with_json=False`` leaves out ``plan_json`` for jobs that only walk the plan; ``parsed``
    reuses documents already run through :func:`parse_documents`.
    """
    plans = typed_plans(document_plans(parsed if parsed is not None else parse_documents(documents)))
    return distinct_plans(plans if with_json else plans.drop("plan_json"))


def quarantine_parsed(parsed: DataFrame) -> DataFrame:
    """Documents that yield no plan, with ``reason`` missing, not_json or no_plan."""
    return parsed.where(F.size(F.expr(PLANS_SQL)) == 0).select(
        "path",
        "modified_at",
        F.when(F.col("body").isNull() | (F.col("body") == ""), F.lit("missing"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .otherwise(F.lit("no_plan"))
        .alias("reason"),
    )


def quarantine(documents: DataFrame) -> DataFrame:
    """Every document (repeats kept) that yields no plan, with the reason."""
    return quarantine_parsed(parse_documents(documents))


def archive_elements(documents: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Run envelopes stored in archive documents, repeated rows and elements each kept.

    An element counts when its ``lineage`` is an object with a string id. Fields are read as
    text as stored: ``plan_id, application_id, application, timestamp, run_date``, plus the
    ``lineage`` VARIANT and the document's ``path``. ``parsed`` reuses documents already run
    through :func:`parse_documents`.
    """
    parsed = parsed if parsed is not None else parse_documents(documents)
    elements = parsed.select(
        "doc_id", "path", "modified_at", F.explode(F.expr(_ELEMENTS)).alias("e")
    ).where(F.expr(is_string("try_variant_get(e, '$.lineage.id')")))

    def text(path: str):
        return F.expr(f"try_variant_get(e, '{path}', 'string')")

    return elements.select(
        "doc_id",
        "path",
        "modified_at",
        text("$.lineage.id").alias("plan_id"),
        text("$.applicationId").alias("application_id"),
        text("$.application").alias("application"),
        text("$.timestamp").alias("timestamp"),
        text("$.runDate").alias("run_date"),
        F.expr("try_variant_get(e, '$.lineage')").alias("lineage"),
    )
