"""Tests and extractions on JSON held in Spark's VARIANT type, as SQL expression text.

Bodies are parsed once (NULL when the text is not one whole JSON document); these
helpers then read fields from the binary variant on the executors without re-parsing text.
Each takes the SQL text of a variant expression and returns SQL text, so they compose
inside higher-order functions as well as in ``F.expr``.
"""

from __future__ import annotations

def whole_document(text_sql: str) -> str:
    """SQL text for the variant of a text that is one JSON document and nothing else, else NULL.

    The parser ignores what follows the first value. So the text is parsed once, as the first
    element of a list that ends in a hash of the text: whatever else the text holds, its own hash
    is not in it, and only a single document leaves the hash in second place.
    """
    mark = f"cast(xxhash64({text_sql}) AS string)"
    return (
        f"transform(array(try_parse_json(concat('[', {text_sql}, ',\"', {mark}, '\"]'))), listed -> "
        f"IF(try_variant_get(listed, '$[1]', 'string') = {mark}, try_variant_get(listed, '$[0]', 'variant'), NULL))[0]"
    )


# Variant type names that hold whole numbers. parse_json stores 3.0 as DECIMAL(1,0), so a
# decimal of scale 0 is whole as well.
_INTEGRAL_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"


def is_string(variant_sql: str) -> str:
    """SQL test: the variant holds a JSON string (not a number or object cast to text)."""
    return f"coalesce(schema_of_variant({variant_sql}) = 'STRING', false)"


def is_object(variant_sql: str) -> str:
    """SQL test: the variant holds a JSON object. Only its top-level keys are read."""
    return f"(try_variant_get({variant_sql}, '$', 'map<string,variant>') IS NOT NULL)"


def as_array(variant_sql: str) -> str:
    """SQL text for the elements of a JSON array, NULL when it is not an array."""
    return f"try_variant_get({variant_sql}, '$', 'array<variant>')"


def whole_number(variant_sql: str) -> str:
    """SQL text for a JSON number with no fractional part, as BIGINT; NULL otherwise."""
    t = f"schema_of_variant({variant_sql})"
    d = f"try_variant_get({variant_sql}, '$', 'double')"
    return (
        f"CASE WHEN {t} IN {_INTEGRAL_TYPES} OR {t} RLIKE '^DECIMAL\\\\([0-9]+,0\\\\)$' "
        f"OR ({t} IN ('DOUBLE', 'FLOAT') AND {d} = floor({d})) "
        f"THEN try_variant_get({variant_sql}, '$', 'bigint') END"
    )
