"""Tests on JSON values held in a VARIANT column.

Explorer objects distinguish an absent key (SQL NULL after ``variant_get``),
a JSON ``null`` (variant null), and "empty" values.  A value counts as empty
when it is absent, null, an empty string, numeric 0, ``false``, ``{}`` or
``[]``: exactly the values a Python ``x or fallback`` chain skips.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path(v: Column, json_path: str) -> Column:
    """Sub-value at ``json_path`` as a variant (SQL NULL when absent)."""
    return F.variant_get(v, json_path, "variant")


def jtype(v: Column) -> Column:
    """JSON type name of a variant: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN or NULL.

    SQL NULL (an absent key) gives SQL NULL.  Written as one CASE over one
    ``schema_of_variant`` call so that it stays small when inlined.
    """
    head = F.substring_index(F.substring_index(F.schema_of_variant(v), "<", 1), "(", 1)
    return (F.when(F.is_variant_null(v), F.lit("NULL"))
            .otherwise(F.when(head.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE",
                                        "FLOAT", "DECIMAL"), F.lit("NUMBER"))
                       .otherwise(head)))


def as_text(v: Column) -> Column:
    """Scalar variant as text (numbers in their JSON form); NULL for null/absent."""
    return F.try_variant_get(v, "$", "string")


def is_empty(v: Column, t: Column | None = None) -> Column:
    """True for absent, null, "", 0, false, {} and [].

    ``t`` is ``jtype(v)`` when already computed as a column.
    """
    t = jtype(v) if t is None else t
    return (F.when(t.isNull() | (t == "NULL"), F.lit(True))
            .when(t == "STRING", as_text(v) == "")
            .when(t == "NUMBER", F.try_variant_get(v, "$", "double") == 0)
            .when(t == "BOOLEAN", ~F.try_variant_get(v, "$", "boolean"))
            .when(t == "OBJECT", F.schema_of_variant(v) == "OBJECT<>")
            .when(t == "ARRAY", F.array_size(F.try_variant_get(v, "$", "array<variant>")) == 0)
            .otherwise(F.lit(False)))


def has_key(v: Column, key: str) -> Column:
    """True when the object ``v`` holds ``key`` (its value may be null)."""
    return path(v, f"$.{key}").isNotNull()
