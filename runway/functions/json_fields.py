"""Strict JSON reading with Spark's variant type.

Text is accepted only when it is exactly one JSON value: ``parse_json``
alone tolerates trailing text after the first value, so the text is wrapped
in brackets and must parse as a one-element array. Parsing happens once per
row in the JVM; fields are then read from the binary variant by key.

A field's *kind* is the variant type of its value: ``BIGINT`` for integers
written without fraction or exponent that fit in 64 bits, ``STRING``,
``VOID`` for a JSON null, a ``DECIMAL``/``DOUBLE`` for other numbers, and
so on. An absent key has no kind (SQL NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object; NULL text is not."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.variant_get(wrapped, "$[1]", "variant").isNull()
    opens_object = text.rlike(r"^[ \t\r\n]*\{")
    return F.coalesce(opens_object & wrapped.isNotNull() & single, F.lit(False))


def with_json_object(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column ``name``, a handle on ``text`` when it is exactly one JSON object.

    The handle is the one-element array the text was parsed into (NULL when
    the text is not one JSON object); read it with ``field``, ``kind`` and
    ``object_keys``, whose paths start at the element. Parsing happens once
    per row, the object is not copied out, and a text that parsed as one
    value is an object exactly when its first non-blank character is ``{``.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    opens_object = text.rlike(r"^[ \t\r\n]*\{")
    staged = df.withColumn(name, F.when(opens_object, wrapped))
    handle = F.col(name)
    single = F.variant_get(handle, "$[1]", "variant").isNull()
    return staged.withColumn(name, F.when(single, handle))


ROOT = "$[0]"


def field(obj: Column, key: str) -> Column:
    """The value under ``key`` of a handle from ``with_json_object``; NULL when absent."""
    return F.variant_get(obj, f"{ROOT}['{key}']", "variant")


def kind(obj: Column, key: str) -> Column:
    """Variant type name of the value under ``key``; NULL when absent."""
    return F.schema_of_variant(field(obj, key))


def object_keys(obj: Column) -> Column:
    """All keys of the object behind a handle from ``with_json_object``."""
    return F.map_keys(F.try_variant_get(obj, ROOT, "map<string,variant>"))


def typed_field(obj: Column, key: str, kind_name: str) -> Column:
    """The value under ``key`` cast to ``kind_name``; NULL when absent or not castable."""
    return F.try_variant_get(obj, f"{ROOT}['{key}']", kind_name)


def emit_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Project ``columns`` through a one-row generator.

    The optimizer pushes filters below projections by substituting the
    projected expressions, which would evaluate a JSON parse again inside
    the filter. Filters on a generator's output stay above it, so rows
    emitted this way are parsed exactly once whatever filters follow.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
