"""Scalar and aggregate expressions of the flight reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway import schemas
from runway.functions import json_fields as J

# Distance bands: 500-mile wide, ten of them, band 1 starting at 0.
BAND_WIDTH = 500
BAND_COUNT = 10

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def mean2(column: str) -> Column:
    """Mean of the non-null values of an integer column, rounded to 2 places.

    Exact halves round away from zero (41 over 40 rows gives 1.03, -1.025
    gives -1.03). The mean is computed from the exact integer sum and count,
    so no floating-point tie can round the wrong way: with ``s = sum`` and
    ``c = count``, ``round(s / c, 2) = sign(s) * ((200|s| + c) div 2c) / 100``
    where ``div`` is exact integral division. NULL when the group has no
    value. Both parts are partial aggregates, so the shuffle carries one row
    per group and map task.
    """
    return mean2_of(F.sum(column), F.count(column))


def mean2_of(total: Column, count: Column) -> Column:
    """``total`` over ``count`` rounded as by ``mean2``; NULL when nothing was counted."""
    total, count = total.cast("decimal(38,0)"), count.cast("decimal(38,0)")
    hundredths = F.call_function("div", F.abs(total) * 200 + count, count * 2)
    return F.when(count > 0, F.when(total < 0, -hundredths).otherwise(hundredths).cast("double") / 100)


def distance_category(distance: Column | str) -> Column:
    """500-mile band of a distance: 0..500 is 1, 501..1000 is 2, ... 4501..5000 is 10.

    NULL for a null, negative or above-5000 distance. For fractional input a
    value between two bands (such as 500.5) is NULL too, as with inclusive
    integer ranges.
    """
    d = F.col(distance) if isinstance(distance, str) else distance
    top = BAND_WIDTH * BAND_COUNT
    band = F.greatest(F.lit(1), F.ceil(d / BAND_WIDTH)).cast("int")
    lower_ok = (band == 1) | (d >= (band - 1) * BAND_WIDTH + 1)
    return F.when(d.between(0, top) & lower_ok, band)


TEXT_FIELDS = {"flight_date", *schemas.FLIGHT_STRING_COLUMNS}


def _typed_value(name: str) -> Column:
    """A field's value if its kind is right, from the kind and raw columns of ``_read_fields``."""
    raw, kind = F.col(f"__raw_{name}"), F.col(f"__kind_{name}")
    if name == "flight_date":
        return F.when((kind == "STRING") & raw.rlike(DATE_TEXT), F.try_to_date(raw, "yyyy-MM-dd"))
    return F.when(kind == ("STRING" if name in TEXT_FIELDS else "BIGINT"), raw)


def _read_fields(lines: DataFrame, line_col: str, names: list[str], *more: Column) -> DataFrame:
    """Parse each line once; add kind and raw value of the named fields."""
    staged = J.with_json_object(lines, F.col(line_col), "__flight_obj")
    v = F.col("__flight_obj")
    kinds = [J.kind(v, n).alias(f"__kind_{n}") for n in names]
    raws = [J.typed_field(v, n, "string" if n in TEXT_FIELDS else "bigint").alias(f"__raw_{n}") for n in names]
    return staged.select("*", *kinds, *raws, *more)


def parse_flight_fields(lines: DataFrame, fields: list[str], line_col: str = "line") -> DataFrame:
    """The named flight fields of every line that is a JSON object, and the other columns of ``lines``.

    Values are those of ``parse_flight_lines``, but only the named fields are
    read from the text, and no verdict is reached.
    """
    read = _read_fields(lines, line_col, fields).where(F.col("__flight_obj").isNotNull())
    others = [F.col(c) for c in lines.columns if c != line_col]
    return J.emit_once(read, others + [_typed_value(n).alias(n) for n in fields])


def parse_flight_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse newline-delimited flight JSON text into the twelve typed fields.

    Adds the flight columns and ``verdict`` to ``lines``. A line is read as
    strict JSON after trimming white space; fields are read by key, so key
    order and extra keys do not matter. A missing key, a JSON null or a value
    of the wrong kind makes only that field null. Right kinds: ``flight_date``
    is text holding a valid ``yyyy-MM-dd`` date, the codes are JSON strings
    kept as stored, the numbers are JSON integers within 64 bits.

    ``verdict`` is the first of: ``malformed`` (not a JSON object),
    ``missing`` (a field absent or null), ``bad_type`` (a field of the wrong
    kind), ``unknown_key`` (any other key), else ``ok``.

    The text is parsed once per line; each field's kind and raw value are
    then read once in a second projection and combined in a third, which
    keeps every generated expression small.
    """
    names = schemas.FLIGHT_COLUMNS
    obj = F.col("__flight_obj")
    read = _read_fields(lines, line_col, names, F.size(J.object_keys(obj)).alias("__keys"))
    typed = read.select(
        *lines.columns, "__flight_obj", "__keys",
        *[_typed_value(n).alias(n) for n in names], *[f"__kind_{n}" for n in names],
    )
    any_missing = any_bad = F.lit(False)
    for n in names:
        kind = F.col(f"__kind_{n}")
        any_missing = any_missing | kind.isNull() | (kind == "VOID")
        any_bad = any_bad | F.col(n).isNull()
    verdict = (
        F.when(obj.isNull(), "malformed")
        .when(any_missing, "missing")
        .when(any_bad, "bad_type")
        .when(F.col("__keys") > len(names), "unknown_key")
        .otherwise("ok")
    )
    return J.emit_once(typed, [*map(F.col, lines.columns), *map(F.col, names), verdict.alias("verdict")])
