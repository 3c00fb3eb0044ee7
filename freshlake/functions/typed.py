"""Typed reads of raw entity fields: text flags, epochs and nested values rendered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Integer text: optional sign, then digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_to_boolean(c: ColumnOrName) -> Column:
    """Read a text flag as boolean: ``true``/``false`` in any case, or integer text where any
    non-zero value is true. Anything else is null."""
    v = _col(c)
    low = F.lower(v)
    return (
        F.when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .when(v.rlike(_INTEGER_TEXT), v.rlike("[1-9]"))
        .otherwise(F.lit(None).cast("boolean"))
    )


def flag_to_long(c: ColumnOrName) -> Column:
    """Read a text flag as long: integer text keeps its value, ``true``/``false`` in any case give
    1/0, anything else (including integers beyond the long range) is null."""
    v = _col(c)
    low = F.lower(v)
    return (
        F.when(low == "true", F.lit(1).cast("bigint"))
        .when(low == "false", F.lit(0).cast("bigint"))
        .when(v.rlike(_INTEGER_TEXT), v.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def epoch_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch seconds to a timestamp (an instant; shown in the session time zone)."""
    return F.timestamp_seconds(_col(c))


def nested_to_text(c: ColumnOrName, style: str = "json") -> Column:
    """Render a struct or array as text.

    ``json`` gives compact JSON with fields in schema order and null fields left out; a null value
    stays null. ``cast`` gives Spark's positional text form, such as ``{x, null}``.
    """
    v = _col(c)
    if style == "json":
        return F.to_json(v)
    if style == "cast":
        return v.cast("string")
    raise ValueError(f"unknown style {style!r}")


def typed_field(c: ColumnOrName, data_type: str) -> Column:
    """Read a field as the given type; text that does not convert gives null."""
    return _col(c).try_cast(data_type)
