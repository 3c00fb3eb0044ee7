"""Text and coordinate cleansing expressions for directory records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_address(*parts: ColumnOrName, sep: str = " | ") -> Column:
    """Join the non-null address lines with ``sep``; all lines null gives an empty string.

    ``concat_ws`` skips nulls, so a missing middle line leaves no dangling or doubled separator.
    """
    return F.concat_ws(sep, *[_col(p) for p in parts])


def normalize_category(c: ColumnOrName) -> Column:
    """Trim spaces and lower-case; null stays null."""
    return F.lower(F.trim(_col(c)))


def normalize_title(c: ColumnOrName) -> Column:
    """Title-case each space-separated word, trim spaces and collapse runs of spaces into one.

    Only the space character separates words and is trimmed; tabs and other whitespace stay.
    """
    return F.regexp_replace(F.trim(F.initcap(_col(c))), " {2,}", " ")


def parse_decimal_comma(c: ColumnOrName) -> Column:
    """Turn every comma into a point and parse as double. Only plain numbers and NaN count; other or
    blank text gives null."""
    text = F.translate(_col(c), ",", ".")
    plain = text.rlike(r"^\s*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\s*$")
    return F.when(plain, text.try_cast("double"))


def reset_out_of_range(c: ColumnOrName, lo: float, hi: float, fill: float = 0.0) -> Column:
    """Values outside ``[lo, hi]``, NaN included, become ``fill``; null stays null."""
    v = _col(c)
    return F.when(v.isNull(), F.lit(None).cast("double")).when(
        v.between(lo, hi), v
    ).otherwise(F.lit(fill).cast("double"))
