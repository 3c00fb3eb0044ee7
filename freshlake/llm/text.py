"""Words, and small expression helpers, shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters. Lower-casing, where
an operator asks for it, changes the letters A to Z only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD_GAP = r"[\x20\x09-\x0D]+"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return let(body, lambda b: F.when(b == "", F.array().cast("array<string>")).otherwise(F.split(b, WORD_GAP)))


def count_words(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null and blank texts."""
    return F.size(words(text)).cast("long")


def lowered_words(raw: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order, with A to Z lower-cased; none for null."""
    return raw.translate(_LOWER).split() if raw else []
