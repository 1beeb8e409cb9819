"""Column rules for event text: empty to null, the table width limit, text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import TEXT_WIDTH


def blank_to_null(c: Column) -> Column:
    """Exactly ``''`` becomes null; white space, case and Unicode are kept."""
    return F.nullif(c, F.lit(""))


def overflows(c: Column, width: int = TEXT_WIDTH) -> Column:
    """True when the value does not fit ``width`` characters even after cutting
    trailing spaces (U+0020 only). Null is false."""
    return F.coalesce(F.char_length(F.rtrim(c)) > F.lit(width), F.lit(False))


def fit_width(c: Column, width: int = TEXT_WIDTH) -> Column:
    """A value longer than ``width`` characters whose excess is all spaces is cut to
    ``width``; every other value is unchanged (check :func:`overflows` for the rest)."""
    return F.when((F.char_length(c) > F.lit(width)) & ~overflows(c, width),
                  F.substring(c, 1, width)).otherwise(c)


def text_form(c: Column, width: int = TEXT_WIDTH) -> Column:
    """Classify a text value: null, empty, blank (spaces only), too_long, padded, plain."""
    return (F.when(c.isNull(), F.lit("null"))
            .when(c == F.lit(""), F.lit("empty"))
            .when(F.rtrim(c) == F.lit(""), F.lit("blank"))
            .when(F.char_length(F.rtrim(c)) > F.lit(width), F.lit("too_long"))
            .when(F.startswith(c, F.lit(" ")) | F.endswith(c, F.lit(" ")), F.lit("padded"))
            .otherwise(F.lit("plain")))
