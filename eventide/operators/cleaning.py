"""Row-level cleaning of typed events, as applied before they are stored.

Each function is a ``DataFrame -> DataFrame`` transform that works on batch and
streaming frames alike and stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..schemas import BY_NAME, TEXT_WIDTH

TEXT_WIRE_FIELDS = ("event", "sessionId", "timestamp", "itemId", "category")


def filter_valid_session(df: DataFrame, col: str = "sessionId") -> DataFrame:
    """Keep events whose session id is neither null nor ``''``.

    Nothing is trimmed: ``' '`` and ``'0'`` are kept. No other field is tested.
    """
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit("")))


def blank_to_null(df: DataFrame, cols: Iterable[str] = TEXT_WIRE_FIELDS) -> DataFrame:
    """Turn exactly ``''`` into null in the given text columns (those present)."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: text.blank_to_null(F.col(c)) for c in present})


def default_missing_ints(df: DataFrame, cols: Iterable[str] = ("price", "quantity")) -> DataFrame:
    """A missing (null) price or quantity becomes 0; other values are unchanged."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("int") for c in cols})


def project_rows(df: DataFrame, kind: str, keep: Iterable[str] = ()) -> DataFrame:
    """Shape typed events of ``kind`` into its table's columns, matched by name.

    The ``event`` field is dropped and fields are renamed to snake case. For clicks,
    ``item_id`` precedes ``category`` in the table while the wire order is the
    reverse; selecting by name keeps them from being swapped. ``keep`` columns are
    carried in front.
    """
    k = BY_NAME[kind]
    return df.select(*keep, *[F.col(src).alias(col) for col, src in k.columns])


def enforce_column_width(df: DataFrame, cols: Iterable[str], width: int = TEXT_WIDTH,
                         flag: str | None = "too_long", strict: bool = False) -> DataFrame:
    """Apply the tables' text width limit.

    A value longer than ``width`` characters is cut to ``width`` when only spaces
    follow; otherwise it is left as is and ``flag`` (when given) is set. In
    ``strict`` mode the first value that does not fit fails the job instead.
    """
    cols = [c for c in cols if c in df.columns]
    if strict:
        return _strict_width(df, cols, width)
    over = F.lit(False)
    for c in cols:
        over = over | text.overflows(F.col(c), width)
    # the flag reads the values before they are cut, which keeps both expressions small
    flagged = df.withColumn(flag, over) if flag else df
    return flagged.withColumns({c: text.fit_width(F.col(c), width) for c in cols})


def _strict_width(df: DataFrame, cols: list[str], width: int) -> DataFrame:
    """Cut fitting values; raise on the first value that does not fit. The check is
    part of the column's own expression, so it runs whenever the column is used."""
    checked = {}
    for c in cols:
        checked[c] = F.when(text.overflows(F.col(c), width),
                            F.raise_error(F.concat(F.lit(f"value of {c} longer than {width} characters: "),
                                                   F.substring(F.col(c), 1, 40))).cast("string")
                            ).otherwise(text.fit_width(F.col(c), width))
    return df.withColumns(checked)
