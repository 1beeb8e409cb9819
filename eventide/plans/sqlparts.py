"""Shared fragments of the reference SQL (DuckDB dialect) that state query results.

The reference SQL of a query lives beside its Spark code as a constant; these
fragments keep the event-time rule the same in all of them.
"""

from __future__ import annotations

ISO_REGEX = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z"


def iso_ok(c: str) -> str:
    """SQL condition: ``c`` is ISO-8601 UTC text with a valid date and time."""
    return (f"(coalesce(regexp_full_match({c}, '{ISO_REGEX}'), false) "
            f"AND try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)")


def event_time(c: str) -> str:
    """SQL expression: the UTC instant written in ``c`` (TIMESTAMPTZ), else NULL."""
    frac = f"CAST(rpad(coalesce(nullif(regexp_extract({c}, '[.]([0-9]+)Z$', 1), ''), '0'), 6, '0') AS BIGINT)"
    return (f"(CASE WHEN {iso_ok(c)} THEN timezone('UTC', try_strptime(substr({c}, 1, 19), "
            f"'%Y-%m-%dT%H:%M:%S') + to_microseconds({frac})) END)")


def event_date(c: str) -> str:
    return f"(CASE WHEN {iso_ok(c)} THEN CAST(substr({c}, 1, 10) AS DATE) END)"
