"""Event time: the ``timestamp`` text of an event, read as a UTC instant.

Producers write ISO-8601 UTC text such as ``2024-03-01T10:05:00.123456Z``, with no
fraction on whole seconds. Only that shape counts as a time: ``YYYY-MM-DDTHH:MM:SS``,
an optional ``.`` and 1 to 6 digits, then ``Z``, with a valid date and time.
Everything else (padded, lower case, offsets, epoch numbers) is not a time.

All results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"


def _part(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def event_time(c: Column) -> Column:
    """The instant written in ``c``, or null when the text is not ISO-8601 UTC."""
    shaped = c.rlike(ISO_UTC_PATTERN)
    seconds = F.substring(c, F.lit(18), F.char_length(c) - F.lit(18)).try_cast("decimal(8,6)")
    made = F.try_make_timestamp(_part(c, 1, 4), _part(c, 6, 2), _part(c, 9, 2),
                                _part(c, 12, 2), _part(c, 15, 2), seconds, F.lit("UTC"))
    return F.when(shaped & (_part(c, 18, 2) < F.lit(60)), made)


_ANY_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:[0-5][0-9])?\z"
_EPOCH_MILLIS = r"^[0-9]{13}\z"


def any_time(c: Column) -> Column:
    """The instant written in ``c`` in any of the usual ways, or null.

    Read are a date and a time with a ``T`` or one space between them, up to six decimals, and ``Z``, an offset of up
    to 14 hours or nothing (which means UTC); and 13 digits, the milliseconds since 1970.
    """
    part = lambda i: F.regexp_extract(c, _ANY_PATTERN, i)
    made = F.try_make_timestamp(*[part(i).try_cast("int") for i in range(1, 6)], part(6).try_cast("decimal(8,6)"), F.lit("UTC"))
    zone = part(7)
    minutes = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")
    shift = F.when(zone.isin("", "Z"), 0).when(minutes <= 14 * 60, F.when(F.startswith(zone, F.lit("-")), -minutes).otherwise(minutes))
    written = F.timestamp_micros(F.unix_micros(made) - shift.cast("long") * 60_000_000)
    return (F.when(c.rlike(_EPOCH_MILLIS), F.timestamp_millis(c.try_cast("long")))
            .when(c.rlike(_ANY_PATTERN) & (part(6).try_cast("decimal(8,6)") < 60), written))


def event_date(c: Column) -> Column:
    """UTC calendar date of the event time (null when there is none)."""
    return F.when(event_time(c).isNotNull(), F.to_date(F.substring(c, 1, 10)))


def event_hour(c: Column) -> Column:
    """Start of the UTC hour holding the event time."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(event_time(c)) / 3600) * 3600)


def is_event_time(c: Column) -> Column:
    """True when the text is a readable ISO-8601 UTC time (never null)."""
    return F.coalesce(event_time(c).isNotNull(), F.lit(False))


def timestamp_form(c: Column) -> Column:
    """null, empty, iso (a readable event time), digits (ASCII digits only) or other."""
    return (F.when(c.isNull(), F.lit("null"))
            .when(c == F.lit(""), F.lit("empty"))
            .when(is_event_time(c), F.lit("iso"))
            .when(c.rlike(r"^[0-9]+\z"), F.lit("digits"))
            .otherwise(F.lit("other")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")
