"""Decode topic messages into typed events, and shape them into stored rows.

The topic decides the record kind: ``buy_events`` messages are read with the buy
schema and ``click_events`` messages with the click schema, whatever their header
says. A click record on the buy topic is read as a buy if its bytes allow.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import avro, text
from ..schemas import BUY, CLICK, KINDS, TEXT_WIDTH
from . import cleaning

STORED_TEXT = ("session_id", "timestamp", "item_id", "category")
STORED_COLUMNS = ("session_id", "timestamp", "item_id", "category", "price", "quantity")

TOO_LONG = "too_long"


def kind_of_topic(topic: Column | None = None) -> Column:
    """Record kind for a topic name: ``buy``, ``click``, or null for other topics."""
    topic = F.col("topic") if topic is None else topic
    expr = None
    for k in KINDS:
        expr = (F.when(topic == F.lit(k.topic), F.lit(k.name)) if expr is None
                else expr.when(topic == F.lit(k.topic), F.lit(k.name)))
    return expr


def decode_messages(messages: DataFrame, kind: str | None = None) -> DataFrame:
    """Decode every message, labelling each with a ``decode_error`` (null when fine).

    ``messages`` needs ``topic`` and ``value``; other columns pass through. With
    ``kind`` unset the topic decides the schema and messages of other topics are
    dropped; with ``kind`` set every message is read with that schema.
    """
    if kind is None:
        staged = messages.where(F.col("topic").isin([k.topic for k in KINDS])) \
            .withColumn("kind", kind_of_topic())
    else:
        staged = messages.withColumn("kind", F.lit(kind))
    return avro.decode_column(staged, "kind")


def decoded_events(messages: DataFrame, kind: str | None = None) -> DataFrame:
    """Only the messages that decode, with their fields exactly as decoded."""
    return decode_messages(messages, kind).where(F.col("decode_error").isNull()).drop("decode_error")


def malformed_messages(decoded: DataFrame) -> DataFrame:
    """Messages that did not decode, with the reason in ``reason``."""
    return decoded.where(F.col("decode_error").isNotNull()).withColumnRenamed("decode_error", "reason")


def stored_rows(events: DataFrame, keep: Iterable[str] = ("topic", "partition", "offset"),
                width: int = TEXT_WIDTH) -> DataFrame:
    """Shape decoded events into rows of the event tables, with a ``too_long`` flag.

    Keeps events with a session id (not trimmed), renames the fields to the table
    columns, turns exactly ``''`` into null and applies the width rule: text longer
    than ``width`` is cut when only spaces follow, otherwise ``too_long`` is true
    and the row must not be stored. ``category`` is null on buys, ``price`` and
    ``quantity`` on clicks.
    """
    kept = cleaning.filter_valid_session(events)
    rows = kept.select(*keep, "kind",
                       F.col("sessionId").alias("session_id"), "timestamp",
                       F.col("itemId").alias("item_id"), "category", "price", "quantity")
    rows = cleaning.blank_to_null(rows, STORED_TEXT)
    return cleaning.enforce_column_width(rows, STORED_TEXT, width=width, flag=TOO_LONG)


def kept_rows(events: DataFrame, keep: Iterable[str] = ("topic", "partition", "offset")) -> DataFrame:
    """The rows the ingest flows store (the width rule passed)."""
    return stored_rows(events, keep).where(~F.col(TOO_LONG)).drop(TOO_LONG)


def table_rows(rows: DataFrame, kind: str, keep: Iterable[str] = ()) -> DataFrame:
    """Project stored rows onto the columns of ``kind``'s table (without ``idx``)."""
    k = BUY if kind == "buy" else CLICK
    return rows.select(*keep, *[c for c, _ in k.columns])


def is_kept(events: DataFrame) -> Column:
    """Whether an event row (wire field names) would be stored."""
    fits = F.lit(True)
    for f in ("sessionId", "timestamp", "itemId", "category"):
        if f in events.columns:
            fits = fits & ~text.overflows(F.col(f))
    return F.col("sessionId").isNotNull() & (F.col("sessionId") != F.lit("")) & fits
