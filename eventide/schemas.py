"""Event kinds of the shop: their topics, wire fields and table columns.

Two kinds of event travel the system. A *buy* (purchase) and a *click* are each a
flat Avro record on their own topic and end up as rows of their own table. The
topic decides the kind; the record's own ``event`` field is never tested.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T

# Text columns of the stored tables hold at most this many characters.
TEXT_WIDTH = 255


@dataclass(frozen=True)
class EventKind:
    name: str                    # short name: "buy" or "click"
    topic: str                   # Avro topic the kind is published on
    json_topic: str              # topic carrying the same events as JSON text
    table: str                   # stored table name
    group: str                   # consumer group of the ingest flow
    wire: tuple[tuple[str, str], ...]     # (field, "string" | "int") in wire order
    columns: tuple[tuple[str, str], ...]  # stored columns (snake case) from wire field, table order

    @property
    def wire_names(self) -> list[str]:
        return [f for f, _ in self.wire]

    @property
    def text_fields(self) -> list[str]:
        return [f for f, t in self.wire if t == "string"]

    @property
    def int_fields(self) -> list[str]:
        return [f for f, t in self.wire if t == "int"]

    @property
    def stored_text_fields(self) -> list[str]:
        """Wire text fields that reach the table (``event`` is dropped)."""
        return [src for _, src in self.columns if src in self.text_fields]

    @property
    def table_columns(self) -> list[str]:
        return ["idx"] + [c for c, _ in self.columns]

    def table_schema(self) -> T.StructType:
        fields = [T.StructField("idx", T.LongType(), False)]
        for col, src in self.columns:
            typ = T.IntegerType() if src in self.int_fields else T.StringType()
            fields.append(T.StructField(col, typ, True))
        return T.StructType(fields)

    def avro_schema(self) -> str:
        """The record's Avro schema as JSON text."""
        fields = []
        for f, t in self.wire:
            if t == "string":
                fields.append({"name": f, "type": ["null", "string"], "default": None})
            else:
                fields.append({"name": f, "type": "int"})
        record = "BuyEvent" if self.name == "buy" else "ClickEvent"
        return json.dumps({"type": "record", "namespace": "com.events",
                           "name": record, "fields": fields})


BUY = EventKind(
    name="buy",
    topic="buy_events",
    json_topic="buy_events_json",
    table="buy_events",
    group="Buy-group",
    wire=(("event", "string"), ("sessionId", "string"), ("timestamp", "string"),
          ("itemId", "string"), ("price", "int"), ("quantity", "int")),
    columns=(("session_id", "sessionId"), ("timestamp", "timestamp"), ("item_id", "itemId"),
             ("price", "price"), ("quantity", "quantity")),
)

CLICK = EventKind(
    name="click",
    topic="click_events",
    json_topic="click_events_json",
    table="click_events",
    group="Click-group",
    wire=(("event", "string"), ("sessionId", "string"), ("timestamp", "string"),
          ("category", "string"), ("itemId", "string")),
    # item_id comes before category in the table, unlike on the wire
    columns=(("session_id", "sessionId"), ("timestamp", "timestamp"), ("item_id", "itemId"),
             ("category", "category")),
)

KINDS = (BUY, CLICK)
BY_NAME = {k.name: k for k in KINDS}

# Union of all wire fields, in one fixed order, used for decoded frames of mixed kinds.
EVENT_FIELDS = ("event", "sessionId", "timestamp", "itemId", "category", "price", "quantity")
INT_FIELDS = ("price", "quantity")

# Columns of a topic log as a stream source gives them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])


def fields_from_registry_schema(schema_json: str) -> list[tuple[str, str]]:
    """(name, "string"|"int") pairs of a registered Avro record schema, in order."""
    doc = json.loads(schema_json)
    out = []
    for f in doc["fields"]:
        t = f["type"]
        if isinstance(t, list):
            branches = [b for b in t if b != "null"]
            out.append((f["name"], branches[0] if branches else "null"))
        else:
            out.append((f["name"], t))
    return out
