"""The project's JSON mapping rules for event messages, as Spark column work.

A JSON message maps onto a record kind with these rules:

* the text ``null`` (JSON white space around it allowed) is a null record: no
  row, and not an error (``null_literal``);
* a null value, empty or unparsable text, anything but an object, or an object
  with a key the kind does not have is ``bad``;
* otherwise the message is ``ok``: missing or null text fields are null, escapes
  are resolved; ``price`` and ``quantity`` accept a JSON number, cut toward zero, or
  an integer written as a string, and default to 0 when missing, null or ``""``. Any other value, or one outside the 32-bit range, makes the message bad.

Key order and white space do not matter; of a repeated key the last value counts; text after the object makes the message bad. Parsing reads every field as text
(``from_json`` with string fields keeps the source text of numbers), so the rules
above are applied by plain expressions and stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import BY_NAME, EVENT_FIELDS

OK, BAD, NULL_LITERAL = "ok", "bad", "null_literal"

_INT_TEXT = r"^-?[0-9]+\z"
_JSON_NULL = r"^[ \t\r\n]*null[ \t\r\n]*\z"

#: Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_ALL_STRINGS = ", ".join(f"`{f}` STRING" for f in EVENT_FIELDS)


def json_int(raw: Column, number: Column) -> tuple[Column, Column]:
    """(value, valid) for a price or quantity given as its text, and as a double if it is a JSON number."""
    missing, whole = raw.isNull() | (raw == F.lit("")), raw.rlike(_INT_TEXT)
    in_range = ~whole & number.between(-2147483648.0, 2147483647.999999)
    cut = F.when(in_range, F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number)).cast("int"))
    value = F.when(missing, F.lit(0)).when(whole, raw.try_cast("int")).otherwise(cut)
    return value, value.isNotNull()


def is_one_value(text: Column) -> Column:
    """True where the text is one JSON value with nothing after it.

    ``from_json`` stops reading after the first value. In brackets and in braces, whatever follows
    the value must close both, which no text can.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    named = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT)["v"]
    return F.coalesce(F.size(listed) == 1, F.lit(False)) & named.isNotNull()


def parse_frame(df: DataFrame, text: str, kind: str, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``kind``, ``status`` and every field of :data:`EVENT_FIELDS` for
    each JSON message in column ``text`` of record kind ``kind`` ("buy" or "click").

    The text is parsed once into its own projection (keys and string fields);
    the rules then read those columns, so no branch parses the text again.
    """
    parsed = df.select(*keep, F.col(kind).alias("__kind"), F.col(text).alias("__text"),
                       F.json_object_keys(F.col(text)).alias("__keys"),
                       F.from_json(F.col(text), _ALL_STRINGS, STRICT).alias("__j"),
                       F.from_json(F.col(text), "price DOUBLE, quantity DOUBLE", STRICT).alias("__n"),
                       is_one_value(F.col(text)).alias("__whole"))
    is_buy = F.col("__kind") == F.lit("buy")
    allowed = F.when(is_buy, F.array(*[F.lit(f) for f in BY_NAME["buy"].wire_names])) \
        .otherwise(F.array(*[F.lit(f) for f in BY_NAME["click"].wire_names]))
    price, price_ok = json_int(F.col("__j.price"), F.col("__n.price"))
    qty, qty_ok = json_int(F.col("__j.quantity"), F.col("__n.quantity"))
    shape_ok = F.col("__whole") & F.col("__keys").isNotNull() & (F.size(F.array_except(F.col("__keys"), allowed)) == 0)
    status = (F.when(F.col("__text").isNull(), F.lit(BAD))
              .when(F.col("__text").rlike(_JSON_NULL), F.lit(NULL_LITERAL))
              .when(~shape_ok, F.lit(BAD))
              .when(is_buy & ~(price_ok & qty_ok), F.lit(BAD))
              .otherwise(F.lit(OK)))
    judged = parsed.select(*keep, "__kind", "__j", status.alias("status"), price.alias("__price"),
                           qty.alias("__qty"))
    ok = F.col("status") == F.lit(OK)
    buy = F.col("__kind") == F.lit("buy")
    fields = []
    for f in EVENT_FIELDS:
        if f == "price":
            fields.append(F.when(ok & buy, F.col("__price")).cast("int").alias(f))
        elif f == "quantity":
            fields.append(F.when(ok & buy, F.col("__qty")).cast("int").alias(f))
        elif f == "category":
            fields.append(F.when(ok & ~buy, F.col(f"__j.{f}")).alias(f))
        else:
            fields.append(F.when(ok, F.col(f"__j.{f}")).alias(f))
    return judged.select(*keep, F.col("__kind").alias(kind), "status", *fields)
