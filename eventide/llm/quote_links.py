"""Rebuild who replies to whom from the passages that messages quote, and take the quotes out.

A line that begins with ``>`` marks is quoted, and the number of marks is its level. Each
quoted line is hashed without regard to case, spaces and marks, and joined to the lines
that earlier messages of the same conversation wrote themselves. A message replies to the one that its
outermost quotes match most; without a known quote it replies to the turn just before it.
Only DataFrame functions are used, and a conversation of any length spreads over tasks.

Defined results: a null text is empty; messages without a conversation or turn are threads of
their own; of repeated rows each is returned, with the same links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import previous_in_order
from eventide.session import materialize

QUOTED = r"^[ \t]*>[ \t>]*"


def own_text(text: Column) -> Column:
    """The lines that are not quotes, without blank lines around them."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: ~x.rlike(QUOTED))
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+\z", "")


def _hashed(lines: Column) -> Column:
    """(level, hash) of each line that has letters or digits."""
    marks = lambda x: F.length(F.regexp_replace(F.regexp_extract(x, QUOTED, 0), "[^>]", ""))
    plain = lambda x: F.lower(F.regexp_replace(F.regexp_replace(x, QUOTED, ""), r"\s+", ""))
    return F.transform(F.filter(lines, lambda x: x.rlike(r"[\p{L}\p{N}]")), lambda x: F.struct(marks(x).alias("level"), F.xxhash64(plain(x)).alias("line")))


def reply_links(messages: DataFrame) -> DataFrame:
    """Each message's parent by quotes: conv_id, turn, reply_to and quoted_lines (how many of them matched)."""
    lines = (messages.where("conv_id is not null and turn is not null")
             .select("conv_id", "turn", F.explode(_hashed(F.split("text", "\n"))).alias("l")).select("conv_id", "turn", "l.*"))
    lines = materialize(lines.distinct(), "message-lines")
    # a line that several messages wrote belongs to the first of them
    written = materialize(lines.where("level = 0").groupBy("conv_id", "line").agg(F.min("turn").alias("source")), "written-lines")
    matched = lines.where("level > 0").join(written, ["conv_id", "line"]).where("source < turn")
    votes = matched.groupBy("conv_id", "turn", "source").agg(F.min("level").alias("level"), F.count("*").alias("n"))
    best = F.max(F.struct((-F.col("level")).alias("near"), "n", "source")).alias("best")
    return votes.groupBy("conv_id", "turn").agg(best).select("conv_id", "turn", F.col("best.source").alias("reply_to"), F.col("best.n").alias("quoted_lines"))


def threads(replies: DataFrame) -> DataFrame:
    """For each message (conv_id, turn, reply_to): the turn that began its thread, and its depth there.

    Every message looks up its ancestor's ancestor, so the distance covered doubles with each round.
    """
    up = materialize(replies.select("conv_id", "turn", F.coalesce("reply_to", "turn").alias("thread"), F.col("reply_to").isNotNull().cast("long").alias("depth")), "threads")
    while True:
        above = up.where("depth > 0").select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("top"), F.col("depth").alias("more"))
        moved = materialize(up.join(above, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("top", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), "more"), "threads")
        up = moved.drop("more")
        if moved.where("more is not null").isEmpty():
            return up


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Messages (conv_id, turn, role, text) without quotes, each with its parent and thread.

    Ordered by ``thread`` and ``turn``, a conversation reads with every message after the one it answers.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    keys = messages.where("conv_id is not null and turn is not null").select("conv_id", "turn").distinct()
    before = previous_in_order(keys, ["conv_id"], ["turn"], ["turn"]).select("conv_id", "turn", F.col("prev_turn").alias("before"))
    replies = keys.join(reply_links(messages), ["conv_id", "turn"], "left").join(before, ["conv_id", "turn"], "left")
    replies = materialize(replies.select("conv_id", "turn", F.coalesce("reply_to", "before").alias("reply_to"), F.coalesce("quoted_lines", F.lit(0)).alias("quoted_lines")), "replies")
    links = replies.join(threads(replies), ["conv_id", "turn"])
    return (messages.join(links, ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), "turn", "reply_to",
                    F.coalesce("quoted_lines", F.lit(0)).alias("quoted_lines"), "role", own_text(F.col("text")).alias("text")))
