"""Very long texts, names that only look like menus, and gaps between turns, on rows made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tokenizers

from eventide.llm import language_id, packing, quote_links


def test_long_white_space_is_packed(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [" " * 1_000_000 + "x", "a" + "\n" * 1_000_000, "plain text", "a" + " \n" * 300_000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(docs, packing.ranks_file(folder)).orderBy("doc_id", "start").collect()
    plain = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        got = np.frombuffer(b"".join(r.ids for r in pieces if r.doc_id == i), "<u4")
        assert got.tolist() == plain.encode(text, add_special_tokens=False).ids + [packing.END_ID]


def test_language_of_very_long_varied_text(spark, sf001):
    """A megabyte of words that hold nearly every run of letters, each language with endings of its own."""
    rng = random.Random(4)
    endings = {"x": ["ing", "tion", "the"], "y": ["ung", "sch", "der"]}
    word = lambda lang: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(1, 4))) + rng.choice(endings[lang])
    text = lambda lang, n: " ".join(word(lang) for _ in range(n))
    labelled = spark.createDataFrame([(i, text("xy"[i % 2], 300), "xy"[i % 2]) for i in range(200)], "doc_id long, text string, lang string")
    model = language_id.learn(labelled)
    docs = spark.createDataFrame([("x", text("x", 200_000)), ("y", text("y", 200_000)), ("x", text("x", 50))], "lang string, text string")
    found = docs.select("lang", language_id.predict(docs["text"], model, spark).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred for r in found)


def test_replies_across_missing_turns(spark):
    rows = [(1, 0, "u", "a"), (1, 2, "a", "b"), (1, 5, "u", "c"), (2, 7, "u", "d")]
    got = quote_links.linked_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn): (r.reply_to, r.thread, r.depth) for r in got} == {(1, 0): (None, 0, 0), (1, 2): (0, 0, 1), (1, 5): (2, 0, 2), (2, 7): (None, 7, 0)}
