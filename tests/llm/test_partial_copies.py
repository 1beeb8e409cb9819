"""Benchmark items copied in part, made up for this test."""

from __future__ import annotations

from eventide.llm import decontamination


def test_long_stretches_of_an_item_are_found(spark):
    item = [f"q{k}" for k in range(150)]
    loose = [w if k % 3 else "changed" for k, w in enumerate(item[:60])]
    docs = [(1, ["before"] * 7 + item[100:130] + ["after"]), (2, item[20:32]), (3, loose), (4, item[:30] + ["other"] * 25 + item[60:90])]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in docs], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.first_word, r.end_word) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert set(got) == {1, 4} and got[1] == (7, 37)
