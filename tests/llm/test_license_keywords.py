"""License notices without other words of licensing, made up for this test."""

from __future__ import annotations

from eventide.llm import license_scan


def test_every_rule_finds_its_text(spark):
    texts = ["Released under the GPL v2.", "Proprietary and Confidential", "Licensed under GPLv3", "licensed under LGPLv3", "(Licensed under AGPLv3)", "0BSD license", "success",
             "a\u2028b\u0085 c cc by d\u2029 cc by"]
    got = [(r.labels, r.first_word, r.last_word) for r in license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert [x[0] for x in got] == ["gpl-2.0", "proprietary", "gpl-3.0", "lgpl-3.0", "agpl-3.0", "0bsd", "", "cc-by"]
    assert got[-1][1:] == (2, 5)
