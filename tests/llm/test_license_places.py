"""License notices against a plain search of the whole text; all notices are made up for these tests."""

from __future__ import annotations

import random
import re

from eventide.llm import license_scan

NAMES = ("Apache License, Version 2.0", "CC BY-NC-SA 4.0", "MIT", "GPL v3", "GNU Lesser General Public License 2.1", "BSD 3-Clause", "All rights reserved", "Copyright (c) 2019",
         "Creative Commons Attribution Non-Commercial No Derivatives License Version 4.0")


def plain_search(text: str) -> set[tuple]:
    words = " " + re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ", text.translate({i: i + 32 for i in range(65, 91)}) + " ").lstrip(" ")
    found = [(r.label, r.priority, r.confidence, *m.span()) for r in license_scan.RULES for m in re.finditer(f"(?<= ){r.pattern}(?= )", words)]

    def within(x: tuple, y: tuple) -> bool:
        return y[3] <= x[3] and y[4] >= x[4] and (y[1], y[4] - y[3]) > (x[1], x[4] - x[3]) and (y[1] > x[1] or y[1] == x[1])

    return {x for x in found if not any(within(x, y) for y in found)}


def test_places_equal_a_plain_search(spark):
    rng = random.Random(5)
    notice = lambda: rng.choice(("Redistribute it and/or modify it under the terms of the ", "licensed under ", "größe 𝒳 ", "")) + rng.choice(NAMES) + rng.choice((" license. ", "; ", "\n"))
    texts = ["".join(notice() for _ in range(n)) for n in (0, 1, 3, 40, 400)]
    # one long notice at many places around the end of a part
    texts += ["x" * (license_scan.PART - k) + " licensed under the terms of the " + NAMES[-1] for k in range(0, 160, 9)]
    got = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: set(map(tuple, r.detections)) for r in got} == {i: plain_search(t) for i, t in enumerate(texts)}


def test_many_notices_in_one_text(spark):
    docs = spark.createDataFrame([(1, "Licensed under the MIT license.\n" * 10_000)], "doc_id long, text string")
    (row,) = license_scan.scan(docs).collect()
    assert row.labels == "mit" and len(row.detections) == 10_000 and row.detections[-1].end - row.detections[0].first == 10_000 * 31 - 1
