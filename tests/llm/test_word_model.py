"""The run model of trusted text against a plain Kneser-Ney count, on text made up for this test."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventide.llm import language_model


def test_unknown_words_are_rejected(spark):
    rng = np.random.default_rng(5)
    parts = ["ba", "ko", "ri", "tu", "me", "sa", "lo", "ni", "de", "fu"]
    words = ["".join(rng.choice(parts, 4)) for _ in range(400)]
    text = lambda known: " ".join(rng.choice(known, 200))
    trusted = spark.createDataFrame([(i, text(words[:200]), "x") for i in range(80)], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(100, text(words[:200]), "x"), (101, text(words[200:]), "x"), (102, " ", "x"), (102, " ", "x")], "doc_id long, text string, lang string")
    got = [(r.doc.doc_id, r.kept) for r in language_model.judge_documents(docs, trusted).collect()]
    assert sorted(got) == [(100, True), (101, False), (102, True), (102, True)]


def _plain_model(texts: list[bytes], order: int, pruned_from: int):
    """Probability of a byte after others, by recursion over plain counts."""
    counts = {order: Counter()}
    for t in texts:
        padded = b"\n" * (order - 1) + t
        counts[order].update(padded[i : i + order] for i in range(len(t)))
    for m in range(order - 1, 0, -1):
        counts[m] = Counter(run[1:] for run in counts[m + 1])
    cuts, after = {}, {m: defaultdict(list) for m in counts}
    for m, found in counts.items():
        n1, n2, n3, n4 = (max(1, sum(n == k for n in found.values())) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        cuts[m] = [min(max(k - (k + 1) * y * b / a, 0.1), k) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        if m >= pruned_from:
            cuts[m][0] = 1
        for run, n in found.items():
            after[m][run[:-1]].append(n)

    def p(run: bytes) -> float:
        if not run:
            return 1 / 256
        m, shorter = len(run), p(run[1:])
        followers = after[m].get(run[:-1])
        if not followers:
            return shorter
        cut = lambda n: cuts[m][min(n, 3) - 1] if n else 0
        n = counts[m][run]
        return (n - cut(n) + sum(map(cut, followers)) * shorter) / sum(followers)

    return p


@pytest.mark.parametrize("rows", [language_model.MODEL_ROWS, 0])
def test_surprise_equals_a_plain_count(spark, monkeypatch, rows):
    """Once with the model in every task, once with the documents' runs joined to it."""
    monkeypatch.setattr(language_model, "MODEL_ROWS", rows)
    rng = np.random.default_rng(2)
    text = lambda n: "".join(rng.choice(list("abcdé \n"), n, p=[0.3, 0.2, 0.15, 0.1, 0.05, 0.15, 0.05]))
    texts, others = [text(int(n)) for n in rng.integers(1, 400, 40)], [text(300), "zzz", "a", "", None, " ", "東京 abc" * 50]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    p = _plain_model([t.encode() for t in texts], language_model.ORDER, language_model.PRUNED_FROM)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:5] + others + others[:1])], "id long, text string")
    found = language_model.surprises(docs, model).collect()
    assert len(found) == 13
    for r in found:
        data = (r.doc.text or "").encode()
        if not data.strip():
            assert r.surprise is None
            continue
        padded = b"\n" * (language_model.ORDER - 1) + data
        want = -sum(math.log(p(padded[i : i + language_model.ORDER])) for i in range(len(data))) / len(data)
        assert r.surprise == pytest.approx(want, rel=1e-4)
