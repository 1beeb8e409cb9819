"""Document operators against plain versions on small rows made up for these tests, odd rows included."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import decontamination, language_id, language_model, license_scan, near_duplicates, packing, quality_rules
from eventide.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i * i % 997}" for i in range(3000))
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "Déjà vu"), (5, "a b c\na b c\n\na b c " * 9), (6, LONG), (7, LONG), (7, LONG), (None, LONG), (8, "# $ <x>"), (9, "x" * 5000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and long texts, with a column whose name an operator uses itself."""
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumns({"lang": F.lit(None).cast("string"), "kept": F.lit("mine"), "stats": F.lit(1)})


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    found = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if found[run] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_count(odd):
    got = quality_rules.judge_documents(odd, []).select("doc.text", *[f"stats.{s}" for s in quality_rules.TEXT_STATS[:5]]).collect()
    assert len(got) == len(ODD) and all(tuple(r[1:]) == _counts(r[0]) for r in got)


def test_learned_rules_find_unseen_junk(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rules = quality_rules.quality_rules(docs.where("doc_id % 2 = 0"), labels)
    judged = quality_rules.judge_documents(docs.where("doc_id % 2 = 1"), rules).select("doc.doc_id", "kept", "base_failed").join(labels, "doc_id").toPandas()
    assert not judged[judged.quality == 0].kept.mean() > 0.1
    assert judged[(judged.quality == 1) & ~judged.base_failed].kept.mean() > 0.98


def test_rules_without_labels_of_both_kinds(odd, spark):
    assert quality_rules.quality_rules(odd, spark.createDataFrame([], "doc_id long, quality int")) == []
    kept = quality_rules.keep_good(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert kept.columns == odd.columns and all(r.kept == "mine" for r in kept.collect())


def test_unseen_junk_is_judged(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    trusted = language_model.trusted_text(docs.where("doc_id % 2 = 0"), labels)
    judged = language_model.judge_documents(docs.where("doc_id % 2 = 1"), trusted).select("doc.doc_id", "kept").join(labels, "doc_id").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.98 and judged[judged.quality == 0].kept.mean() < 0.2


def test_nothing_trusted_keeps_everything(odd, spark):
    kept = language_model.keep_fluent(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert kept.count() == len(ODD) and kept.columns == odd.columns


def _groups(texts: dict[int, str], width: int, percent: int) -> dict[int, int]:
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i in texts}


@pytest.mark.parametrize("small, block", [(32, 256), (2, 3)])
def test_near_copies_equal_all_pairs(spark, monkeypatch, small, block):
    monkeypatch.setattr(near_duplicates, "SMALL_GROUP", small)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = np.random.default_rng(3)
    base = [f"v{k}" for k in rng.integers(0, 500, 120)]
    texts = {0: "", 1: "one two", 2: "One TWO", 3: "one two three"}
    for i in range(4, 60):
        words = list(base)
        for k in rng.integers(0, 120, int(rng.integers(0, 7))):
            words[k] = f"n{rng.integers(0, 10_000)}"
        texts[i] = " ".join(words)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=4).collect()
    assert {r.doc_id: r.component_id for r in got} == _groups(texts, 4, 80)


def test_near_copies_of_odd_rows(odd):
    kept = near_duplicates.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 8, 9]
    assert near_duplicates.near_duplicate_groups(odd.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 140)}


def test_edited_benchmark_passages_are_found(spark, odd):
    item = [f"q{k}" for k in range(40)]
    edited = [w if k % 9 else "changed" for k, w in enumerate(item)]
    docs = spark.createDataFrame([(1, "before " * 50 + " ".join(item).upper() + " after"), (2, " ".join(edited)), (3, " ".join(item[:10])), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, "too short"), (10, None)], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.first_word, r.end_word) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert got[1] == (7, 50, 90) and set(got) == {1, 2}
    assert decontamination.keep_clean(odd, benchmark).count() == len(ODD)
    assert decontamination.keep_clean(odd, benchmark.limit(0)).count() == len(ODD)


def test_packing_is_an_exact_round_trip(spark, odd):
    import os

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    docs = odd.where("doc_id <> 7")
    pieces = packing.pack(docs, packing.ranks_file(folder), length=64).toPandas().sort_values(["doc_id", "start"])
    for doc_id, text in ODD:
        if doc_id not in (None, 7):
            own = pieces[pieces.doc_id == doc_id]
            assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence.offset + sequence.ids.map(len) // 4
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends.max() <= 64


def test_hilbert_keys_visit_neighbours():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_language_of_unseen_documents(spark, sf001, odd):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = language_id.language_id_job(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.97 and got.score.between(0, 1).all()
    assert language_id.learn(odd) is None
    assert {r[0] for r in odd.select(language_id.predict(F.col("text"), None, spark)["lang_pred"]).collect()} == {"und"}


def test_license_notices(spark):
    texts = [(1, "Licensed under the Apache License, Version 2.0."), (2, "CC-BY; cc by nc 4.0 license; CC\nBY"), (3, "GNU General Public License"),
             (4, "nothing"), (5, None), (6, "All rights reserved. all RIGHTS reserved")]
    got = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (got[1].labels, got[1].n_base) == ("apache-2.0", 0)
    assert (got[2].base_labels, got[2].n_base, got[2].first_word, got[2].last_word) == ("cc-by", 3, 0, 8)
    assert (got[3].base_labels, got[3].first_word) == ("gpl", 1)
    assert (got[4].labels, got[5].n_words, got[5].labels) == ("", 0, "")
    assert (got[6].n_base, got[6].last_word, got[6].n_words) == (2, 3, 6)
