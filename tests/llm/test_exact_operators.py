"""Fill-in-middle, vector codes and the set join against plain versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import fill_in_middle, set_join, vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _words(rng: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


# ------------------------------------------------------------------ fill in the middle

def _plain_rearranged(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_version(spark):
    rng = random.Random(3)
    pieces = ["a", "Straße", "東京", "😀😀", " ", "\n", "\t ", " ", "\u0085", "x<P", ">", "é" * 50]
    texts = [None, "", " ", "  \n", "one", " one ", "see <P> here", "<M>", "😀", "a" * 300_000 + " é" * 100_000, " " * 1_000_000]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("form", F.lit("clashing name"))
    made = fill_in_middle.fill_in_middle(docs)
    rows = made.withColumn("restored", fill_in_middle.restored(F.col("form"), F.col("output"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain_rearranged(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")


def test_rearranging_no_rows(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# ------------------------------------------------------------------ vector codes

def _plain_codes(rows: list[tuple]) -> tuple[dict, str]:
    """Codes and errors by comparing every part with every entry."""
    rows = sorted((i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int).reshape(16, -1)) for i, v in rows)
    books = np.array([v for _, v in rows[:64]]).transpose(1, 0, 2).copy()
    assign = lambda: [((v[:, None] - books) ** 2).sum(axis=2) for _, v in rows]
    for _ in range(2):
        found = np.array([d.argmin(axis=1) for d in assign()])
        parts = np.array([v for _, v in rows])
        for k in range(16):
            for e in set(found[:, k]):
                mine = parts[found[:, k] == e, k]
                books[k, e] = mine.sum(axis=0) // len(mine)
    codes = {i: ("".join(f"{e:02x}" for e in d.argmin(axis=1)), int(d.min(axis=1).sum())) for (i, _), d in zip(rows, assign())}
    return codes, hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()


@pytest.mark.parametrize("step", [0.0, 0.25])
def test_codes_equal_a_full_search(spark, step):
    """``step`` rounds the components, so that many entries are equally near."""
    rng = np.random.default_rng(5)
    made = rng.normal(0, 0.5, (900, 32)).astype(np.float32)
    if step:
        made = np.round(made / step) * np.float32(step)
    rows = [(int(i * 7 % 900), [float(x) for x in v]) for i, v in enumerate(made)]
    odd = [(2000, None), (2001, [None] + [0.0] * 31), (2002, [float("nan")] * 32), (2003, [float("inf")] * 32), (2004, []), (2005, [0.0] * 16)]
    vectors = spark.createDataFrame([(i, v, None if i % 3 else i % 2) for i, v in rows + odd], "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("mine"))
    coded, books = vector_codes.compress(vectors)
    codes, digest = _plain_codes(rows)
    assert vector_codes.checksum(books) == digest
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == codes


def test_error_of_each_label(spark, sf001):
    rows = vector_codes.vector_codes_job(spark, sf001).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    totals: dict = {}
    for r in rows:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    assert len(rows) == len(labels) and all(r.label_error == totals[labels[r.vec_id]] for r in rows)


def test_codes_of_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 3)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress(none)[0].count() == 0


# ------------------------------------------------------------------ set join

def _shingles(text: str | None, width: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    return frozenset(runs if words else [])


def _plain_groups(texts: dict, width: int, percent: int) -> dict:
    """The smallest id that each id reaches, by comparing all pairs."""
    sets = {i: _shingles(t, width) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {i: (len(sets[i]), find(i)) for i in ids}


@pytest.mark.parametrize("width, percent", [(3, 90), (2, 70)])
def test_groups_equal_an_all_pairs_comparison(spark, width, percent):
    """Copies of texts of all sizes with edits around the limit, among them words repeated so often that sets are tiny."""
    rng = random.Random(width)
    texts = [None, "", " \n", "one", "One", "one two", "a b c", "A b\tc"] + [" ".join(["x"] * n) for n in range(3, 9)]
    for size in [4, 9, 11, 12, 13, 16, 20, 25, 40, 60, 90, 150, 400, 1500]:
        for _ in range(3):
            words = _words(rng, size)
            texts.append(" ".join(words))
            for _ in range(6):
                copy = list(words)
                for _ in range(rng.randrange(max(2, size * (100 - percent) // (60 * width)) + 1)):
                    at = rng.randrange(len(copy))
                    copy[at : at + rng.randrange(2)] = _words(rng, rng.randrange(2))
                texts.append(" ".join(copy))
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    docs = spark.createDataFrame([*texts.items(), (None, texts[5])], "doc_id long, text string").withColumns({"value": F.lit("mine"), "component_id": F.lit(0)})
    rows = set_join.similar_sets(docs, width, percent).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == _plain_groups(texts, width, percent)


def test_every_linked_pair_shares_a_key_that_one_searches_by():
    """Pairs right at the limit, for sets of many sizes: drop and add shingles until one more would unlink them."""
    rng = np.random.default_rng(1)
    for size in [9, 10, 11, 12, 17, 18, 19, 30, 57, 128, 333, 1000]:
        for _ in range(60):
            values = np.unique(rng.integers(0, 1 << 64, size * 2, dtype=np.uint64))
            rng.shuffle(values)
            dropped = rng.integers(0, size // 10 + 1)
            added = max(0, int((size - dropped) / 0.9) - size)
            a, b = np.sort(values[:size]), np.sort(values[dropped : size + added])
            of, keys, searched = set_join.index_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 90)
            if 10 * (size - dropped) >= 9 * (size + added):
                assert set(keys[of == 0]) & set(keys[of == 1]) & set(keys[searched])


def test_joining_no_documents(spark):
    assert set_join.similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
