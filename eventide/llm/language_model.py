"""Judge text by its perplexity under a Kneser-Ney model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over runs of ORDER bytes, with three discounts an order. Its table grows with the text it has counted. Longer runs
that occur once are left out, as usual, and their share goes to the shorter runs.

Counts become probabilities by joins and sums that are dealt by run, so no machine needs the whole
table. To score documents, a table of up to ``MODEL_ROWS`` rows is sent to every task. A larger one stays where it
is: the documents' own counts of runs are joined to it and summed up by document. Both ways give the same result.

A document is rejected if its surprise lies far above the usual range of trusted text in its language: above
the upper quartile by ``spread`` times the distance between the quartiles. A model knows the texts it has counted too well
to set limits by them, so half of the trusted texts train it and the others set the limits. A language without such text takes the
quartiles of all its documents. A short text's mean is uncertain, so the limit gives it more room.

Defined results: null, empty and blank texts have no perplexity and are kept (length is not judged
here); a null language is a language of its own; without trusted text every document is kept.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bloom import maybe_member
from eventide.llm.words import small_batches, text_parts
from eventide.session import materialize, read_table

ORDER = 5
#: Runs of this many bytes or more must occur twice to be in the table.
PRUNED_FROM = 4
#: A model with so many rows or fewer (about 16 bytes each) is sent to every task.
MODEL_ROWS = 1 << 22
#: Up to so many languages, their limits are sent to every task; beyond, they are joined by a shuffle.
MANY_LANGUAGES = 10_000
#: A task adds up its counts until it holds so many runs.
HELD_RUNS = 1 << 21


def runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts, the run of ORDER bytes that ends there, as a number; and each text's bounds.

    A text begins after line breaks.
    """
    pad = b"\n" * (ORDER - 1)
    data = np.frombuffer(pad + pad.join(texts), np.uint8).astype(np.uint64)
    codes = np.zeros(len(data) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        codes = (codes << np.uint64(8)) | data[k : k + len(codes)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    inside = np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * (ORDER - 1), sizes)
    return codes[inside], np.concatenate([[0], np.cumsum(sizes)])


def count_runs(texts: DataFrame) -> DataFrame:
    """How often each run occurs in ``texts`` (text): key, n."""

    def added(parts: list) -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

    def as_batch(counted: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in counted], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        held, size = [none], 0
        for batch in batches:
            for _, part in text_parts(batch.column(0)):
                held.append(np.unique(runs(part)[0], return_counts=True))
                size += len(held[-1][0])
                if size > HELD_RUNS:
                    held = [added(held)]
                    size = len(held[0][0])
                    if size > HELD_RUNS // 2:
                        yield as_batch(held[0])
                        held, size = [none], 0
        yield as_batch(added(held))

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def ending(key: Column, length: int) -> Column:
    """The last ``length`` bytes of a run."""
    return key.bitwiseAND((1 << 8 * length) - 1)


def probabilities(counts: DataFrame, below: DataFrame | None, length: int) -> tuple[DataFrame, DataFrame]:
    """One order of the model: each run's probability (key, p, kept), and what each context leaves to shorter runs (key, p).

    A run that isn't kept has just the probability that its context and the shorter run give it.
    """
    few = counts.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5)]).first()
    n1, n2, n3, n4 = (max(1.0, few[f"n{k}"]) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    cut = [min(max(k - (k + 1) * y * after / n, 0.1), k) for k, n, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    once = 1.0 if length >= PRUNED_FROM else cut[0]
    taken = F.when(F.col("n") == 1, once).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
    context = F.shiftright("key", 8).alias("context")
    totals = counts.groupBy(context).agg(F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("left"))
    joined = counts.select("key", "n", context).join(totals, "context")
    shorter = F.lit(1 / 256)
    if below is not None:
        joined = joined.withColumn("short", ending(F.col("key"), length - 1)).join(below.select(F.col("key").alias("short"), F.col("p").alias("shorter")), "short")
        shorter = F.col("shorter")
    p = joined.select("key", ((F.col("n") - taken) / F.col("total") + F.col("left") * shorter).alias("p"),
                      (F.lit(length < PRUNED_FROM) | (F.col("n") > 1)).alias("kept"))
    return p, totals.select(F.col("context").alias("key"), F.col("left").alias("p"))


def train(texts: DataFrame) -> DataFrame:
    """The model of all trusted ``texts`` (text): length, context (whether the row is a context's), key and value.

    A run's value is the log probability of its last byte after the others. A run without a row has its context's value, if
    that has a row, plus the value of the run without its first byte.
    """
    counts = {ORDER: materialize(count_runs(texts), "run-counts")}
    for length in range(ORDER - 1, 0, -1):
        # shorter runs count by how many different bytes come before them
        counts[length] = materialize(counts[length + 1].groupBy(ending(F.col("key"), length).alias("key")).agg(F.count("*").alias("n")), "run-counts")
    rows, below = [], None
    for length in range(1, ORDER + 1):
        found, left = probabilities(counts[length], below, length)
        below = materialize(found, "run-probabilities")
        rows += [p.select(F.lit(length).alias("length"), F.lit(context).alias("context"), "key", F.log("p").cast("float").alias("value"))
                 for context, p in ((False, below.where("kept")), (True, left))]
    return materialize(functools.reduce(DataFrame.union, rows), "run-model")


def resolve(wanted: DataFrame, model: list[DataFrame], length: int) -> DataFrame:
    """The value of every run in ``wanted`` (key, of ``length`` bytes), found by joins with the model's parts, two for each length."""
    value = F.lit(float(-np.log(256)))
    for k in range(1, length + 1):
        own, left = (model[2 * k - 2 + c].select(F.col("key").alias(f"key_{c}"), F.col("value").alias(f"{name}_{k}")) for c, name in ((0, "own"), (1, "left")))
        wanted = (wanted.join(own, ending(F.col("key"), k) == F.col("key_0"), "left").drop("key_0")
                  .join(left, F.shiftright(ending(F.col("key"), k), 8) == F.col("key_1"), "left").drop("key_1"))
        value = F.coalesce(f"own_{k}", F.coalesce(f"left_{k}", F.lit(0.0)) + value)
    return wanted.select("key", value.alias("value"))


class Scorer:
    """The model in a task: text totals by binary search."""

    def __init__(self, model: pa.Table):
        length, context, key, value = (model[c].to_numpy() for c in ("length", "context", "key", "value"))
        self.parts = {}
        for k in range(1, ORDER + 1):
            for c in (False, True):
                chosen = np.flatnonzero((length == k) & (context == c))
                chosen = chosen[np.argsort(key[chosen])]
                self.parts[k, c] = key[chosen].astype(np.uint64), value[chosen].astype(np.float64)

    def find(self, length: int, context: bool, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, values = self.parts[length, context]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return known[at] == keys, values[at]

    def values(self, keys: np.ndarray) -> np.ndarray:
        """The value of each run in ``keys``."""
        total, left = np.zeros(len(keys)), np.arange(len(keys))
        for length in range(ORDER, 0, -1):
            own = keys[left] & np.uint64((1 << 8 * length) - 1)
            hit, value = self.find(length, False, own)
            total[left[hit]] += value[hit]
            left, own = left[~hit], own[~hit]
            hit, value = self.find(length, True, own >> np.uint64(8))
            total[left[hit]] += value[hit]
        total[left] -= np.log(256)
        return total

    def totals(self, texts: pa.Array) -> pa.Array:
        """The total surprise of each text."""
        out = [np.zeros(0)]
        for _, part in text_parts(texts):
            codes, bounds = runs(part)
            keys, place = np.unique(codes, return_inverse=True)
            sums = np.concatenate([[0.0], np.cumsum(self.values(keys)[place])])
            out.append(sums[bounds[:-1]] - sums[bounds[1:]])
        return pa.array(np.concatenate(out))


def totals_by_join(docs: DataFrame, model: DataFrame) -> DataFrame:
    """The total surprise of each different text in ``docs`` (ref, text), by joins of its counted runs with the model: ref, total."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in text_parts(batch.column(1)):
                codes, bounds = runs(part)
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    keys, n = np.unique(codes[a:b], return_counts=True)
                    ref = pa.array(np.full(len(keys), batch.column(0)[at + i].as_py()))
                    yield pa.RecordBatch.from_arrays([ref, pa.array(keys.astype(np.int64)), pa.array(n)], ["ref", "key", "n"])

    counted = materialize(docs.dropDuplicates(["ref"]).mapInArrow(count, "ref long, key long, n long"), "document-runs")
    parts = [model.where((F.col("length") == k) & (F.col("context") == c)) for k in range(1, ORDER + 1) for c in (False, True)]
    values = resolve(counted.select("key").distinct(), parts, ORDER)
    return counted.join(values, "key").groupBy("ref").agg((-F.sum(F.col("n") * F.col("value"))).alias("total"))


def surprises(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with the mean surprise of its text's bytes, in nats; null for texts without words."""
    has_words = F.col("doc.text").rlike(r"[^\x20\x09-\x0D]")
    rows = docs.select(F.struct("*").alias("doc"))
    if model.count() <= MODEL_ROWS:
        scorer = docs.sparkSession.sparkContext.broadcast(Scorer(model.toArrow()))

        def total(texts: pa.Array) -> pa.Array:
            return scorer.value.totals(texts)

        scored = rows.withColumn("total", F.arrow_udf(total, "double")("doc.text"))
    else:
        ref = F.xxhash64("doc.text").alias("ref")
        scored = rows.select("doc", ref).join(totals_by_join(rows.where(has_words).select(ref, "doc.text"), model), "ref", "left")
    return scored.select("doc", F.when(has_words, F.col("total") / F.octet_length("doc.text")).alias("surprise"))


def limits(scored: DataFrame, spread: float) -> DataFrame:
    """Per language of ``scored`` (lang, surprise): the largest accepted surprise, as ``limit``."""
    low, high = (F.percentile_approx("surprise", q, 10_000) for q in (0.25, 0.75))
    return scored.groupBy("lang").agg((high + spread * (high - low)).alias("limit"))


def trusted_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents labelled good: doc_id, text, lang. A bit table drops most other rows before the exact join."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    near = docs.select("doc_id", "text", "lang").where(maybe_member(good.select(F.xxhash64("doc_id")), F.xxhash64("doc_id")))
    return near.join(good, "doc_id", "left_semi").select("doc_id", "text", "lang")


def judge_documents(docs: DataFrame, trusted: DataFrame, spread: float = 3.0, room: float = 100.0) -> DataFrame:
    """Per document: its row as ``doc``, ``surprise``, ``perplexity``, its language's ``limit`` and ``kept``.

    ``spread`` sets how far above the upper quartile a language's limit lies; ``room`` is
    the surprise, in nats over the whole text, that no text is rejected for.
    """
    trusted = small_batches(trusted).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    half = F.xxhash64("text").bitwiseAND(1)
    learned, unseen = trusted.where(half == 0), trusted.where(half == 1)
    if learned.isEmpty() or unseen.isEmpty():
        learned = unseen = trusted
    if trusted.isEmpty():
        none = F.lit(None).cast("double")
        return docs.select(F.struct("*").alias("doc"), none.alias("surprise"), none.alias("perplexity"), none.alias("limit"), F.lit(True).alias("kept"))
    model = train(learned)
    measured = lambda rows: limits(surprises(rows.select("lang", "text"), model).select("doc.lang", "surprise"), spread)
    bounds = materialize(measured(unseen), "language-limits")
    known = bounds.select(F.col("lang").alias("known"))
    others = docs.join(known, F.col("lang").eqNullSafe(F.col("known")), "left_anti")
    if not others.select("lang").isEmpty():
        bounds = materialize(bounds.union(measured(others)), "language-limits")
    if bounds.count() <= MANY_LANGUAGES:
        bounds = F.broadcast(bounds)
    scored = surprises(docs, model).join(bounds.withColumnRenamed("lang", "limit_lang"), F.col("doc.lang").eqNullSafe(F.col("limit_lang")), "left")
    excess = (F.col("surprise") - F.col("limit")) * F.octet_length("doc.text")
    return scored.select("doc", "surprise", F.exp("surprise").alias("perplexity"), "limit", (~F.coalesce(excess > room, F.lit(False))).alias("kept"))


def keep_fluent(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text is not far more surprising than usual for its language, with their columns."""
    return judge_documents(docs, trusted_text(docs, labels)).where("kept").select("doc.*")


def perplexity_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity per byte and verdict of every document; trusted text is what ``labels`` calls good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = judge_documents(docs, trusted_text(docs, read_table(spark, folder, "labels")))
    return judged.select("doc.doc_id", "doc.lang", "perplexity", F.exp("limit").alias("perplexity_limit"), "kept")
