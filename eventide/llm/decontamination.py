"""Find documents that contain benchmark passages, exact or edited.

Rare runs of words of each benchmark item are its seeds. A run is rare if few items have
it; phrases that many items share are seeds only of items that have nothing rarer. A
document that has a seed is cut to the passage around it and aligned word by word with
the items of that seed (Smith-Waterman: +1 for an equal word, -1 for a changed, missing or
added one). The score is divided by the item's length: a full copy scores 1, and
one with a fifth of its words replaced scores 0.6, the default limit. A long item may also be copied in
part: a nearly exact stretch of 20 words counts, whatever share of the item it is. For that, the
alignment is repeated at a cost of 4 for each difference, which leaves no loose stretches in it.

Seeds are dropped from no document for being frequent there: a leaked passage may be very frequent.

Defined results: items shorter than a seed never match, as too little text to tell;
items with equal text count as one, with the smallest id; null texts match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bloom import bit_table, maybe_in
from eventide.llm.words import as_bytes, small_batches, text_parts, window_hashes, word_hashes
from eventide.session import materialize, read_table


def item_words(items: DataFrame, width: int) -> DataFrame:
    """Per distinct item text: item_id, its word hashes as bytes, n_words, and the hashes of its word runs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(as_bytes(batch.column(1)), lower=True)
            rows = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            seeds = [np.unique(window_hashes(w, np.array([0, len(w)]), width)[0]).view(np.int64) for w in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([w.tobytes() for w in rows], pa.binary()), pa.array(map(len, rows), pa.int64()),
                                              pa.array(seeds, pa.list_(pa.int64()))], ["item_id", "item_words", "n_words", "seeds"])

    distinct = items.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id")).select("item_id", "text")
    return distinct.mapInArrow(read, "item_id long, item_words binary, n_words long, seeds array<long>")


def rare_seeds(items: DataFrame, shared_by: int) -> DataFrame:
    """The seeds of each item: runs found in at most ``shared_by`` items, or else the item's rarest."""
    runs = items.select("item_id", F.explode("seeds").alias("seed"))
    counted = runs.join(runs.groupBy("seed").agg(F.count("*").alias("n")), "seed")
    least = F.min("n").over(Window.partitionBy("item_id"))
    return counted.withColumn("least", least).where(F.col("n") <= F.greatest(F.lit(shared_by), "least")).select("seed", "item_id")


def passages(docs: DataFrame, seeds: DataFrame, width: int, margin: int) -> DataFrame:
    """The parts of documents (doc_id, text) within ``margin`` words of a possible seed.

    One row per part: doc_id, its first word's place, its word hashes as bytes, and the seeds that it may have.
    """
    table = docs.sparkSession.sparkContext.broadcast(bit_table(seeds))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, texts in text_parts(batch.column(1)):
                words, bounds = word_hashes(texts, lower=True)
                runs, first = window_hashes(words, bounds, width)
                hit = maybe_in(table.value, runs)
                runs, first = runs[hit], first[hit]
                text = np.searchsorted(bounds, first, side="right") - 1
                new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (first[1:] - first[:-1] > 2 * margin)])) if len(first) else []
                for x, y in zip(new, [*new[1:], len(first)]):
                    low, high = bounds[text[x]], bounds[text[x] + 1]
                    start, end = max(low, first[x] - margin), min(high, first[y - 1] + width + margin)
                    found.append((a + text[x], start - low, words[start:end].tobytes(), np.unique(runs[x:y]).view(np.int64)))
            if found:
                row, start, part, hits = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(part, pa.binary()),
                                                  pa.array(hits, pa.list_(pa.int64()))], ["doc_id", "start", "part", "hits"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, part binary, hits array<long>")


def best_alignment(item: np.ndarray, part: np.ndarray, cost: int = 1) -> tuple[int, int]:
    """The best local alignment's score at a ``cost`` for each difference, and the place after its last word in ``part``."""
    steps = np.arange(len(part) + 1) * cost
    row, best, end = np.zeros(len(part) + 1, np.int64), 0, 0
    for word in item:
        step = np.zeros_like(row)
        step[1:] = row[:-1] + np.where(part == word, 1, -cost)
        step = np.maximum(np.maximum(step, row - cost), 0)
        row = np.maximum.accumulate(step + steps) - steps  # words added in the part
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best, end


def align(items: pa.Array, parts: pa.Array, min_score: float, min_stretch: int) -> pa.Array:
    """Score, first word and end of the copy for each item and part, both as word hashes; null if there is none."""
    out = []
    for item, part in zip(items, parts):
        item, part = np.frombuffer(item.as_buffer(), np.uint64), np.frombuffer(part.as_buffer(), np.uint64)
        score, end = best_alignment(item, part)
        cost = 1
        if score < min_score * len(item):
            cost = 4
            stretch, end = best_alignment(item, part, cost) if score >= min_stretch else (0, 0)
            if stretch < min_stretch:
                out.append((None, None, None))
                continue
        _, size = best_alignment(item[::-1], part[:end][::-1], cost)
        out.append((score / max(1, len(item)), end - size, end))
    score, first, end = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(score, pa.float64()), pa.array(first, pa.int64()), pa.array(end, pa.int64())], ["score", "first", "end"])


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, min_score: float = 0.6, shared_by: int = 4, min_stretch: int = 20) -> DataFrame:
    """Documents with benchmark passages: doc_id, item_id, score, first_word and end_word of the best copy."""

    def copies(items: pa.Array, parts: pa.Array) -> pa.Array:
        return align(items, parts, min_score, min_stretch)

    items = materialize(item_words(small_batches(benchmark), width), "benchmark-items")
    margin = items.agg(F.max("n_words")).first()[0] or 0
    seeds = materialize(rare_seeds(items, shared_by), "benchmark-seeds")
    found = passages(docs, seeds.select("seed"), width, margin)
    found = materialize(found, "passages")
    pairs = found.select("doc_id", "start", F.explode("hits").alias("seed")).join(seeds, "seed").select("doc_id", "start", "item_id").distinct()
    aligned = (pairs.join(found.select("doc_id", "start", "part"), ["doc_id", "start"]).join(items.select("item_id", "item_words"), "item_id")
               .select("doc_id", "item_id", "start", F.arrow_udf(copies, "score double, first long, end long")("item_words", "part").alias("a"))
               .where("a.score is not null"))
    best = F.max(F.struct("a.score", (-F.col("start") - F.col("a.first")).alias("before"), (F.col("start") + F.col("a.end")).alias("end")))
    return (aligned.groupBy("doc_id", "item_id").agg(best.alias("b"))
            .select("doc_id", "item_id", "b.score", (-F.col("b.before")).alias("first_word"), F.col("b.end").alias("end_word")))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, with their columns."""
    gone = materialize(contaminated(docs.select("doc_id", "text"), benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(gone, "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the item and where the copy stands."""
    return contaminated(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
