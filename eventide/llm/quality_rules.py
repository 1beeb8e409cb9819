"""Keep or reject documents with an ordered list of threshold rules learned from labelled documents.

Every text gets a few counts (``TEXT_STATS``). ``learn_rules`` finds the rules by
sequential covering: it grows a conjunction of thresholds that separates bad
documents from good ones, prunes it on documents it did not see, keeps it if it is
precise there, removes what it covers and goes on. The result is a readable list,
and ``verdict`` turns it into one Spark conditional expression, which rejects a
document at the first rule that fits.

Defined results: a null or empty text has no words, so the base rule rejects it; repeated
rows are judged alike; without labelled documents of both kinds only the base rules apply.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.words import SPACES, small_batches, text_parts, window_hashes, word_hashes
from eventide.session import read_table

TEXT_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_stops", "n_lines", "n_same_words")
_CONTINUATION = bytes(range(0x80, 0xC0))
_REPEAT_WIDTH = 8


def _repeated_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words, words in a run of eight found elsewhere in the text too, and words equal to the one before."""
    words, bounds = word_hashes(texts)
    runs, first = window_hashes(words, bounds, _REPEAT_WIDTH)
    text = np.searchsorted(bounds, first, side="right") - 1
    keys = runs ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, first[twice], 1)
    np.add.at(steps, first[twice] + _REPEAT_WIDTH, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps[:-1]) > 0)])
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[bounds[:-1][bounds[:-1] < len(words)]] = False
    again_sum = np.concatenate([[0], np.cumsum(again)])
    return np.diff(bounds), covered[bounds[1:]] - covered[bounds[:-1]], again_sum[bounds[1:]] - again_sum[bounds[:-1]]


def text_stats(texts: pa.Array) -> pa.Array:
    """The counts of ``TEXT_STATS`` for each text, over its whole length."""
    out = []
    for _, part in text_parts(texts):
        n_words, n_repeat, n_same = _repeated_words(part)
        rows = []
        for t in part:
            lines = [x for x in t.split(b"\n") if x.strip()]
            rows.append((
                len(t.translate(None, _CONTINUATION + SPACES)),
                len(t) - len(t.translate(None, b"#*$%&|<>")),
                len(lines) - len(set(lines)),
                len(t) - len(t.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
                t.count(b".") + t.count(b","),
                len(lines),
            ))
        chars, symbols, dup, upper, stops, lines = np.array(rows, np.int64).T
        out.append(np.column_stack([n_words, chars, symbols, dup, n_repeat, upper, stops, lines, n_same]))
    table = np.concatenate(out) if out else np.zeros((0, len(TEXT_STATS)), np.int64)
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in table.T], list(TEXT_STATS))


_stats_udf = F.arrow_udf(text_stats, T.StructType([T.StructField(s, T.LongType()) for s in TEXT_STATS]))


def stats_of(text: Column) -> Column:
    """A struct column with ``TEXT_STATS`` of a text column."""
    return _stats_udf(text)


#: What rules compare: each name with its value from the counts, given as fields of ``s``.
MEASURES = {
    "symbols per word": lambda s: s("n_symbols") / s("n_words"),
    "characters per word": lambda s: s("word_chars") / s("n_words"),
    "upper-case share": lambda s: s("n_upper") / s("word_chars"),
    "stops per word": lambda s: s("n_stops") / s("n_words"),
    "repeated-run share": lambda s: s("n_repeat_words") / s("n_words"),
    "share of words equal to the one before": lambda s: s("n_same_words") / s("n_words"),
    "repeated-line share": lambda s: s("n_dup_lines") / s("n_lines"),
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self, stats: Column) -> Column:
        value = MEASURES[self.measure](lambda name: stats[name])
        return (value > self.threshold) if self.above else (value <= self.threshold)

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def learn_rules(stats: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.95, min_cover: int = 3,
                cuts: int = 64, max_conditions: int = 4) -> list[Rule]:
    """Rules that find bad documents, from counts and labels of some documents.

    Two thirds of the rows grow the rules and one third prunes and judges them. A
    rule stays if at least ``min_precision`` of the unseen documents that it covers are bad.
    """
    if not len(stats) or bad.all() or not bad.any():
        return []
    values = {m: f(lambda name: stats[name].to_numpy(float)) for m, f in MEASURES.items()}
    conditions, fits = [], []
    for m, v in values.items():
        levels = np.unique(np.concatenate([np.quantile(v, np.linspace(0, 1, cuts)), np.quantile(v[bad], np.linspace(0, 1, cuts))]))
        for t in (levels[1:] + levels[:-1]) / 2:
            conditions += [Condition(m, True, float(t)), Condition(m, False, float(t))]
            fits += [v > t, v <= t]
    if not conditions:
        return []
    fits = np.array(fits)
    judge = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []

    def precision(chosen: list[int], rows: np.ndarray) -> tuple[float, int]:
        covered = rows & fits[chosen].all(axis=0)
        hits = int((covered & bad).sum())
        return (hits + 1) / (int(covered.sum()) + 2), hits

    while (left & bad & ~judge).sum() >= min_cover:
        covered, chosen = left & ~judge, []
        while len(chosen) < max_conditions and (covered & ~bad).any():
            p0, n0 = (covered & bad).sum(), (covered & ~bad).sum()
            p = fits[:, covered & bad].sum(axis=1)
            n = fits[:, covered & ~bad].sum(axis=1)
            gain = p * (np.log2((p + 1e-9) / (p + n + 1e-9)) - np.log2(p0 / (p0 + n0)))
            best = int(np.argmax(gain))
            if gain[best] <= 1e-9:
                break
            chosen.append(best)
            covered &= fits[best]
        if not chosen:
            break
        while len(chosen) > 1 and precision(chosen[:-1], left & judge)[0] >= precision(chosen, left & judge)[0]:
            chosen.pop()
        both = left & fits[chosen].all(axis=0)
        if (both & bad).sum() < min_cover or (both & bad).sum() < min_precision * both.sum():
            break
        rules.append(tuple(conditions[c] for c in chosen))
        left &= ~both
    return rules


def verdict(rules: list[Rule], stats: Column) -> Column:
    """False at the first rule that fits, true if none does."""
    out = F
    for rule in rules:
        fits = F.lit(True)
        for c in rule:
            fits = fits & c.column(stats)
        out = out.when(F.coalesce(fits, F.lit(False)), F.lit(False))
    return F.lit(True) if out is F else out.otherwise(F.lit(True))


def base_failed(stats: Column) -> Column:
    """Too short, or mostly runs of words that occur again."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def labelled_stats(docs: DataFrame, labels: DataFrame, max_rows: int) -> pd.DataFrame:
    """Counts and labels of at most ``max_rows`` labelled documents, chosen by the hash of their id."""
    chosen = (labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))
    return (small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", stats_of(F.col("text")).alias("s")).select("doc_id", "quality", "s.*")
            .where("n_words > 0").toPandas().sort_values("doc_id", ignore_index=True))


def quality_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000) -> list[Rule]:
    """Learn the rules from the labelled ones among ``docs`` (``quality`` 1 is good, 0 is bad).

    ``max_labelled`` bounds the documents that the fit, which runs on the driver, gets to see.
    """
    rows = labelled_stats(docs, labels, max_labelled)
    return learn_rules(rows, rows["quality"].to_numpy() == 0)


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document: its row as ``doc``, its counts as ``stats``, ``base_failed`` and ``kept``."""
    judged = small_batches(docs).select(F.struct("*").alias("doc"), stats_of(F.col("text")).alias("stats"))
    stats = F.col("stats")
    return judged.select("doc", "stats", base_failed(stats).alias("base_failed"),
                         (~base_failed(stats) & verdict(rules, stats)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the base rules and the learned rules accept, with their columns."""
    return judge_documents(docs, quality_rules(docs, labels)).where("kept").select("doc.*")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = judge_documents(docs, quality_rules(docs, read_table(spark, folder, "labels")))
    return judged.select("doc.doc_id", *[f"stats.{s}" for s in TEXT_STATS[:5]], "base_failed", "kept")
