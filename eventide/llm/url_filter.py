"""Allow or block pages by their address: hand-written rules first, then character models of known addresses.

A rule names a host and the start of a path and holds for the host's subdomains too; the longest
rule that fits decides. For all other addresses, two character models compare how well an
address fits the allowed and the blocked ones. Each is a Markov model of variable order: it
mixes contexts of nought to four bytes, and trusts a context more the more often and the less
variedly it was continued (Witten-Bell smoothing). The difference of the two log
likelihoods per byte is held against a limit calibrated on known addresses that the
models did not learn from.

Defined results: a null address, or one without ``://``, has an empty host and path and no rule,
and is judged by the models like any other; if no known addresses of both kinds exist, what
no rule decides is allowed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import mix, text_parts
from eventide.session import read_table

ORDERS, SLOT_BITS = 5, 17
SLOTS = 1 << SLOT_BITS


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", allow=False),
    Rule("example.net", "/en/", allow=True),
    Rule("example.com", "/de/", allow=False),
    Rule("org", "/fr/", allow=True),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as text, or null."""
    out = F
    for rule in sorted(rules, key=lambda r: -len(str(r))):
        out = out.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path), F.lit(str(rule)))
    return F.lit(None).cast("string") if out is F else out.otherwise(F.lit(None).cast("string"))


def _runs(urls: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For each order: every byte's hash with its context, and its context's; and the bounds of the addresses."""
    pad = b"\n" * ORDERS
    data = np.frombuffer(pad + pad.join(u + b"\n" for u in urls), np.uint8).astype(np.uint64) + np.uint64(1)
    sizes = np.fromiter(map(len, urls), np.int64, len(urls)) + 1
    ends = np.cumsum(sizes + ORDERS)
    context, whole, before = np.zeros(len(data) - ORDERS, np.uint64), [], []
    for order in range(ORDERS):
        if order:
            context = mix(context * np.uint64(257) + data[ORDERS - order : len(data) - order])
        before.append(context)
        whole.append(mix(context + (data[ORDERS:] << np.uint64(20)) + np.uint64(order)))
    return whole, before, np.column_stack([ends - sizes, ends]) - ORDERS


def train(known: DataFrame) -> np.ndarray:
    """Counts of the models of blocked (0) and allowed (1) addresses, from ``known`` (url, allow).

    Axes: kind; times seen, times the context was seen, and its different continuations; order; slot.
    Hashes fall into a fixed number of slots, so the models' size does not grow with the addresses.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column(1).to_pylist()
            for a, urls in text_parts(batch.column(0)):
                for kind in (False, True):
                    part = [u for u, k in zip(urls, kinds[a:]) if k is kind]
                    if not part:
                        continue
                    whole, before, bounds = _runs(part)
                    inside = np.concatenate([np.arange(x, y) for x, y in bounds])
                    for order in range(ORDERS):
                        runs, at, n = np.unique(whole[order][inside], return_index=True, return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(n), int(kind))), pa.array(np.full(len(n), order)), pa.array(runs.view(np.int64)),
                             pa.array(before[order][inside][at].view(np.int64)), pa.array(n)], ["kind", "order", "run", "context", "n"])

    runs = (known.select("url", "allow").mapInArrow(count, "kind long, order long, run long, context long, n long")
            .groupBy("kind", "order", "run", "context").agg(F.sum("n").alias("n")).persist())
    model = np.zeros((2, 3, ORDERS, SLOTS), np.float32)
    slot = lambda name: F.col(name).bitwiseAND(SLOTS - 1).alias("slot")
    seen = runs.groupBy("kind", "order", slot("run")).agg(F.sum("n").alias("n")).toArrow()
    contexts = runs.groupBy("kind", "order", slot("context")).agg(F.sum("n").alias("n"), F.count("*").alias("different")).toArrow()
    runs.unpersist()
    at = lambda table: [table[c].to_numpy() for c in ("kind", "order", "slot")]
    kind, order, place = at(seen)
    model[kind, 0, order, place] = seen["n"].to_numpy()
    kind, order, place = at(contexts)
    model[kind, 1, order, place] = contexts["n"].to_numpy()
    model[kind, 2, order, place] = contexts["different"].to_numpy()
    return model


def preference_of(model: np.ndarray, spark: SparkSession) -> Column:
    """A column function: how much better an address fits the allowed ones, in nats per byte."""
    shared = spark.sparkContext.broadcast(model)

    def prefer(urls: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, part in text_parts(urls):
            whole, before, bounds = _runs(part)
            logs = []
            for seen, context, different in shared.value:
                p = np.full(len(whole[0]), 1 / 256, np.float64)
                for order in range(ORDERS):
                    at = (before[order] & np.uint64(SLOTS - 1)).astype(np.int64)
                    n, kinds = context[order][at], different[order][at]
                    found = seen[order][(whole[order] & np.uint64(SLOTS - 1)).astype(np.int64)]
                    p = np.where(n > 0, (np.minimum(found, n) + kinds * p) / np.maximum(n + kinds, 1), p)
                logs.append(np.log(p))
            total = np.concatenate([[0.0], np.cumsum(logs[1] - logs[0])])
            out.append((total[bounds[:, 1]] - total[bounds[:, 0]]) / (bounds[:, 1] - bounds[:, 0]))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(prefer, "double")


def calibrate(scored: DataFrame, step: float = 0.01) -> float:
    """The limit that separates allowed from blocked addresses best, each kind counting as much; ``scored``: allow, preference."""
    bins = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(F.col("preference") / step))).alias("bin")
    rows = scored.groupBy(bins).agg(F.sum(F.col("allow").cast("long")).alias("good"), F.sum((~F.col("allow")).cast("long")).alias("bad")).orderBy("bin").toPandas()
    if not len(rows) or not rows["good"].sum() or not rows["bad"].sum():
        return 0.0
    right = (rows["bad"].cumsum().shift(fill_value=0) / rows["bad"].sum() + 1 - rows["good"].cumsum().shift(fill_value=0) / rows["good"].sum())
    best = int(right.argmax())
    # halfway to the nearest known address below
    return float((rows["bin"][best] + (rows["bin"][best - 1] + 1 if best else rows["bin"][best])) / 2 * step)


def judge_urls(pages: DataFrame, known: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per page: its row as ``page``, host, path, rule, preference and verdict.

    The models learn from ``known`` (url, allow); a quarter of it, by hash, sets the limit.
    """
    held = F.pmod(F.xxhash64("url"), F.lit(4)) == 0
    model = train(known.where(~held))
    preference = preference_of(model, pages.sparkSession)
    both = (model[:, 1, 0].sum(axis=1) > 0).all()
    limit = calibrate(known.where(held).select("allow", preference("url").alias("preference"))) if both else -1e9
    url = F.col("page.url")
    out = pages.select(F.struct("*").alias("page")).withColumns({"host": host_of(url), "path": path_of(url)})
    out = out.withColumns({"rule": deciding_rule(F.col("host"), F.col("path"), rules), "preference": preference(url)})
    allowed = F.when(F.col("rule").isNull(), F.col("preference") >= limit).otherwise(F.col("rule").isin([str(r) for r in rules if r.allow]))
    return out.withColumn("verdict", F.when(allowed, "allow").otherwise("block"))


def known_by_rules(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The addresses that the rules decide, with their verdict: url, allow."""
    rule = deciding_rule(host_of(F.col("url")), path_of(F.col("url")), rules)
    return pages.select("url", rule.alias("rule")).where("rule is not null").select("url", F.col("rule").isin([str(r) for r in rules if r.allow]).alias("allow"))


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address; the models learn from the addresses that the rules decide."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, known_by_rules(pages)).select("page.page_id", "host", "path", "rule", "verdict", "preference")
