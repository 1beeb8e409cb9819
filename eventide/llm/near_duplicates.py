"""Find groups of near-copies among documents, with compressed MinHash registers.

Two documents are linked if their sets of word shingles overlap by ``similarity`` or more
(intersection over union). A group holds all documents that links connect.

1. Every text becomes ``REGISTERS`` minima of hashed shingles. Each is stored as its number of
   leading zeros and ten further bits, which is 16 bits in all. Empty registers get
   values from further hash rounds, so short texts have full registers as well.
2. Documents with equal shingle sets are merged first: one of them stands for all.
3. Registers are banded by fours; documents that agree in a band are candidates. In each
   band group all members are first compared with one of them. Only members that are
   still in different groups after that are compared with each other, in large band
   groups block by block, so that no task gets a whole group and only links leave it.
4. The registers give a first estimate of the overlap, corrected for chance matches of
   compressed values. Pairs that pass are confirmed on their full shingle sets.

At a similarity of 0.8, a linked pair misses all 32 bands with probability 5e-8.

Defined results: a text without words has no shingles and no links; a text with fewer
words than a shingle has one shingle, its whole sequence; rows with a null id are
never linked; rows that repeat an id share one verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bloom import bit_table, maybe_in
from eventide.llm.components import components
from eventide.llm.words import mix, small_batches, text_parts, window_hashes, word_hashes
from eventide.session import materialize, read_table

REGISTERS, BAND = 128, 4
BANDS = REGISTERS // BAND
#: Band groups with more members than this are compared in blocks of about BLOCK members each.
SMALL_GROUP, BLOCK = 32, 512
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _salt(k: int) -> np.uint64:
    """A constant for each further hash function."""
    return np.uint64(k * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending within the text, and each text's bounds in them."""
    words, bounds = word_hashes(texts, lower=True)
    shingles, first = window_hashes(words, bounds, width)
    text = np.searchsorted(bounds, first, side="right") - 1
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = [mix(np.array([(words[bounds[t] : bounds[t + 1]] * np.arange(3, 3 + 2 * counts[t], 2, dtype=np.uint64)).sum()], np.uint64))[0] for t in short]
        shingles, text = np.concatenate([shingles, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.argsort(shingles)
    order = order[np.argsort(text[order].astype(np.uint32), kind="stable")]
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def registers(shingles: np.ndarray, bounds: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Per text, REGISTERS compressed minima as uint16.

    A shingle falls into one register per round, and the first round that reaches a
    register fills it. What is still empty then takes the minimum over the whole set
    under a hash of its own. So every register names one shingle by the same order for all texts.
    """
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    out = np.full((n, REGISTERS), _FULL)
    text = np.repeat(np.arange(n), sizes)
    for r in range(rounds):
        if r:
            open_rows = (out == _FULL).any(axis=1) & (sizes > 0)
            chosen = open_rows[text]
            shingles, text = shingles[chosen], text[chosen]
        if not len(shingles):
            break
        hashed = mix(shingles + _salt(r))
        now = np.full((n, REGISTERS), _FULL)
        np.minimum.at(now.reshape(-1), text * REGISTERS + (hashed >> np.uint64(57)).astype(np.int64), hashed << np.uint64(7))
        np.copyto(out, now, where=out == _FULL)
    left = (out == _FULL) & (sizes > 0)[:, None]
    chosen = left.any(axis=1)[text]
    shingles, text = shingles[chosen], text[chosen]
    if len(shingles):
        starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        rows = text[starts]
        for k in range(REGISTERS):
            if left[rows, k].any():
                least = np.minimum.reduceat(mix(shingles + _salt(rounds + k)), starts)
                out[rows, k] = np.where(left[rows, k], least, out[rows, k])
    # a float's exponent counts the leading zeros, and its first fraction bits follow the leading one
    return ((out.astype(np.float64).view(np.uint64) >> np.uint64(42)) & np.uint64(0xFFFF)).astype(np.uint16)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document (doc_id, text): n_shingles, a 128-bit hash of its set (set_a, set_b), and its bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, texts in text_parts(batch.column(1)):
                shingles, bounds = shingle_sets(texts, width)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ salt))]) for salt in (_salt(1), _salt(2))]
                bands = registers(shingles, bounds).view(np.int64).reshape(-1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, len(texts)), pa.array(np.diff(bounds)), *[pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums],
                     pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), bands)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """All shingle hashes of the documents (doc_id, text) that are among ``ids`` (and of few others): doc_id, shingles, ascending, as bytes."""
    wanted = docs.sparkSession.sparkContext.broadcast(bit_table(ids.select(F.xxhash64(ids.columns[0]))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(maybe_in(wanted.value, batch.column(2).to_numpy().view(np.uint64))))
            for a, texts in text_parts(batch.column(1)):
                shingles, bounds = shingle_sets(texts, width)
                rows = [shingles[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, len(texts)), pa.array(rows, pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(sets, "doc_id long, shingles binary")


def _estimate(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
    """Overlap estimated from bands, less the matches that compressed values have by chance."""
    left, right = (x.flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for x in (a, b))
    ratio = n_a.to_numpy() / n_b.to_numpy()
    chance = REGISTERS * 0.16991948715973909 / 2**10 * 4 * ratio / (1 + ratio) ** 2
    return pa.array(((left == right).sum(axis=1) - chance) / REGISTERS)


def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two full sets share."""
    read = lambda value: np.frombuffer(value.as_buffer(), np.uint64)
    return pa.array([len(np.intersect1d(read(x), read(y), assume_unique=True)) for x, y in zip(a, b)], pa.int64())


def confirmed(pairs: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full ``sets`` overlap by ``percent`` or more."""
    side = lambda s: signed.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("bands").alias(f"bands_{s}"))
    estimate = F.arrow_udf(_estimate, "double")("bands_a", "bands_b", "n_a", "n_b")
    # 128 registers put the estimate of a linked pair within 0.25 of its overlap, by seven standard deviations
    likely = materialize(pairs.join(side("a"), "a").join(side("b"), "b").where(estimate >= percent / 100 - 0.25).select("a", "b", "n_a", "n_b"), "likely-pairs")
    side = lambda s: sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"shingles_{s}"))
    shared = F.arrow_udf(_shared, "long")("shingles_a", "shingles_b")
    return (likely.join(side("b"), "b").join(side("a"), "a").select("a", "b", "n_a", "n_b", shared.alias("shared"))
            .where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"))


def still_apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of band groups that hold several groups of copies, with their ``root`` and the band group's ``size``."""
    rooted = materialize(members.join(roots.withColumnRenamed("id", "b"), "b", "left").withColumn("root", F.coalesce("root", "b")), "members")
    mixed = rooted.groupBy("band", "value").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size")).where("low < high")
    return materialize(rooted.join(materialize(mixed.select("band", "value", "size"), "mixed-bands"), ["band", "value"]), "members-apart")


def _links_in_blocks(table: pa.Table, percent: int) -> pa.Table:
    """Links between two blocks of a band group, or within one: a link for each two groups of copies that have any."""
    ids, roots, blocks = (table[c].to_numpy() for c in ("b", "root", "block"))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), times > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    first, second = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
    common = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        part = (column >= start) & (column < start + 4096)
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[part], column[part] - start] = 1
        common += holds[first] @ holds[second].T
    union = sizes[first][:, None] + sizes[second][None, :] - common
    x, y = np.nonzero((100 * common >= percent * union) & (roots[first][:, None] != roots[second][None, :]))
    x, y = first[x], second[y]
    _, one = np.unique(np.column_stack([roots[x], roots[y]]), axis=0, return_index=True)
    return pa.table({"a": ids[x[one]], "b": ids[y[one]]})


def links_in_large_groups(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links still missing between members of large band groups, up to more links between the same groups of copies: a, b."""
    count = F.ceil(F.col("size") / BLOCK).cast("int")
    own = apart.select("band", "value", "b", "root", count.alias("blocks"), F.pmod(F.xxhash64("b"), count).cast("int").alias("block"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("band", "value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "b", "root", "block")
    with_sets = met.join(sets.withColumnRenamed("doc_id", "b"), "b")
    return with_sets.groupBy("band", "value", "low", "high").applyInArrow(lambda table: _links_in_blocks(table, percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest id of its group) and kept (it has that id).

    ``docs`` has doc_id and text; ``width`` is the words in a shingle and ``percent`` the least overlap.
    """
    signed = materialize(signatures(small_batches(docs), width), "signatures")
    same = ["set_a", "set_b"]
    first = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    single = materialize(signed.join(first.withColumnRenamed("first_id", "doc_id"), ["doc_id", *same], "left_semi").dropDuplicates(["doc_id"]), "distinct-sets")
    banded = single.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value"))
    groups = materialize(banded.groupBy("band", "value").agg(F.min("doc_id").alias("a"), F.count("*").alias("size")).where("size > 1"), "bands")
    members = materialize(banded.join(groups, ["band", "value"]).select("band", "value", "a", F.col("doc_id").alias("b"), "n_shingles"), "band-members")
    sets = materialize(full_sets(docs, members.select("b"), width).dropDuplicates(["doc_id"]), "shingle-sets")
    links = materialize(confirmed(members.where("a < b").select("a", "b").distinct(), single, sets, percent), "links")
    members, roots = members.select("band", "value", "b", "n_shingles"), components(links)
    apart = still_apart(members, roots)
    few = apart.where(F.col("size") <= SMALL_GROUP)
    side = lambda x: few.select("band", "value", F.col("b").alias(x), F.col("root").alias(f"root_{x}"), F.col("n_shingles").alias(f"n_{x}"))
    near = (F.col("x") < F.col("y")) & (F.col("root_x") != F.col("root_y")) & (100 * F.least("n_x", "n_y") >= percent * F.greatest("n_x", "n_y"))
    more = side("x").join(side("y"), ["band", "value"]).where(near).select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()
    links = links.union(confirmed(more, single, sets, percent)).union(links_in_large_groups(apart.where(F.col("size") > SMALL_GROUP), sets, percent))
    roots = components(links)
    found = (signed.select("doc_id", "n_shingles", *same).join(first, same, "left")
             .join(roots.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select("doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id")))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those whose group of near-copies has a smaller id, with their columns."""
    gone = near_duplicate_groups(docs.select("doc_id", "text")).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies over all documents, by shingles of four words."""
    return near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"), width=4)
