"""Join documents whose sets of word shingles are nearly equal, without missing a pair.

Two sets are linked if they share ``percent`` or more of their union. Then they differ in at most
``(100 - percent) / percent`` of the smaller set, D shingles say, which allows an exact search:

1. Sizes are cut into bands. For each band, hashing deals all possible shingles into D + 1
   segments. D differences can't touch all of them, so linked sets agree in a segment. A set is indexed for
   its own band, and for the next smaller one if it can have partners there.
2. A set's segments differ in what they tell: small ones (often empty) are equal by chance in many
   sets. So a few segments of each set are also indexed with each one of their
   shingles deleted, which finds partners that differ there by one shingle. In return, the set need not
   search by its smallest segments. Levels say what is searched: 0 nothing, 1 an equal segment, 2 up to one
   difference. A set's levels add up to D + 1 or more, so no linked pair is lost.
3. Sets that share a key that one of them searches by are candidates. They are first compared with the key's smallest
   id. Only members that are still in different groups after that are compared with each other, in
   blocks if they are many. All comparisons use the full sets.

Equal sets are merged before the search, so copies cost one row each.

Defined results: a text without words has no shingles and no links; a text with fewer words than a shingle
has one shingle, its whole sequence; rows with a null id are never linked; rows that repeat an
id share one verdict; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.near_duplicates import SMALL_GROUP, full_sets, links_in_large_groups, shingle_sets, still_apart
from eventide.llm.words import mix, small_batches, text_parts
from eventide.session import materialize, read_table

#: Segments with a deletion neighbourhood: this many, and one more for each SEGMENTS_PER_EXTRA.
NEIGHBOURHOODS, SEGMENTS_PER_EXTRA = 2, 64
_SALTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def size_bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Where bands of set sizes begin. Sets below the first one are linked only with equal sets."""
    edges = [-(-percent // (100 - percent))]
    while edges[-1] < largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * (100 / percent) ** 3)))
    return np.array(edges, np.int64)


def segment_keys(shingles: np.ndarray, sizes: np.ndarray, bands: np.ndarray, edges: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of some sets, each for one band: the set (its place), the key, and whether the set searches by it.

    ``shingles`` holds the sets one after another, ascending within each.
    """
    counts = (edges[bands + 1] - 1) * (100 - percent) // percent + 1
    extra = np.minimum(counts, NEIGHBOURHOODS + counts // SEGMENTS_PER_EXTRA)
    base = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # equal parts of the hash range are the segments, so ascending shingles come segment by segment
    segment = base[owner] + ((shingles >> np.uint64(32)) * counts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(segment, np.arange(base[-1] + 1))
    values = mix(shingles ^ _SALTS[0])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values)])
    of = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(base[-1]) - base[of]
    tags = mix(bands[of].astype(np.uint64) * _SALTS[1] + place.astype(np.uint64) * _SALTS[2])
    totals = sums[bounds[1:]] - sums[bounds[:-1]] + tags
    near = place < extra[of]
    # the smallest segments drop out first, as long as the levels lost are no more than those gained
    order = np.lexsort((near, np.diff(bounds), of))
    lost = np.cumsum(1 + near[order])
    lost -= np.concatenate([[0], lost])[base[of]]
    searched = np.ones(len(of), bool)
    searched[order[lost <= extra[of]]] = False
    deleted = np.flatnonzero(near[segment])
    return (np.concatenate([of, owner[deleted]]), mix(np.concatenate([totals, totals[segment[deleted]] - values[deleted]])),
            np.concatenate([searched, np.zeros(len(deleted), bool)]))


def index_keys(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`segment_keys`, for all bands in which each set can have partners of another content."""
    edges, sizes = size_bands(percent), np.diff(bounds)
    own = np.searchsorted(edges, sizes, side="right") - 1
    found = []
    for shift, wanted in ((0, own >= 0), (1, (own > 0) & (percent * sizes <= 100 * (edges[own] - 1)))):
        chosen = np.flatnonzero(wanted)
        of, keys, searched = segment_keys(shingles[np.repeat(wanted, sizes)], sizes[chosen], own[chosen] - shift, edges, percent)
        found.append((chosen[of], keys, searched))
    return tuple(np.concatenate(x) for x in zip(*found))


def _lists(of: np.ndarray, keys: np.ndarray, n: int) -> pa.Array:
    """The keys as one list for each of ``n`` sets."""
    order = np.argsort(of, kind="stable")
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))]).astype(np.int32), keys[order].view(np.int64))


def indexed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document (doc_id, text): n_shingles, a 128-bit hash of its set (set_a, set_b), the keys it searches by, and other keys that may find it."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_parts(batch.column(1)):
                shingles, bounds = shingle_sets(texts, width)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ salt))]) for salt in _SALTS[1:]]
                of, keys, searched = index_keys(shingles, bounds, percent)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(np.diff(bounds)), *[pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums],
                     _lists(of[searched], keys[searched], len(texts)), _lists(of[~searched], keys[~searched], len(texts))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "searched", "offered"])

    return docs.select("doc_id", "text").mapInArrow(index, "doc_id long, n_shingles long, set_a long, set_b long, searched array<long>, offered array<long>")


def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two full sets share, without looking at all of the larger one's places twice."""
    read = lambda value: np.frombuffer(value.as_buffer(), np.uint64)
    return pa.array([int(np.isin(read(x), read(y), assume_unique=True, kind="sort").sum()) for x, y in zip(a, b)], pa.int64())


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are linked."""
    side = lambda s: sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"shingles_{s}"))
    shared, size = F.arrow_udf(_shared, "long")("shingles_a", "shingles_b"), lambda s: F.octet_length(f"shingles_{s}") / 8
    return (pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", (size("a") + size("b")).alias("sizes"), shared.alias("shared"))
            .where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b"))


def similar_sets(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles and component_id, the smallest id that links lead to.

    ``width`` is the words in a shingle; sets that share ``percent`` (50 to 99) or more of their union are linked.
    """
    table = materialize(indexed(small_batches(docs), width, percent), "indexed-sets")
    same = ["set_a", "set_b"]
    first = materialize(table.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    single = table.join(first.withColumnRenamed("first_id", "doc_id"), ["doc_id", *same], "left_semi")
    keys = [single.select(F.explode(c).alias("value"), F.col("doc_id").alias("b"), "n_shingles", F.lit(c == "searched").alias("searches")) for c in ("searched", "offered")]
    keys = materialize(keys[0].union(keys[1]), "set-keys")
    met = materialize(keys.groupBy("value").agg(F.min("b").alias("a"), F.max("b").alias("last"), F.bool_or("searches").alias("searches"))
                      .where("a < last and searches").select("value", "a"), "shared-keys")
    members = materialize(keys.join(met, "value").select(F.lit(0).alias("band"), "value", "a", "b", "n_shingles"), "key-members")
    sets = materialize(full_sets(docs, members.select("b"), width).dropDuplicates(["doc_id"]), "shingle-sets")
    links = materialize(linked(members.where("a < b").select("a", "b").distinct(), sets, percent), "links")
    members, roots = members.select("band", "value", "b", "n_shingles"), components(links)
    apart = still_apart(members, roots)
    few = apart.where(F.col("size") <= SMALL_GROUP)
    side = lambda x: few.select("value", F.col("b").alias(x), F.col("root").alias(f"root_{x}"), F.col("n_shingles").alias(f"n_{x}"))
    able = (F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    more = side("a").join(side("b"), "value").where(able).select("a", "b").distinct()
    roots = components(links.union(linked(more, sets, percent)).union(links_in_large_groups(apart.where(F.col("size") > SMALL_GROUP), sets, percent)))
    return (table.select("doc_id", "n_shingles", *same).join(first, same, "left").join(roots.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first_id", "doc_id")).alias("component_id")))


def similar_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents: sets of three-word shingles that share 90% of their union."""
    return similar_sets(read_table(spark, folder, "documents").select("doc_id", "text"), width=3, percent=90)
