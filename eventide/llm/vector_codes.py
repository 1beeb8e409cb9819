"""Compress vectors to short codes: one codebook entry for each of 16 parts of a vector.

Components become whole numbers first, so that every result is exact and the same on every machine.
Each part has a codebook of up to 64 entries, which start as parts of the vectors with the smallest
ids and move to the mean of the parts assigned to them in each round.

The nearest entry is found in a tree over the codebook (GNAT). A node has a few split points; every
other entry belongs to its nearest split point, and the node keeps, for each split point and each
such group, the smallest and largest distance between them. A part that is compared with the
split points can then skip each group whose distances show that it holds nothing nearer than the
best entry so far. Ranges are widened by more than a rounding error and a group is skipped only
if it is strictly farther, so equally near entries are all compared, in whole numbers, and
the one with the lowest index wins.

A task adds up its parts by entry, so a round moves at most 64 rows for each component and task,
and codebooks have a fixed size.

Defined results: rows whose vector is null, empty or holds null or non-finite components are left out, as
are vectors of another length than that of the smallest remaining id; the length must be a multiple of the
parts. Repeated ids are rows of their own. Components must be below 2**16 in size, or the job fails.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize, read_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
SPLITS = 8
LIMIT = 1 << 16
_SLACK = 1e-9


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances, a row per point and a column per entry."""
    total = np.zeros((len(points), len(entries)), np.int64)
    for a, b in zip(points.T, entries.T):
        gap = a[:, None] - b[None, :]
        total += gap * gap
    return total


@dataclass
class Node:
    """Split points with their groups; ``low`` and ``high`` hold the distances from each split point (row) to each group (column)."""

    splits: np.ndarray
    children: list[Node | None]
    low: np.ndarray
    high: np.ndarray


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """A tree over the rows of ``entries`` (or over those in ``members``)."""
    members = np.arange(len(entries)) if members is None else members
    between = squared_distances(entries[members], entries[members])
    chosen = [0]
    while len(chosen) < min(SPLITS, len(members)):
        # the next split point is the entry farthest from those chosen; equal entries need no second one
        gap = between[chosen].min(axis=0)
        gap[chosen] = -1
        chosen.append(int(gap.argmax()))
    owner = between[chosen].argmin(axis=0)
    rest = np.ones(len(members), bool)
    rest[chosen] = False
    distance = np.sqrt(between[chosen].astype(float))
    groups = [np.flatnonzero(rest & (owner == j)) for j in range(len(chosen))]
    low, high = np.full((2, len(chosen), len(chosen)), np.inf)
    for j, group in enumerate(groups):
        if len(group):
            low[:, j], high[:, j] = distance[:, group].min(axis=1), distance[:, group].max(axis=1)
    return Node(members[chosen], [build_tree(entries, members[g]) if len(g) else None for g in groups], low, high)


def search(node: Node, entries: np.ndarray, points: np.ndarray, rows: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
    """Improve the ``best`` squared distance and entry ``index`` of the points in ``rows`` by the entries below ``node``."""
    exact = squared_distances(points[rows], entries[node.splits])
    for column, entry in zip(exact.T, node.splits):
        nearer = (column < best[rows]) | ((column == best[rows]) & (entry < index[rows]))
        best[rows[nearer]], index[rows[nearer]] = column[nearer], entry
    distance = np.sqrt(exact.astype(float))
    for j, child in enumerate(node.children):
        if child is not None:
            reach = np.sqrt(best[rows].astype(float))
            apart = np.maximum(node.low[None, :, j] - distance, distance - node.high[None, :, j]).max(axis=1)
            near = rows[apart <= reach + _SLACK * (1 + reach + distance.max(axis=1))]
            if len(near):
                search(child, entries, points, near, best, index)


def nearest(trees: list[Node], codebooks: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part (a row per vector), and its squared distance. ``codebooks`` has axes part, entry, position."""
    parts = vectors.reshape(len(vectors), len(codebooks), -1)
    index = np.full((len(codebooks), len(vectors)), ENTRIES, np.int64)
    best = np.full(index.shape, np.iinfo(np.int64).max)
    for k, tree in enumerate(trees):
        search(tree, codebooks[k], np.ascontiguousarray(parts[:, k]), np.arange(len(vectors)), best[k], index[k])
    return index.T, best.T


def whole_numbers(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as a table of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if len(flat) and np.abs(flat).max() >= LIMIT:
        raise ValueError(f"a vector has a component of {LIMIT} or more, for which distances would overflow")
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components, as many as the vector of the smallest id."""
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    sound = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", real))
    first = sound.select("vec_id", F.size("embedding").alias("width")).orderBy("vec_id", "width").first()
    return sound.where(F.size("embedding") == (first["width"] if first else 0))


def learn_codebooks(vectors: DataFrame) -> np.ndarray:
    """The codebooks after all rounds, with axes part, entry and position."""
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(ENTRIES).toArrow()
    start = whole_numbers(first["embedding"].combine_chunks())
    if start.shape[1] % PARTS:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {PARTS} equal parts")
    codebooks = start.reshape(len(start), PARTS, -1).transpose(1, 0, 2).copy()
    for _ in range(ROUNDS):
        totals = entry_totals(vectors, codebooks).toArrow()
        place, total, count = (totals[c].to_numpy() for c in ("place", "total", "count"))
        codebooks.reshape(-1)[place] = total // count
    return codebooks


def entry_totals(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """For each number in the codebooks with parts assigned to its entry: place (in reading order), total and count of those parts."""
    trees = [build_tree(book) for book in codebooks]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            numbers = whole_numbers(batch.column(0))
            index, _ = nearest(trees, codebooks, numbers)
            for k, part in enumerate(numbers.reshape(len(numbers), PARTS, -1).transpose(1, 0, 2)):
                np.add.at(total[k], index[:, k], part)
                count[k] += np.bincount(index[:, k], minlength=count.shape[1])
        counts = np.repeat(count, codebooks.shape[2])
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.reshape(-1)[place]), pa.array(counts[place])], ["place", "total", "count"])

    made = vectors.select("embedding").mapInArrow(add_up, "place long, total long, count long")
    return made.groupBy("place").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Per vector: vec_id, label, code (two hex digits a part) and error (its squared distance to the coded vector)."""
    trees = [build_tree(book) for book in codebooks]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, distance = nearest(trees, codebooks, whole_numbers(batch.column(2)))
            codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "embedding").mapInArrow(assign, f"vec_id long, label {label}, code string, error long")


def checksum(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers in the codebooks, in reading order, as decimal text."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (vec_id, embedding, label), and the codebooks to read them with."""
    found = usable(vectors.select("vec_id", "embedding", "label"))
    if found.isEmpty():
        return found.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    codebooks = learn_codebooks(found)
    return encode(found, codebooks), codebooks


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors, each with its error, the error of all vectors with its label, and the codebooks' checksum."""
    coded, codebooks = compress(read_table(spark, folder, "embeddings"))
    coded = materialize(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(checksum(codebooks)).alias("codebooks_sha256")))
