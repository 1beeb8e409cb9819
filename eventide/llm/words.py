"""Words of many texts at once, as 64-bit hashes in flat numpy arrays.

A word is a run of bytes other than space and the control characters 0x09-0x0D.
The operators that look at shingles, windows or n-grams of words share these
helpers; a batch of texts costs a few vector operations per byte and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACES = b" \t\n\v\f\r"
PART_BYTES = 256 << 10
TEXTS_PER_BATCH = 500

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_RNG = np.random.default_rng(20240117)
_BYTE = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RNG.integers(0, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_LOWER = _BYTE[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def small_batches(docs: DataFrame) -> DataFrame:
    """Hand texts to Python 500 rows at a time in this session, and return ``docs``.

    Spark's default of 10,000 rows suits numbers; with texts, each task would hold tens of
    megabytes several times over, in Python and outside the JVM's heap. A smaller setting stays.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= TEXTS_PER_BATCH:
        conf.set(name, TEXTS_PER_BATCH)
    return docs


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null gives empty bytes."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def text_parts(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as lists of bytes, of about PART_BYTES together or one longer text alone, each with its first text's place.

    Only one list is held at a time, so a task's memory does not follow the size of its batches.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
        yield first, as_bytes(texts.slice(first, end - first))
        first = end


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin in them (one more bound than texts).

    ``lower`` reads A-Z as a-z.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[0::2], edge[1::2]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = np.concatenate([[0], np.cumsum(sizes + 1)]) + 1
    bounds = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = ends - starts
    inside = data[~space]
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    values = (_BYTE_LOWER if lower else _BYTE)[inside]
    values *= _PLACE[place & 0xFFF]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)), bounds


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that lie within one text, and each run's first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k : k + n] * _PLACE[k]
    fits = np.ones(n + width, bool)
    for b in bounds[1:]:
        fits[max(0, b - width + 1) : b] = False
    first = np.flatnonzero(fits[:n])
    return mix(total[first]), first
