"""Rearrange documents so that a model learns to fill in a missing middle.

A text of n tokens (a word with the white space before it, or white space at the end) is cut
twice, at places drawn from its id. Its prefix, suffix and middle are then written behind the
marks ``<P>``, ``<S>`` and ``<M>``: prefix first (form ``psm``) or suffix first (``spm``). About
half of the documents stay as they are (``plain``), as do texts that hold a mark themselves.

Cuts are found on UTF-8 bytes, but lengths are asked for in characters. For each batch of texts,
the places of the characters of more than one byte are listed, with their excess bytes summed up.
One binary search in that list turns a byte position into a character position; plain
ASCII text has no entries and needs only a subtraction.

Defined results: a null text is an empty one, with n = 0 and form ``plain``; a null id is drawn like an
empty one; repeated rows get equal results; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import SPACES, small_batches, text_parts
from eventide.session import read_table

MARKS = PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = ("plain", "psm", "spm")


def token_ends(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens end in joined texts, and each text's bounds in that list.

    ``starts`` holds each text's first byte and the end of the last text. A token ends after a
    run of other bytes than white space, or at the end of its text.
    """
    space = np.isin(data, np.frombuffer(SPACES, np.uint8))
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = ~space[:-1] & space[1:]
    ends[starts[1:][np.diff(starts) > 0]] = True
    ends = np.flatnonzero(ends)
    return ends, np.searchsorted(ends, starts, side="right")


def character_positions(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte position in ``at``, which must not lie within a character."""
    wide = np.flatnonzero(data >= 0xC0)
    lead = data[wide]
    excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64))])
    return at - excess[np.searchsorted(wide, at)]


def rearrange(texts: list[bytes], draws: np.ndarray, plain_share: int, suffix_first_share: int) -> tuple:
    """For each text: its tokens, form, characters of prefix and middle (-1 if plain), and output.

    ``draws`` has four numbers for each text: two cuts, whether it stays plain, and which form it takes.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
    ends, bounds = token_ends(data, starts)
    n = np.diff(bounds)
    units = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    edges = np.append(ends, 0)
    cuts = np.where(units > 0, edges[np.maximum(bounds[:-1, None] + units - 1, 0)], starts[:-1, None])
    places = character_positions(data, np.column_stack([starts[:-1], cuts]))
    marked = np.fromiter((any(m in t for m in MARKS) for t in texts), bool, len(texts))
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= 100 - plain_share)
    form = np.where(plain, 0, np.where(draws[:, 3] % 100 < suffix_first_share, 2, 1))
    outputs = []
    for text, kind, (a, b) in zip(texts, form.tolist(), (cuts - starts[:-1, None]).tolist()):
        first, second, third = text[:a], text[b:], text[a:b]
        outputs.append(text if kind == 0 else b"".join([PREFIX, first, SUFFIX, second, MIDDLE, third]) if kind == 1
                       else b"".join([SUFFIX, second, PREFIX, first, MIDDLE, third]))
    lengths = np.where(plain[:, None], -1, np.diff(places, axis=1))
    return n, form, lengths, outputs


def draw(doc_id: Column, seed: int, k: int) -> Column:
    """The k-th of eight unsigned 32-bit numbers that follow from the seed and an id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 42, plain_share: int = 50, suffix_first_share: int = 80) -> DataFrame:
    """Per document (doc_id, text): doc_id, n (tokens), form, prefix_chars, middle_chars and output.

    ``plain_share`` percent of the documents stay plain; of the others, ``suffix_first_share`` percent put the suffix first.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.column_stack([batch.column(i).to_numpy() for i in range(2, 6)])
            for at, texts in text_parts(batch.column(1)):
                n, form, lengths, outputs = rearrange(texts, draws[at : at + len(texts)], plain_share, suffix_first_share)
                prefix, middle = (pa.array(x, mask=x < 0) for x in lengths.T)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(n), pa.array(np.array(FORMS, object)[form]), prefix, middle, pa.array(outputs, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    drawn = small_batches(docs).select("doc_id", "text", *[draw(F.col("doc_id"), seed, k).alias(f"draw_{k}") for k in range(4)])
    return drawn.mapInArrow(cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The original text of an output: its parts between the marks, put back in order."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged, with checksums of the outputs and of the texts restored from them."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
