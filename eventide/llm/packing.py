"""Pack tokenized documents into training sequences, with similar documents next to each other.

A document becomes a vector of hashed byte runs, which a fixed random projection takes to
``DIMENSIONS`` numbers. A Hilbert curve turns these into one key such that near keys mean near
vectors. Spark sorts the documents by that key into ranges; each range is one long
stream of tokens, cut into full sequences. Only a range's last sequence may be short.

Defined results: a null text is an empty one and gives the end-of-document id alone;
equal texts are ordered by id; every range has its own sequence ids.
"""

from __future__ import annotations

import base64
import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.words import small_batches, text_parts
from eventide.session import read_table

END_ID = 0
DIMENSIONS, BITS, FEATURES = 4, 15, 4096
#: How the vocabulary's tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Each point's place on the Hilbert curve; ``points`` holds unsigned numbers below 2**bits, a row per point.

    Skilling's transform: undo the curve's turns bit by bit, then read the coordinates' bits in turn.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            turned = (x[i] & high) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> level) & 1)
    return key


def document_vectors(texts: list[bytes]) -> np.ndarray:
    """Unit vectors of damped counts of hashed four-byte runs."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, t in zip(out, texts):
        data = np.frombuffer(t, np.uint8).astype(np.uint32)
        if len(data) >= 4:
            runs = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
            row[:] = np.log1p(np.bincount((runs * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def curve_key(texts: pa.Array) -> pa.Array:
    """Each text's place on the curve."""
    projection = np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS)).astype(np.float32)
    out = [np.zeros(0, np.int64)]
    for _, part in text_parts(texts):
        for i in range(0, len(part), 256):
            near = document_vectors(part[i : i + 256]) @ projection
            out.append(hilbert_keys(((np.clip(near, -3.99, 3.99) + 4) * (1 << BITS) / 8).astype(np.int64), BITS))
    return pa.array(np.concatenate(out))


@functools.cache
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file (base64 token and id per line), loaded once per process.

    The vocabulary's marks, such as ``<|endoftext|>``, come from the ``.json`` file beside it; each is one token.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
    with open(ranks_file.removesuffix(".tiktoken") + ".json", encoding="utf-8") as vocabulary:
        marks = {t["content"]: t["id"] for t in json.load(vocabulary)["added_tokens"]}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks={t: i for t, i in ranks.items() if i not in marks.values()}, special_tokens=marks)


@functools.cache
def patient_encoder(ranks_file: str) -> Tokenizer:
    """The same tokenizer from the ``.json`` file, slower but without a limit on the length of white space."""
    return Tokenizer.from_file(ranks_file.removesuffix(".tiktoken") + ".json")


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """The text's token ids."""
    try:
        return encoder(ranks_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # the fast encoder gives up on white space of some 100,000 characters
        return np.array(patient_encoder(ranks_file).encode(text, add_special_tokens=False).ids)


def pack(docs: DataFrame, ranks_file: str, length: int = 1024) -> DataFrame:
    """Cut the documents (doc_id, text) into pieces that fill sequences of ``length`` tokens.

    Per piece: doc_id, start (its document's tokens before it), ids (little-endian unsigned 32-bit
    token ids), doc_tokens (the document's tokens with the end id), sequence_id and offset (its place there).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rows = 0, []
        base = TaskContext.get().partitionId() << 40
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", ranks_file), END_ID).astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(place, length)
                    piece = ids[start : start + length - offset]
                    rows.append((doc_id, start, piece.tobytes(), len(ids), base + sequence, offset))
                    start, place = start + len(piece), place + len(piece)
                    if len(rows) == 4096:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    key: Column = F.arrow_udf(curve_key, "long")("text")
    ordered = small_batches(docs).select("doc_id", "text", key.alias("key")).repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    return ordered.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def describe(pieces: DataFrame) -> DataFrame:
    """Pieces with the length and CRC-32 of their ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def ranks_file(tokenizers: str) -> str:
    """The default vocabulary in a folder of tokenizer files, which must be present on every machine."""
    return f"{tokenizers}/byte_bpe_50k.tiktoken"


def packing_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each piece with the length and checksum of its ids.

    ``tokenizers`` is the folder with the vocabulary; it defaults to the environment's TOKENIZER_DIR.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return describe(pack(docs, ranks_file(tokenizers or os.environ["TOKENIZER_DIR"])))
