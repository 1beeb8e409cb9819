"""Tell the language of a text with a string kernel.

Two texts are as similar as the share of letter runs (one to four bytes) that occur in both,
however often (a blended-spectrum presence kernel over hashed runs). Kernel ridge
regression, one against the rest for each language, learns from labelled texts. It sees
a text only through its similarity to a few landmark texts (Nystroem), so a batch
of texts is scored by two matrix products.

Defined results: a null text and a text without letters is ``und`` with score 0; labels
that are null are not learned from; without any labelled text everything is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.words import as_bytes, small_batches, text_parts
from eventide.session import read_table

FEATURES, LONGEST = 8192, 4
#: Longer texts are scored in parts of so many bytes, as nearly every run occurs somewhere in a very long text.
SCORED_BYTES = 1 << 15
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def presence(texts: list[bytes]) -> np.ndarray:
    """A row per text with 1 for every hashed run of letters in it, and 0 for the rest."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        data = _LETTER[np.frombuffer(text, np.uint8)]
        run = np.zeros(len(data), np.uint32)
        for size in range(1, LONGEST + 1):
            if len(data) < size:
                break
            run = (run[: len(data) - size + 1] << np.uint32(8)) | data[size - 1 :]
            row[((run + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(19)] = 1
    return out


@dataclass(frozen=True)
class Model:
    """Landmarks (a unit row each) and the weights of their similarities for each language."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Each text's score for each language, the mean over all its parts by their length."""
        parts = [[t[k : k + SCORED_BYTES] for k in range(0, max(1, len(t)), SCORED_BYTES)] for t in texts]
        flat = [p for own in parts for p in own]
        found = [_unit(presence(flat[i : i + 256])) @ self.landmarks.T @ self.weights for i in range(0, len(flat), 256)]
        size = np.fromiter((max(1, len(p)) for p in flat), float, len(flat))
        first = np.cumsum([0, *map(len, parts[:-1])])
        return np.add.reduceat(np.concatenate(found) * size[:, None], first) / np.add.reduceat(size, first)[:, None]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt(rows.sum(axis=1, keepdims=True)), 1)


def fit(seen: np.ndarray, languages: np.ndarray, landmarks: int = 64, ridge: float = 1e-3) -> Model:
    """Ridge regression of +1 and -1 for each language on the similarities to evenly chosen landmarks."""
    names = sorted(set(languages))
    order = np.argsort(languages, kind="stable")
    chosen = _unit(seen[order[np.linspace(0, len(order) - 1, min(landmarks, len(order))).astype(int)]])
    near = chosen @ chosen.T
    values, vectors = np.linalg.eigh(near.astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    mapped = (_unit(seen) @ chosen.T).astype(np.float64) @ root
    target = np.where(languages[:, None] == np.array(names)[None, :], 1.0, -1.0)
    balance = (target > 0) @ (len(languages) / (len(names) * (target > 0).sum(axis=0)))
    weighted = mapped * balance[:, None]
    weights = np.linalg.solve(weighted.T @ mapped + ridge * len(seen) * np.eye(len(root)), weighted.T @ target)
    return Model(tuple(names), chosen, (root @ weights).astype(np.float32))


def learn(labelled: DataFrame, per_language: int = 800, max_rows: int = 6_400) -> Model | None:
    """Fit on a bounded sample of ``labelled`` (doc_id, text, lang), chosen by the id's hash.

    At most ``per_language`` texts of each language and ``max_rows`` together are used, each in full.
    """
    hashed = F.xxhash64("doc_id")
    # the first of each language are among the first of its 64 shares, so no task ranks a whole language
    order = [Window.partitionBy("lang", *share).orderBy(hashed, "doc_id") for share in ([F.pmod(hashed, F.lit(64))], [])]
    ids = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    for ranked in order:
        ids = ids.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= per_language)
    ids = ids.orderBy("rank", "lang").limit(max_rows).select("doc_id", F.col("lang").alias("label"))

    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(presence([t])[0] > 0).tobytes() for t in as_bytes(texts)], pa.binary())

    rows = (small_batches(labelled).join(F.broadcast(ids), (labelled["doc_id"] == ids["doc_id"]) & (labelled["lang"] == ids["label"]))
            .select("label", F.arrow_udf(pack, "binary")("text").alias("seen")).orderBy("label", "seen").toArrow())
    if not len(rows):
        return None
    seen = np.array([np.unpackbits(np.frombuffer(r, np.uint8)) for r in rows["seen"].to_pylist()], np.float32)
    return fit(seen, np.array(rows["label"].to_pylist()))


def predict(text: Column, model: Model | None, spark: SparkSession) -> Column:
    """A struct with ``lang_pred`` and ``score``: the winner's share of the languages' exponential scores."""
    shared = spark.sparkContext.broadcast(model)

    def classify(texts: pa.Array) -> pa.Array:
        model, langs, scores = shared.value, [], []
        for _, texts in text_parts(texts):
            for i in range(0, len(texts), 256):
                part = texts[i : i + 256]
                if model is None:
                    langs, scores = langs + ["und"] * len(part), scores + [0.0] * len(part)
                    continue
                out = model.scores(part) * 4
                share = np.exp(out - out.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                langs += [model.languages[k] for k in out.argmax(axis=1)]
                scores += share.max(axis=1).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    found = F.arrow_udf(classify, "lang_pred string, score double")(text)
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(F.when(letters, found["lang_pred"]).otherwise("und").alias("lang_pred"), F.when(letters, found["score"]).otherwise(0.0).alias("score"))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, by their id's checksum, is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model, spark).alias("p")).select("doc_id", "held_out", "p.*")
