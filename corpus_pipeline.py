"""Turn a table of raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that are left and the
folder with the other tables (``labels``, ``benchmark``), and returns the documents to go on with;
the last returns the packed pieces. ``run`` applies them to ``documents`` in that folder and
writes every step's result, so that a lost machine or a later step never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontamination, language_model, near_duplicates, packing, quality_rules
from eventide.session import materialize, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from labelled documents."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_unusual_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text a model of trusted text finds usual for their language."""
    return language_model.keep_fluent(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenized documents that fill sequences of 1024 tokens, similar documents together."""
    return packing.pack(docs, packing.ranks_file(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality rules", drop_low_quality),
    ("quality classifier", drop_unusual_language),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
