"""Texts with the vocabulary's marks, made up for this test."""

from __future__ import annotations

import os

import numpy as np
import pytest

from eventide.llm import packing


def test_marks_are_single_tokens(spark):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    text = "One <|endoftext|> two<|endoftext|><|endoftext|>\n three <|endoftext"
    pieces = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), packing.ranks_file(folder)).collect()
    assert np.frombuffer(pieces[0].ids, "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]
