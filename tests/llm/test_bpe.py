"""Token ids and decoded texts against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.llm import bpe
from tests.llm.common import empty, frame, odd_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def model():
    with open(PATH, encoding="utf-8") as f:
        return bpe.BpeModel(f.read())


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.one_of(st.characters(exclude_categories=["Cs", "Cn", "Co"], max_codepoint=0x2FFF), st.sampled_from("aA'sSΣ \t\n1!")), max_size=30))
def test_ids_and_decoded_text_equal_the_library(library, model, text):
    expected = library.encode(text, add_special_tokens=False).ids
    ids = model.encode(text)
    assert ids.tolist() == expected
    assert model.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_special_tokens_in_a_text_are_recognised(library, model):
    text = "one<|endoftext|>Two <|startoftext|>"
    assert model.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_full_lookup_table_changes_nothing(library, model, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHUNKS", 2)
    text = "many different words, one after the other, many words"
    for _ in range(2):
        assert model.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_readable_text_round_trip(model):
    assert model.readable(model.encode("Hello  wörld 漢字 and 🙂")) == "hello wörld 漢字 and 🙂"


def test_columns(spark, library):
    model = bpe.load_model(spark, PATH)
    texts = odd_texts()
    rows = (
        frame(spark, texts)
        .withColumn("ids", bpe.encode(F.col("text"), model))
        .withColumn("both", bpe.encode_and_decode(F.col("text"), model))
        .withColumn("decoded", bpe.decode(F.col("ids"), model))
        .collect()
    )
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected == row.both.ids
        assert row.decoded == row.both.decoded == library.decode(expected, skip_special_tokens=False)
    assert empty(spark).select(bpe.encode(F.col("text"), model)).count() == 0
