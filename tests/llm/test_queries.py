"""Digests and counts that the queries derive from the operators' results, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from quarry.llm import queries
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_token_digests(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    for row in queries.token_digests(spark, folder).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(row)[1:] == (len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))


def test_repeated_bytes_and_passages(spark, folder, texts):
    """The same windows of bytes and of words, found by counting all of them."""
    data = {doc: text.encode() for doc, text in texts.items()}
    strings = Counter(t[i : i + 400] for t in data.values() for i in range(len(t) - 399))
    for row in queries.repeated_bytes_removed(spark, folder).collect():
        text = data[row.doc_id]
        gone = {i + k for i in range(len(text) - 399) if strings[text[i : i + 400]] > 1 for k in range(400)}
        assert (row.n_bytes, row.n_removed) == (len(text), len(gone))
        assert row.n_spans == sum(i - 1 not in gone for i in gone)
        assert row.kept_sha256 == sha256(bytes(c for i, c in enumerate(text) if i not in gone))
    words = {doc: text.split() for doc, text in data.items()}
    passages = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    for row in queries.repeated_passages_removed(spark, folder).collect():
        own = words[row.doc_id]
        gone = {i + k for i in range(len(own) - 34) if passages[tuple(own[i : i + 35])] > 1 for k in range(35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_sha256 == sha256(b" ".join(w for i, w in enumerate(own) if i not in gone))


def test_held_out_flags_and_columns(spark, folder, texts):
    fold = lambda doc, folds: zlib.crc32(str(doc).encode()) % folds
    for row in queries.predicted_languages(spark, folder).collect():
        assert row.held_out == (fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        if not re.search(r"[^\W\d_]", texts[row.doc_id]):
            assert row.lang_pred == "und"
    for row in queries.toxicity_scores(spark, folder).collect():
        assert row.held_out == (fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.5)


def test_quality_counts(spark, folder, texts):
    for row in queries.quality_verdicts(spark, folder).collect():
        words = texts[row.doc_id].encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = len({i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)})
        assert (row.n_words, row.n_repeat_words) == (len(words), repeated)
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row.base_failed and row.kept)
