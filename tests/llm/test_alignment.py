"""Aligned tokens against both tokenizers run over whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import alignment
from quarry.llm.bpe import byte_symbols
from tests.llm.common import empty, frame, odd_texts


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def aligner(spark):
    return alignment.load_aligner(spark, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def token_ends(ids: list[int], token_bytes: dict[int, bytes]) -> list[int]:
    ends = [0]
    for i in ids:
        ends.append(ends[-1] + len(token_bytes[i]))
    return ends[1:]


def plain(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    a_bytes = {i: bytes(byte_of[c] for c in token) for token, i in a.get_vocab(False).items()}
    b_bytes = {
        i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        for i in range(b.get_piece_size())
    }
    found, documents = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids, b_ids = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        if not text or b"".join(b_bytes[i] for i in b_ids) != whole:
            found.append(None)
            continue
        a_ends, b_ends = token_ends(a_ids, a_bytes), token_ends(b_ids, b_bytes)
        links = [
            (a_ids[sum(e < end for e in a_ends)], b_ids[sum(e < end for e in b_ends)]) for end in sorted({*a_ends, *b_ends})
        ]
        groups, start = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            sides = [[i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            start = end
        found.append((len(a_ids), len(b_ids), groups, links))
        documents.update(set(links))
    most = Counter()
    for (first, _), count in documents.items():
        most[first] = max(most[first], count)
    return [
        (0, 0, 0, 0, 0, 0, "") if f is None
        else (f[0], f[1], len(f[2]), len(f[3]), sum(documents[l] == most[l[0]] for l in f[3]), sum(documents[l] for l in f[3]), ";".join(f[2]))
        for f in found
    ]


@pytest.mark.parametrize("common_pairs", [200_000, 5])
def test_measures(spark, monkeypatch, aligner, common_pairs):
    """Also when most pairs are looked up by a join."""
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common_pairs)
    rnd = random.Random(common_pairs)
    bits = ["the", " ", " ", "  ", "\n", "\n\n", " \n", "\r\n", "\t", "été", "漢字", "🙂", "don't", "<s>", "<|endoftext|>", "▁",
            "\xa0", "　", "\0", "\x1c", "é", "   ", "12.5", "...", "foo_bar", "supercalifragilistic"]
    texts = odd_texts() + ["".join(rnd.choices(bits, k=rnd.randint(1, 12))) for _ in range(600)]
    texts += texts[-100:]
    expected = plain(texts)
    rows = alignment.align_corpus(frame(spark, texts), aligner).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:] == expected[row.id], repr(texts[row.id])


def test_repeated_rows_null_ids_and_other_columns(spark, aligner):
    docs = spark.createDataFrame([(None, "a b", 1), (7, "a b", 2), (7, "a b", 3)], "doc_id bigint, text string, n int")
    rows = alignment.align_corpus(docs, aligner).collect()
    assert sorted((str(r.id), r.n_links, r.count_sum) for r in rows) == [("7", 2, 6), ("7", 2, 6), ("None", 2, 6)]


def test_very_long_texts(aligner):
    """A long text of words, and one without any white space."""
    a, b = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), aligner.value.b
    texts = [" ".join(random.Random(1).choices(["token", "vocabulary", "aligned", "über"], k=100_000)), "x1" * 50_000, "y" * 50_000]
    counts = aligner.value.texts(texts)[0]
    for text, (n_a, n_b, n_groups, n_links) in zip(texts, counts):
        assert n_a == len(a.encode(" " + text).ids) and n_b == len(b.encode(text))
        assert n_links == n_a + n_b - n_groups


def test_empty_table(spark, aligner):
    assert alignment.align_corpus(empty(spark), aligner).count() == 0
