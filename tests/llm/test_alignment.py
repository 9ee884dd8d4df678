"""Aligned tokens against a plain comparison of byte ranges over whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from switchboard.llm import alignment
from switchboard.llm.alignment import token_alignment
from switchboard.llm.byte_pairs import byte_names, vocabulary_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
ODD = [None, "", " ", "  two  spaces  ", "a", "tab\tand\r\nline \n break", "naïve café 漢字 😀 ", "</s> <s> <|endoftext|> <0x41> <unk>",
       "lower▁block", "　wide\xa0space\x1c x \x85 y", "a" * 500, "Don't stop; it's 12345!", "é ﬁ ½ Ⅳ", "x\x00y", "﻿mark"]


def ranges(tokens):
    at, out = 0, []
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def plain_alignment(texts):
    """Expected rows, from whole texts and every pair of tokens."""
    a, b, names = Tokenizer.from_file(vocabulary_file(A)), SentencePieceProcessor(model_file=vocabulary_file(B)), byte_names()
    a.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(names[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            rows.append(None)
            continue
        at_a, at_b = ranges(bytes_a), ranges(bytes_b)
        links = [(x, y) for x, (s, e) in zip(ids_a, at_a) for y, (t, f) in zip(ids_b, at_b) if s < f and t < e]
        counts.update(links)
        groups, last = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if last <= s and e <= end)
                                   for ids, at in ((ids_a, at_a), (ids_b, at_b))))
            last = end
        rows.append((len(ids_a), len(ids_b), groups, links))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (r[0], r[1], len(r[2]), len(r[3]), sum(counts[p] == best[p[1]] for p in r[3]), sum(counts[p] for p in r[3]),
             hashlib.sha256(";".join(r[2]).encode()).hexdigest()) for r in rows]


@pytest.mark.parametrize("block", [1 << 21, 50])
def test_alignment_matches_whole_texts(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", block)
    monkeypatch.setattr(alignment, "BLOCK_WORDS", 20)
    pick = random.Random(2)
    parts = ["über", "antidis", "establish", " ", "  ", "\n", "ment", "x1", "…", "Ωmega", "the ", "of ", "'ll", ".", " 漢", "ß"]
    texts = [*ODD, *("".join(pick.choices(parts, k=pick.randrange(1, 40))) for _ in range(60))]
    rows = [(k, t, 1) for k, t in enumerate([*texts, texts[20], texts[20]])]
    got = token_alignment(spark.createDataFrame(rows, "doc_id bigint, text string, block int"), vocabulary_file(A), vocabulary_file(B))
    got = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    want = plain_alignment([t for _, t, _ in rows])
    assert sum(w[0] > 0 for w in want) > 60
    assert got == dict(enumerate(want))


def test_rows_without_ids_or_tokens(spark):
    schema = "doc_id bigint, text string"
    paths = vocabulary_file(A), vocabulary_file(B)
    got = token_alignment(spark.createDataFrame([(None, "one two"), (None, None)], schema), *paths).collect()
    assert sorted((r.doc_id, r.n_groups) for r in got) == [(None, 0), (None, 2)]
    assert [tuple(r) for r in token_alignment(spark.createDataFrame([(1, "")], schema), *paths).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
    assert token_alignment(spark.createDataFrame([], schema), *paths).count() == 0


def test_stored_rows_hold_one_document(spark, monkeypatch):
    stored, store = {}, alignment.Scratch.store
    monkeypatch.setattr(alignment.Scratch, "store", lambda self, df, name: stored.setdefault(name, store(self, df, name)))
    docs = spark.range(300).selectExpr("id AS doc_id", "'one two three' AS text").coalesce(1)
    assert {r.n_links for r in token_alignment(docs, vocabulary_file(A), vocabulary_file(B)).collect()} == {3}
    assert stored["blocks"].selectExpr("max(length(links))").first()[0] == 3 * 4
