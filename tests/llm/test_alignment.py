"""Tokenizer alignment against the tokenizer libraries and a plain loop, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickframe.llm import alignment
from tickframe.llm.bpe import byte_letters

ODD = [
    None, "", " ", "   ", "one", " lead", "trail ", "a  b   c", "tab\t x\n  y \n", "É ß \U0001f600 <|endoftext|> <s> <0x0A>", "taken ▁ sign", "nul \x00 x",
    "é     wide", "x" * 5_000, "漢字かな 混じり 文 123,456.78", "same text", "same text",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = "ab Cé\n\t ,.1漢 '  s"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 120))) for _ in range(150)]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, files):
    """Every document's tokens, groups and links, one token at a time."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=files[1])
    byte_of = {c: bytes([i]) for i, c in enumerate(byte_letters())}

    def piece(i):
        p = b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()

    out = []
    for text in texts:
        found = {"a": 0, "b": 0, "groups": [], "links": []}
        out.append(found)
        if not text:
            continue
        x = [(i, b"".join(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        y = [(i, piece(i)) for i in b.encode(text)]
        whole = (" " + text).encode()
        if b"".join(t for _, t in x) != whole or b"".join(t for _, t in y) != whole:
            continue
        found |= {"a": len(x), "b": len(y)}
        i = j = first_i = first_j = end_a = end_b = 0
        while i < len(x):
            if end_a <= end_b:
                end_a, i = end_a + len(x[i][1]), i + 1
            while end_b < end_a:
                end_b, j = end_b + len(y[j][1]), j + 1
            if end_a == end_b:
                found["groups"].append(",".join(str(t) for t, _ in x[first_i:i]) + "|" + ",".join(str(t) for t, _ in y[first_j:j]))
                found["links"].append((x[i - 1][0], y[j - 1][0]))
                first_i, first_j = i, j
    return out


@pytest.mark.parametrize("piece_limit", [60_000, 7])
def test_alignment_equals_a_plain_loop(spark, texts, files, piece_limit, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", piece_limit)
    pair = alignment.TokenizerPair(*files)
    index, counts = {}, []
    got, want = alignment.align(texts, pair, index, counts), plain(texts, files)
    names = {n: (k >> 32, k & 0xFFFFFFFF) for k, n in index.items()}
    for text, x, y in zip(texts, got, want):
        if x.same:
            assert (x.n_a, x.n_b, x.n_groups) == (y["a"], y["b"], len(y["groups"])), text
            assert [names[k] for part in x.links for k in part.tolist()] == y["links"]
            assert (x.digest.hexdigest() if x.digest else "") == (hashlib.sha256(";".join(y["groups"]).encode()).hexdigest() if y["groups"] else "")
        else:
            assert y["a"] == 0


def test_counts_cover_the_whole_corpus(spark, texts, files):
    docs = spark.createDataFrame([(i if i % 9 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(5)
    got = alignment.corpus_alignment(docs, *files).collect()
    want = plain(texts, files)
    total = Counter(k for d in want for k in d["links"])
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    rows = Counter(
        (i if i % 9 else None, d["a"], d["b"], len(d["groups"]), len(d["links"]), sum(total[k] == most[k[1]] for k in d["links"]), sum(total[k] for k in d["links"]),
         hashlib.sha256(";".join(d["groups"]).encode()).hexdigest() if d["groups"] else "")
        for i, d in enumerate(want))
    assert Counter(tuple(r) for r in got) == rows


def test_no_documents(spark, files):
    assert alignment.corpus_alignment(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
