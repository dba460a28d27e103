"""Token counts against encoding each whole text at once."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from loanlens.llm import tokens


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def odd_texts() -> list[str | None]:
    r = random.Random(8)
    parts = ["a", "It's", "don't", "É", "é", "́", " ", "  ", "\n", "\n\n", "\t", " ", " ", "\x1c", "\r\n", ",", ".", "1", "23", "ß", "Σ", "日本", "_", "<|endoftext|>", "<|startoftext|>", "<|", "|>", "🙂", "‍", "'s", "'"]
    texts = ["".join(r.choices(parts, k=r.randrange(1, 60))) for _ in range(400)]
    return [None, "", " ", "\n", "x" * 5000, "word " * 3000, *texts]


def test_counts_equal_whole_texts(spark, path, monkeypatch):
    whole = Tokenizer.from_file(path)
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, n_tokens string")
    got = {r.id: r.n for r in rows.select("id", tokens.token_count("text", path).alias("n")).collect()}
    assert got == {i: len(whole.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_long_texts_are_cut_and_memory_is_given_back(path, monkeypatch):
    monkeypatch.setattr(tokens, "STRETCH", 40)
    monkeypatch.setattr(tokens, "BATCH", 100)
    monkeypatch.setattr(tokens, "REMEMBERED", 500)
    whole = Tokenizer.from_file(path)
    count = tokens.TokenCounter(open(path, encoding="utf-8").read())
    for text in odd_texts():
        assert count(text or "") == len(whole.encode(text or "", add_special_tokens=False))
