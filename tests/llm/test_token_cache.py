"""Cached word encoding against the library's plain call. The texts are made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.common import tokenizer_file
from tidemark.llm.token_cache import WordEncoder, encoder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_with_markers_match_the_plain_call(name):
    rng, path = random.Random(2), tokenizer_file(name)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|end", "oftext|>", " ", "  ", "\n", "word", "Été", "a", "!"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(800)] + ["", None, "a <|endoftext|> b"]
    words, plain = WordEncoder(path), Tokenizer.from_file(path)
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode_all(texts)] == expected
    assert [np.frombuffer(words.encode(t), "<u4").tolist() for t in texts] == expected


def test_a_task_encodes_in_one_thread(monkeypatch):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    encoder(tokenizer_file("word_bpe_49k.json"))
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_together_and_without_their_stops(name, monkeypatch):
    words, calls = WordEncoder(tokenizer_file(name)), []
    plain = words._encode
    monkeypatch.setattr(words, "_encode", lambda texts: calls.append(len(texts)) or plain(texts))
    text = "tree, house. tree; house! don't, l'été? x.y 3.5%, tree... Дом: Дом"
    assert np.frombuffer(words.encode_all([text])[0], "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert calls == [1]
    assert {w.strip() for w in words.known} == {"tree", "house", "don't,", "l'été?", "x", ".y", "3.5%,", "Дом", ",", ".", ";", "!", "...", ":"}
