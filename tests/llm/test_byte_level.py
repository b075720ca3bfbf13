"""Byte-level encoding piece by piece gives the ids of the whole text."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opslens.llm import byte_level
from opslens.llm.tokenization import read_definition

PIECES = ["word", "Élan", "x1", "1,000", ",", ".", ", ", ". ", " ", "  ", "\n", "\n\n", "\t", "_", ")", "(", "'s", "don't", "ß",
          "́", " ", "🙂", "\r\n", "e.g.", "ΑΒΓ", "слово", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return byte_level.ByteLevelEncoder(read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def check(encoder, texts):
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=14).map("".join), max_size=4))
def test_any_text_gives_the_tokenizers_ids(encoder, texts):
    check(encoder, texts)


def test_forgetting_words_changes_nothing(encoder, monkeypatch):
    monkeypatch.setattr(byte_level, "KNOWN_PIECES", 5)
    monkeypatch.setattr(byte_level, "TEXTS_AT_ONCE", 2)
    check(encoder, [f"One word{chr(97 + i % 9)} comes, another\ngoes. Some{i} stay" for i in range(40)])


def test_new_words_of_any_kind_are_encoded_many_at_once(monkeypatch):
    own = byte_level.ByteLevelEncoder(read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    tokenizer, given_texts = own.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given_texts.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

        def encode(self, text, **options):
            return tokenizer.encode(text, **options)

    own.tokenizer = Counting()
    check(own, ["Start " + " ".join(f"a-{i} (b{i}), c{i}\nd{i}" for i in range(500))])
    assert 0 < len(given_texts) < 20


def test_a_word_is_looked_up_once_for_many_texts(encoder, monkeypatch):
    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

        def __getitem__(self, key):
            self.asked += 1
            return super().__getitem__(key)

    monkeypatch.setattr(encoder, "pieces", Counted(encoder.pieces))
    texts = ["one two three two one"] * 200
    assert list(encoder.encode(texts)) == [encoder.directly(text) for text in texts]
    assert encoder.pieces.asked <= 6
