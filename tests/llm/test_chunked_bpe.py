"""Chunked encoding and decoding against the tokenizer on whole texts."""

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from opslens.llm import chunked_bpe as cb
from opslens.llm.tokenization import Encoder, packed, read_definition

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(PATH)
CHUNKED = cb.ChunkEncoder(Encoder(read_definition(PATH), False))
PARTS = st.sampled_from([" ", "  ", "\n", "word", "Wörter, ", "it's ", "12.5 ", "x" * 40, "é", "é ", " ́", "<|endoftext|>",
                         "漢字", " . ", "🙂 ", "made up for this test, ", " ", "'ll", "İ"])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=30).map("".join), max_size=4), st.integers(1, 9))
def test_equals_whole_texts(texts, bits):
    cb.CUT_BITS, kept = bits, cb.CUT_BITS
    try:
        assert all("".join(cb.chunks(text)) == text for text in texts)
        assert CHUNKED.encode(texts) == [packed(TOKENIZER.encode(t, add_special_tokens=False).ids) for t in texts]
    finally:
        cb.CUT_BITS = kept


def test_shared_passages_give_equal_chunks():
    pick = random.Random(1)
    words = lambda n: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))
    passage = words(1500)
    a, b = set(cb.chunks(words(50) + passage)), set(cb.chunks(words(77) + passage + words(9)))
    assert len(a & b) >= len(a) - 3 > 3


def test_documents(spark):
    texts = [None, "", "  ", "Hello world <|endoftext|> it's  2024\n\nÉté", "long text " * 3000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = cb.encode_and_decode(frame, read_definition(PATH)).collect()
    assert len(found) == len(texts)
    for doc, ids, decoded in found:
        expected = TOKENIZER.encode(texts[doc] or "", add_special_tokens=False).ids
        assert (bytes(ids), decoded) == (packed(expected), TOKENIZER.decode(expected, skip_special_tokens=False))
