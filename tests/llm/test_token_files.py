"""Token files against the tokenizer itself, and the code against exact round trips."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from opslens.llm import token_files
from opslens.llm.huffman import CHECKPOINT, Code, code_lengths
from opslens.llm.tokenization import Encoder, packed, read_definition

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "a", "Hello, world. It's 3.14, isn't it", "two  blanks\n\nand lines \n here",
         "tab\tand no-break ", "x" * 3000, "word. " * 2000, "line\nline\nline", "é́ ü, ß.",
         "end<|endoftext|> of <|endoftext|>", "a.b,c", "...,", " lead", "漢字 かな. 一二 ½ x"]


def test_files_read_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "PART_TOKENS", 2000)
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 700)
    rows = [(7 * i % 61 - 5, TEXTS[i % len(TEXTS)], 1) for i in range(61)] + [(None, "left out", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    token_files.write_token_file(frame, str(tmp_path / "file"), read_definition(PATH), end_id=2)
    found = [tuple(r) for r in token_files.read_token_file(spark, str(tmp_path / "file")).orderBy("start").collect()]
    tokenizer, start, expected = Tokenizer.from_file(PATH), 0, []
    for doc, text, _ in sorted(rows[:-1]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc, start, len(ids), packed(ids)))
        start += len(ids)
    assert [(d, s, n, bytes(i)) for d, s, n, i in found] == expected
    assert zlib.crc32(expected[0][3]) == zlib.crc32(bytes(found[0][3]))


def test_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_file(frame, str(tmp_path / "file"), read_definition(PATH), end_id=2)
    assert token_files.read_token_file(spark, str(tmp_path / "file")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=900), st.integers(6, 12))
def test_codes_round_trip(ids, max_bits):
    ids = np.array(ids, np.int64) ** 2
    counts = np.bincount(ids, minlength=1700)
    lengths = code_lengths(counts, max_bits)
    assert lengths.max(initial=0) <= max_bits
    assert sum(2.0 ** -int(n) for n in lengths if n) <= 1
    code = Code(lengths, max_bits)
    payload, starts = code.encode(ids)
    if len(ids):
        assert code.decode(payload, starts).ravel()[:len(ids)].tolist() == ids.tolist()
        assert len(starts) == -(-len(ids) // CHECKPOINT)


def test_code_is_as_short_as_plain_huffman():
    import heapq
    counts = np.array([5, 9, 12, 13, 16, 45, 0, 1, 1, 2])
    heap, cost = [int(c) for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    assert int((code_lengths(counts) * counts).sum()) == cost


ENCODERS = {name: Encoder(read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name)), blanks)
            for name, blanks in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False))}
PIECES = st.sampled_from([" ", "  ", "\n", "\t", ".", ",", "...", "'s", "'", "a", "The", "é", "́", "12", "½",
                          " ", "\x1f", "\x85", "<|endoftext|>", "ǅ", "İ", "Σ", "漢", "😀", "_", "-"])


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=14).map("".join))
def test_cut_texts_encode_as_whole_ones(text):
    for name, own in ENCODERS.items():
        assert next(own.encode([text])) == own.directly(text), name
