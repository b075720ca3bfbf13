"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from opslens.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts, min_length, ratio):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts)
    uses = Counter(word for text in lowered for word in re.findall("[A-Za-zÀ-ÿ]+", text))
    uses = {word: n for word, n in uses.items() if n >= 2 and len(word) >= min_length}
    rows = {}
    for word, n in uses.items():
        near = [other for other in uses if one_edit_apart(word, other)]
        best = min(near, key=lambda other: (-uses[other], other), default=None)
        form = best if best and uses[best] >= ratio * n else None
        rows[word] = [form, n, len(near), form and uses[form]]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row.insert(1, root)
    return {word: tuple(row) for word, row in rows.items()}


def grouped(spark, texts, **how):
    documents = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "word long, text string")
    return {r[0]: tuple(r[1:]) for r in spelling.spelling_variants(documents, **how).collect()}


def test_groups_equal_a_comparison_of_all_words(spark):
    pick = random.Random(3)
    texts = [None, "", "12 -", "ÀÉ Àé àé×÷ ÀÉ"]
    frequent = ["banana", "bananas", "Éclair", "éclair", "aaaa", "aaaaa", "mississippi"]
    for _ in range(300):
        word = pick.choice(frequent)
        for _ in range(pick.choice([0, 0, 0, 0, 1, 1, 2])):
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "x", "é", word[at] * 2]) + word[at + 1:]
        texts.append(" ".join([word] * pick.choice([1, 1, 2, 40])))
    texts.append("chained " * 5000 + "chaine " * 400 + "chaines " * 30 + "chainesy " * 2)
    found = grouped(spark, texts, min_length=4, ratio=5)
    assert found == brute_force(texts, 4, 5)
    assert found["chainesy"][1] == "chained" != found["chainesy"][0]


def test_very_long_words_and_no_words(spark):
    long = "abcdefghij" * 300
    found = grouped(spark, [f"{long} " * 20, f"{long[:1500]}{long[1501:]} " * 2])
    assert found[long[:1500] + long[1501:]] == (long, long, 2, 1, 20)
    assert grouped(spark, ["1 2", None]) == {}


@pytest.mark.parametrize("at_once", [1 << 21, 8])
def test_neighbours_are_all_strings_one_edit_away(monkeypatch, at_once):
    monkeypatch.setattr(spelling, "HASHES_AT_ONCE", at_once)
    reduced = lambda text: spelling.reduced_hashes(pa.array([text]))[0]
    word, letters = "abca", "abcdefgh"  # eight letters with different symbols
    edits = {word[:i] + x + word[i:] for i in range(5) for x in letters}
    edits |= {word[:i] + x + word[i + 1:] for i in range(4) for x in ["", *letters]}
    (_, symbols), = spelling._by_length(pa.array([word]))
    found = np.concatenate([keys.ravel() for keys in spelling.neighbours(symbols)])
    assert set(found) == {reduced(edit) for edit in edits}
