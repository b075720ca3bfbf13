"""Anchors against a plain search, likeness against exact shares, and the order of neighbours."""

import hashlib
import random

import numpy as np

from opslens.llm import fingerprints as fp
from opslens.llm.words import mix


def plain_anchors(data):
    inner = [int(mix(np.frombuffer(data[i:i + 8], "<u8"))[0]) for i in range(len(data) - 7)]
    return [i for i in range(len(data) - 23) if min(inner[i:i + 17]) in (inner[i], inner[i + 16])]


def made_up_text(pick, words):
    return " ".join("".join(pick.choices("aeioulnrst", k=pick.randrange(2, 9))) for _ in range(words))


def test_anchors_equal_plain_search():
    pick = random.Random(1)
    for size in (0, 5, 23, 24, 25, 300):
        data = bytes(pick.choices(b"abc ", k=size))
        assert fp.anchors(np.frombuffer(data, np.uint8))[0].tolist() == plain_anchors(data)


def test_anchors_do_not_depend_on_context():
    pick = random.Random(2)
    passage = made_up_text(pick, 60)
    own = {h for h in fp.anchors(np.frombuffer(passage.encode(), np.uint8))[1].tolist()}
    other = fp.anchors(np.frombuffer((made_up_text(pick, 9) + passage + "!").encode(), np.uint8))[1].tolist()
    assert own and own <= set(other)


def test_likeness():
    pick = random.Random(3)
    a, b = made_up_text(pick, 900), made_up_text(pick, 900)
    half = a[:len(a) // 2] + b[:len(a) - len(a) // 2]
    whole, mixed, other, empty, short, same = fp.sketches([a, half, b, "", "é", a])
    assert fp.likeness(whole, same) == 1 and fp.written(whole) == fp.written(same)
    assert 0.2 < fp.likeness(whole, mixed) < 0.47 and fp.likeness(whole, other) < 0.05
    assert fp.likeness(empty, empty) == 1 and fp.likeness(empty, short) == 0 and len(short) == 1


def test_edited_texts(spark, monkeypatch):
    monkeypatch.setattr(fp, "PART_CHARACTERS", 40)
    for count in (0, 1, 2, 50):
        rows = [(7 * i % 50 - 3, None if i == 4 else f"tëxt {i}" * (i % 9), "x") for i in range(count)]
        frame = spark.createDataFrame([*rows, (None, "left out", "x")], "doc_id long, text string, part string")
        ordered, expected = [(doc, text or "") for doc, text, _ in sorted(rows, reverse=True)], {}
        for (doc, own), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
            half = len(own) // 2
            edited = own[:len(own) - half] + after[:half]
            expected[doc] = (len(own), hashlib.sha256(edited.encode()).hexdigest(), *map(fp.written, fp.sketches([own, edited])))
        assert {r[0]: tuple(r[1:5]) for r in fp.compare_with_next(frame).collect()} == expected
