"""Shared passages against texts whose common parts are known."""

import random

from opslens.llm import shared_passages as sp


def made_up_text(pick, words):
    return " ".join("".join(pick.choices("aeioulnrstéü", k=pick.randrange(2, 9))) for _ in range(words))


def test_short_passages_of_long_texts(spark):
    pick = random.Random(4)
    passage = made_up_text(pick, 100)
    size, rows, starts = len(passage.encode()), [], {}
    for doc in range(6):
        head = made_up_text(pick, 4000 + 900 * doc) + " "
        starts[doc] = len(head.encode())
        rows.append((doc, head + passage + " " + made_up_text(pick, 5000)))
    rows += [(7, None), (8, ""), (9, "short"), (None, passage)]
    found = sp.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("end - start > 60").collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3, 4, 5]
    for r in found:
        assert abs(r.start - starts[r.doc_id]) <= 17 and abs(r.end - starts[r.doc_id] - size) <= 17
        assert r.sources[0].start == r.start and r.sources[-1].end == r.end
        longest = max(r.sources, key=lambda s: s.end - s.start)
        assert longest.doc_id == 0 and longest.place - starts[0] == longest.start - starts[r.doc_id]


def test_parts_are_equal_bytes(spark):
    pick = random.Random(6)
    parts = [made_up_text(pick, 12) for _ in range(15)]
    texts = {doc: " ".join(pick.choices(parts, k=7)) for doc in range(40)}
    found = sp.shared_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    data = {doc: text.encode() for doc, text in texts.items()}
    assert found
    for r in found:
        for s in r.sources:
            assert data[r.doc_id][s.start:s.end] == data[s.doc_id][s.place:s.place + s.end - s.start]
            assert (s.doc_id, s.place) < (r.doc_id, s.start)
