"""Plain spans against their definitions searched naively, and held-out accuracy of the trees.

All addresses and numbers here are made up for the tests.
"""

import re
from itertools import islice

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from opslens.llm import personal_data as pd_

DEFINITIONS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + place % 2), 10)) for place, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def naive(text):
    found = [(*m.span(), kind) for kind, pattern in DEFINITIONS.items() for m in re.finditer(pattern, text) if holds(kind, m[0])]
    return sorted(found, key=lambda x: (x[0], list(DEFINITIONS).index(x[2])))


PARTS = st.sampled_from(["a", "é", "@", ".", "-", " ", "+", "(", ")", "1", "255", "256", "4111 1111 1111 1111",
                         "+1 (555) 010-9999", "x.y@mail.example", "10.0.0.1", "00", "_", "%", "\n", "٣"])


@settings(max_examples=1500, deadline=None)
@given(st.lists(PARTS, max_size=14).map("".join))
def test_plain_spans_equal_their_definitions(text):
    assert pd_.plain_spans(text) == naive(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a.b" * 100_000 + "@", "+1" + "(" * 300_000):
        pd_.plain_spans(text)
        pd_.candidates(text)


def test_trees_on_other_examples():
    model, rows = pd_.judge(), pd_.examples(2500, 9)
    chances = model[0].predict(np.array([pd_.features(*row[:4]) for row in rows], float))
    chosen = np.array([chance >= model[1][row[3]] for chance, row in zip(chances, rows)])
    right = np.array([row[4] for row in rows]) == 1
    assert (chosen & right).sum() >= 0.97 * chosen.sum() and (chosen & right).sum() >= 0.85 * right.sum()


def test_items_that_nothing_proposes_are_misses():
    model, found = pd_.judge(), {kind: [] for kind in pd_.KINDS}
    for text, start, end, kind, real in islice(pd_.sentences(9), 2500):
        if real:
            found[kind].append((start, end, kind) in pd_.confirmed(text, pd_.plain_spans(text), model))
    assert sum(map(sum, found.values())) >= 0.85 * sum(map(len, found.values()))
    assert sum(found["email"]) >= 0.95 * len(found["email"])


def test_column(spark):
    rows = [(1, None), (2, ""), (3, "é mail x@y.example, call (555) 010-9999 now"), (4, "write to ann (at) mail (dot) org today"),
            (5, "on 2024-01-02 we met at noon. dot"), (6, "write to ann[at]mail.org today"),
            (7, "write to ann (AT) mail.org today"), (8, "we all met at noon.then we left")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: ([tuple(s) for s in r[1].plain], [tuple(s) for s in r[1].added])
             for r in frame.select("doc_id", pd_.personal_data("text")).collect()}
    assert found == {1: ([], []), 2: ([], []), 3: ([("email", 7, 18)], [("phone", 25, 39)]),
                     4: ([], [("email", 9, 32)]), 5: ([], []),
                     6: ([], [("email", 9, 24)]), 7: ([], [("email", 9, 26)]), 8: ([], [])}
