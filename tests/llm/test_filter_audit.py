"""Filter orders against filters that are really applied one after the other."""

import random
import re
from itertools import permutations

import numpy as np

from opslens.llm import filter_audit as audit


def failures(documents):
    for doc_id, text, lang in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any(other is not None and doc_id is not None and other < doc_id and (theirs or "") == text
                      for other, theirs, _ in documents)
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), smaller]
        yield doc_id, lang or "", {name for name, failed in zip("ABCDE", fails) if failed}


def brute_force(documents, labels):
    found, removed_by = {}, {}
    good = {doc for doc, quality, _ in labels if quality == 1}
    toxic = {doc for doc, _, toxic in labels if toxic == 1}
    rows = list(failures(documents))
    for part in {part for _, part, _ in rows}:
        own = [(doc, fails) for doc, there, fails in rows if there == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(doc, fails) for doc, fails in left if name in fails]
                left = [row for row in left if name not in row[1]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(name in fails for _, fails in own) - len(gone),
                    sum(fails == {name} for _, fails in own), sum(doc in good for doc, _ in gone),
                    sum(doc in toxic for doc, _ in gone)]
    return {key: (*row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_orders_equal_filters_applied_in_turn(spark):
    pick = random.Random(11)
    documents = [(1, None, "en"), (2, "", None), (3, " \x0b\n", ""), (None, "", "en"), (5, "", "de"), (5, "", "de")]
    for doc_id in range(10, 120):
        size = pick.choice([20, 99, 100, 140])
        words = [pick.choice(["", "É", "A", "word"]) + str(pick.randrange(pick.choice([60, 5000]))) for _ in range(size)]
        text = pick.choice([" ", "\n", "  "]).join(words) + pick.choice(["", "", " 5 %", "|"])
        documents += [(doc_id + 1000 * copy, text, pick.choice(["en", "de", None])) for copy in range(pick.choice([1, 1, 3]))]
    labels = [(doc, pick.choice([0, 1, None]), pick.choice([0, 1])) for doc in {d for d, _, _ in documents if d} if doc % 3]
    found = audit.filter_audit(
        spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, lang string, part string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    assert rows == brute_force(documents, labels)


def test_positional_counts_equal_plain_sums():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, dtype=np.uint32)
    for size in (0, 1, 2, 3, 4, 1001):
        assert audit.positional_counts(words[:size]).tolist() == [int((words[:size] >> bit & 1).sum()) for bit in range(32)]


def test_no_documents_give_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit.filter_audit(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
