"""Benchmark hits against a plain search for every window."""

import random
import re

import pytest

from opslens.llm import decontamination as dc


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, benchmark, length):
    found = {}
    for doc, text in documents:
        own, hits, items = words(text), set(), set()
        for item, passage in benchmark:
            theirs = words(passage)
            size = min(length, len(theirs))
            for window in {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else ():
                for at in range(len(own) - size + 1):
                    if tuple(own[at:at + size]) == window:
                        hits.update(range(at, at + size))
                        items.add(str(item))
        found[doc] = (len(own), sorted(hits), sorted(items))
    return found


@pytest.mark.parametrize("block", [2_000_000, 15])
def test_hits_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(dc, "BLOCK_WINDOWS", block)
    pick = random.Random(5)
    vocabulary = ["Alpha", "beta", "é", "Élan", "x1", "9", "gamma", "DELTA"]
    text = lambda n: pick.choice([" ", ", ", "_"]).join(pick.choices(vocabulary, k=n))
    benchmark = [(i, text(n)) for i, n in enumerate([3, 5, 5, 6, 9, 12, 2])] + [(20, None), (21, "..."), (2, text(7))]
    documents = [(i, text(pick.randrange(1, 60))) for i in range(60)] + [(90, None), (91, ""), (92, "!?")]
    documents += [(93 + i, f"{text(4)} {benchmark[i][1]}\n{text(3)}") for i in range(7)]
    frames = (spark.createDataFrame(documents, "doc_id long, text string").withColumn("hits", dc.F.lit("other")),
              spark.createDataFrame(benchmark, "item_id long, text string"))
    found = {r.doc_id: (r.overlap.n_words, r.overlap.hits, r.overlap["items"])
             for r in dc.with_benchmark_hits(*frames, length=5).collect()}
    assert found == brute_force(documents, benchmark, 5)
    kept = {r.doc_id for r in dc.without_benchmark(*frames, length=5).collect()}
    assert kept == {doc for doc, (_, hits, _) in found.items() if not hits}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert dc.with_benchmark_hits(documents, nothing).first().overlap.hits == []
    assert dc.with_benchmark_hits(documents.limit(0), nothing).count() == 0
