"""Differencing against the spread of a greedy partition, and what shards promise."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from opslens.llm import sharding


def greedy_spread(sizes, bins):
    totals = [0] * bins
    for size in sorted(sizes, reverse=True):
        totals[totals.index(min(totals))] += size
    return max(totals) - min(totals)


def test_known_partition():
    joins = sharding.differencing(np.array([[8, 0], [7, 0], [6, 0], [5, 0], [4, 0]]))
    totals = np.bincount(joins[:, 0], weights=[8, 7, 6, 5, 4])
    assert sorted(totals) == [14, 16]  # the published example of the two-way method


def test_closer_than_greedy():
    random.seed(4)
    sizes = [random.randrange(1, 10_000) for _ in range(3000)]
    joins = sharding.differencing(np.array([[size, 0, 0, 0] for size in sizes]))
    totals = np.bincount(joins[:, 0], weights=sizes)
    assert totals.max() - totals.min() <= greedy_spread(sizes, 4)
    assert all(sorted(row) == [0, 1, 2, 3] for row in joins.tolist())


# Batches of about nine groups hold single large ones, so only the largest group bounds the spread there.
@pytest.mark.parametrize("at_once, slot_rows, spread", [(20_000, 1_000_000, 60), (9, 50, 805)])
def test_documents(spark, monkeypatch, at_once, slot_rows, spread):
    monkeypatch.setattr(sharding, "AT_ONCE", at_once)
    monkeypatch.setattr(sharding, "SLOT_ROWS", slot_rows)
    pick = random.Random(2)
    texts = ["é" * pick.randrange(400) + str(i) for i in range(150)]
    rows = [(i, pick.choice(texts), "x") for i in range(300)] + [(500, None, "y"), (501, "", "z"), (502, texts[0], None)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 4).collect()
    own = {doc: text or "" for doc, text, _ in rows}
    assert sorted(r.doc_id for r in found) == sorted(own)
    slots, totals, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in found:
        data = own[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        totals[r.shard] += r["size"]
        homes[own[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())
    assert set(totals) == {0, 1, 2, 3} and max(totals.values()) - min(totals.values()) <= spread


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
