"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from opslens.llm import near_duplicates as nd
from opslens.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows, percent):
    sets = {doc: shingles(text) for doc, text in rows}
    parent = {doc: doc for doc in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in sets}


def answer(spark, rows, percent):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return {r[0]: tuple(r[1:]) for r in nd.near_duplicates(frame, percent).select(
        "doc_id", "n_shingles", "component_id", "kept").collect()}


def made_up_corpus(seed, groups=12, copies=14):
    """Invented words; each group holds edited copies of one text, so links form chains."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"),
            (7, "é ü"), (8, "É ü"), (9, "x y x y")]
    number = 10
    for _ in range(groups):
        base = pick.choices(vocabulary, k=pick.choice([5, 9, 40, 120, 400]))
        for _ in range(copies):
            words = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 3])):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            rows.append((number, pick.choice([" ", "\n"]).join(words)))
            number += 1
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("percent", [80, 85])
def test_components_equal_all_pairs(spark, percent):
    rows = made_up_corpus(percent)
    assert answer(spark, rows, percent) == brute_force(rows, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 5)
    rows = made_up_corpus(3, groups=3, copies=40)
    assert answer(spark, rows, 80) == brute_force(rows, 80)


def boilerplate_corpus(seed, count):
    """Invented texts that share 60 of 90 words; every tenth text comes with an edited copy."""
    pick = random.Random(seed)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    shared, rows = words(60), []
    for number in range(0, 2 * count, 2):
        own = shared + words(30)
        rows.append((number, " ".join(own)))
        if number % 20 == 0:
            rows.append((number + 1, " ".join(own[:-1] + words(1))))
    return rows


def test_boilerplate_makes_no_large_families(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 16)
    seen = []
    components = nd._components
    monkeypatch.setattr(nd, "_components", lambda texts, members, percent: seen.append(
        members.groupBy("family").count().agg({"count": "max"}).first()[0]) or components(texts, members, percent))
    rows = boilerplate_corpus(4, 400)
    assert answer(spark, rows, 80) == brute_force(rows, 80)
    assert seen == [2]


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_rarest_shingle(percent):
    random_sets, met = np.random.default_rng(percent), 0
    for _ in range(3000):
        base = random_sets.integers(0, 2**60, random_sets.integers(1, 60), dtype=np.uint64)
        frequent = random_sets.permutation(np.unique(base))[:random_sets.integers(0, 60)]
        one, two = (np.union1d(base[random_sets.random(len(base)) < 0.95],
                               random_sets.integers(0, 2**60, random_sets.integers(0, 4), dtype=np.uint64)) for _ in "ab")
        common = len(np.intersect1d(one, two))
        if common and 100 * common >= percent * len(np.union1d(one, two)):
            met += 1
            assert len(np.intersect1d(*(nd.rarest(s, frequent, percent) for s in (one, two))))
    assert met > 500


def test_empty_table_and_clashing_columns(spark):
    assert answer(spark, [], 80) == {}
    frame = spark.createDataFrame([(1, "a b", 5, "x"), (None, "a b", 6, "y")],
                                  "doc_id long, text string, n_shingles int, family string")
    assert [tuple(r) for r in nd.near_duplicates(frame).collect()] == [(1, 1, 1, True)]


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 200)] + [(500, 501), (7, 7)], "a long, b long")
    found = dict(tuple(r) for r in connected_components(links).select("node", "component").collect())
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
