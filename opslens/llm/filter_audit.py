"""How text filters overlap, and what each removes in every possible order.

With five filters there are 32 subsets to switch on.  Each document becomes a
word of 32 bits, one for each subset that it survives.  Adding up such words
bit by bit counts the survivors of every subset at once, and every question
about an order of filters is a difference of two such counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.llm.storage import stored

FILTERS = "ABCDE"
SUBSETS = np.arange(1 << len(FILTERS), dtype=np.uint32)
#: For each set of failed filters, the word of subsets that hold none of them.
SURVIVES = np.array([sum(1 << int(s) for s in SUBSETS if not s & failed) for failed in SUBSETS], np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many 32-bit words have each bit set, by carry-save addition.

    Three words of one weight become their sum, of the same weight, and their
    carry, of twice the weight, until two are left of each weight.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [np.zeros(0, np.uint32)]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            either = a ^ b
            carries.append((a & b) | (either & c))
            words = np.concatenate([either ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        words = SURVIVES[batch.column("failed").to_numpy()]
        labels = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("good", "toxic")]
        parts = batch.column("part").dictionary_encode()
        own = parts.indices.to_numpy()
        order = np.argsort(own, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
            counts = [positional_counts(words[rows[chosen[rows]]]) for chosen in (np.ones(len(words), bool), *labels)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([parts.dictionary[int(own[rows[0]])].as_py()] * len(SUBSETS), pa.string()),
                 pa.array(SUBSETS.astype(np.int32)), *map(pa.array, counts)], ["part", "subset", "kept", "good", "toxic"])


def failed_filters(documents: DataFrame) -> DataFrame:
    """The filters that each document fails: doc_id, part (its lang) and failed, one bit for each of A to E.

    A: under 100 words.  B: under 80 % of its words are distinct.  C: over 10 % of
    its characters are A-Z.  D: it holds one of # $ % & * |.  E: a document with a
    smaller doc_id has the same text.  Words are runs without white space.  A null
    text is empty, a null lang the empty string.  Texts are compared by SHA-256.
    A row without a doc_id neither fails E nor makes others fail it.
    """
    text = F.coalesce("text", F.lit(""))
    cut = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                           F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    count = F.size("words")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    own = [count < 100, 100 * F.size(F.array_distinct("words")) < 80 * count, 100 * capitals > 10 * F.length("text"),
           F.col("text").rlike(r"[#$%&*|]")]
    bits = sum((F.when(fails, 1 << place).otherwise(0) for place, fails in enumerate(own)), F.lit(0))
    facts = stored(cut.select("doc_id", "part", bits.alias("own"), F.unhex(F.sha2("text", 256)).alias("digest")), "filter-facts")
    first = facts.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    found = facts.join(first.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left")
    again = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return found.select("doc_id", "part", (F.col("own") + F.when(again, 16).otherwise(0)).alias("failed"))


def subset_survivors(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that survive each subset of the filters: part, subset (as bits), kept, good and toxic.

    good and toxic count those with quality = 1 and toxic = 1 in labels; a
    document without labels is neither, and one with several has any of them.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    no = F.lit(False)
    return (failed.join(known, "doc_id", "left")
            .select("part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
            .mapInArrow(_survivors, "part string, subset int, kept long, good long, toxic long")
            .groupBy("part", "subset").agg(*[F.sum(name).alias(name) for name in ("kept", "good", "toxic")]))


def order_effects(survivors: DataFrame) -> DataFrame:
    """What every filter removes at its step of every order of the filters, for each part.

    Takes subset_survivors.  Returns part, filter_order, step, kept (after the
    step), removed, redundant (failing the filter but removed earlier), unique_fails
    (failing no other filter), good_lost, toxic_lost, and shapley: what the filter
    removes, summed over all orders.
    """
    each = [F.array_sort(F.collect_list(F.struct("subset", name)))[name].alias(name) for name in ("kept", "good", "toxic")]
    table = survivors.groupBy("part").agg(*each)  # 32 numbers for each part
    everything = len(SUBSETS) - 1

    def lost(name: str, before: Column | int, bit: Column | int) -> Column:
        return F.get(name, F.lit(before) if isinstance(before, int) else before) - F.get(
            name, F.lit(before + bit) if isinstance(before, int) else before + bit)

    def shapley(bit: int) -> Column:
        others = [int(s) for s in SUBSETS if not s & bit]
        weight = lambda s: factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count())
        return sum((weight(s) * lost("kept", s, bit) for s in others[1:]), weight(0) * lost("kept", 0, bit))

    bits = [1 << place for place in range(len(FILTERS))]
    table = table.select("*", F.array(*map(shapley, bits)).alias("shares"),
                         F.array(*[lost("kept", everything - bit, bit) for bit in bits]).alias("alone"))
    steps = [F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(place + 1).alias("step"),
                      F.lit(FILTERS.index(order[place])).alias("filter"),
                      F.lit(sum(1 << FILTERS.index(x) for x in order[:place])).alias("before"))
             for order in permutations(FILTERS) for place in range(len(FILTERS))]
    at = table.select("*", F.inline(F.array(*steps))).withColumn("bit", F.expr("shiftleft(1, filter)"))
    removed = lost("kept", F.col("before"), F.col("bit"))
    return at.select(
        "part", "filter_order", "step", F.get("kept", F.col("before") + F.col("bit")).alias("kept"),
        removed.alias("removed"), (lost("kept", F.lit(0), F.col("bit")) - removed).alias("redundant"),
        F.get("alone", "filter").alias("unique_fails"), lost("good", F.col("before"), F.col("bit")).alias("good_lost"),
        lost("toxic", F.col("before"), F.col("bit")).alias("toxic_lost"), F.get("shares", "filter").alias("shapley"))


def filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """order_effects of the five filters on documents (doc_id, text, lang) with labels (doc_id, quality, toxic).

    No documents give no parts and no rows.
    """
    return order_effects(subset_survivors(failed_filters(documents), labels))
