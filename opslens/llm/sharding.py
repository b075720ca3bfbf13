"""Shards of nearly equal size for groups that must stay together, by Karmarkar-Karp differencing.

Each group starts as a partial partition: its size in one bin, nothing in the
others.  The two partial partitions with the largest spread are combined again
and again, the fullest bin of one with the emptiest of the other, until one is
left.  On large inputs many tasks each combine their own groups first; what
they return are partial partitions again, which the next level combines.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.llm.ranges import range_bounds, range_number
from opslens.llm.storage import stored

AT_ONCE = 20_000
SLOT_ROWS = 1_000_000


def differencing(partials: np.ndarray) -> np.ndarray:
    """Combine partial partitions (one row each, one column for each bin).

    Returns for each of their bins the bin of the whole partition it joins.
    """
    count, bins = partials.shape
    sums = list(partials - partials.min(axis=1, keepdims=True))
    heap = [(-int(own.max()), number) for number, own in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        full, empty = np.argsort(-sums[a], kind="stable"), np.argsort(sums[b], kind="stable")
        merged = sums[a][full] + sums[b][empty]
        merged -= merged.min()
        sums[a] = sums[b] = None
        heapq.heappush(heap, (-int(merged.max()), len(sums)))
        merges.append((a, b, full, empty))
        sums.append(merged)
    joins = np.zeros((len(sums), bins), np.int64)
    joins[-1] = np.arange(bins)
    for number, (a, b, full, empty) in zip(range(len(sums) - 1, count - 1, -1), reversed(merges)):
        joins[a, full] = joins[number]
        joins[b, empty] = joins[number]
    return joins[:count]


def _combine(shards: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")  # ties then fall alike in every run
        joins = differencing(np.stack(rows["sums"].to_numpy()).astype(np.int64))
        return pd.DataFrame({"id": rows["id"], "batch": rows["batch"], "joins": list(joins)})
    return run


def _as_partials(groups: DataFrame, shards: int) -> DataFrame:
    nothing = F.array_repeat(F.lit(0).cast("long"), shards - 1)
    return groups.select(F.col("group").alias("id"), F.concat(F.array("bytes"), nothing).alias("sums"))


def balanced_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Assign whole groups (group string, bytes long) to shards: group and shard."""
    partials, levels = _as_partials(groups, shards), []
    while True:
        count = partials.count()
        batches = -(-count // AT_ONCE)
        placed = stored(partials.withColumn(
            "batch", F.concat(F.lit(f"{len(levels)}:"), F.pmod(F.xxhash64("id"), F.lit(max(batches, 1)))))
            .groupBy("batch").applyInPandas(_combine(shards), "id string, batch string, joins array<int>"), "placed")
        levels.append(placed)
        if batches <= 1:
            break
        bins = partials.join(placed, "id").select("batch", F.posexplode(F.arrays_zip("sums", "joins")))
        sums = bins.groupBy("batch", F.col("col.joins").alias("bin")).agg(F.sum("col.sums").alias("bytes"))
        partials = stored(sums.groupBy(F.col("batch").alias("id")).agg(F.transform(
            F.array_sort(F.collect_list(F.struct("bin", "bytes"))), lambda x: x["bytes"]).alias("sums")), "partials")
    found = levels[0].select(F.col("id").alias("group"), "batch", F.col("joins")[0].alias("shard"))
    for level in levels[1:]:
        above = level.select(F.col("id").alias("batch"), F.col("batch").alias("next"), "joins")
        found = found.join(above, "batch").select("group", F.col("next").alias("batch"),
                                                  F.get("joins", F.col("shard")).alias("shard"))
    return found.select("group", "shard")


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into a shard so that the shards' bytes are nearly equal.

    Takes doc_id and text and returns one row for each: doc_id, size (UTF-8
    bytes of the text and 1), text_crc32, shard, and slot (its place in the
    shard by doc_id, from 0 without gaps).  Documents with equal texts share a
    shard; a null text counts as empty.  Rows without a doc_id are left out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("group")), "sizes")
    found = balanced_shards(rows.groupBy("group").agg(F.sum("size").alias("bytes")), shards)
    placed = stored(rows.join(found, "group").drop("group"), "sharded")
    bounds = range_bounds(placed, "doc_id", -(-placed.count() // SLOT_ROWS))
    placed = placed.withColumn("part", range_number("doc_id", bounds))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = counts.select("shard", "part", (F.sum("rows").over(
        Window.partitionBy("shard").orderBy("part")) - F.col("rows")).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return placed.join(F.broadcast(before), ["shard", "part"]).select(  # one row for up to a million
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + place - 1).alias("slot"))
