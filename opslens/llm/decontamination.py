"""Benchmark passages in training documents, found by windows of words.

Every run of ``length`` words of a benchmark item is a window; an item with
fewer words is one window.  The windows' hashes go to every task, which scans
whole documents for them and confirms each hit on the words themselves.  A
benchmark with more windows than one broadcast may hold is scanned in blocks,
one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.llm.storage import stored
from opslens.llm.words import ALPHANUMERIC, Words, text_slices

WINDOW_WORDS = 10
BLOCK_WINDOWS = 2_000_000
SIEVE_BITS = 20
ITEMS_AT_ONCE = 20_000
FOUND = "n_words long, hits array<int>, items array<string>"


def window_text(data: np.ndarray, words: Words, first: int, length: int) -> bytes:
    """The lower-cased words of one window with blanks between."""
    return b" ".join(data[words.starts[i]:words.ends[i]].tobytes().lower() for i in range(first, first + length))


def benchmark_windows(items: pa.Table, length: int) -> list[tuple[int, bytes, str, int]]:
    """All windows of the items: hash, words, item id and number of words."""
    found, ids, row = [], items.column("item_id").to_pylist(), 0
    for chunk in items.column("text").chunks:
        for first_row, _, data, offsets in text_slices(chunk):
            words = Words(data, offsets, ALPHANUMERIC)
            runs = {size: words.runs(size) for size in range(1, length + 1)}
            for at, (start, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
                size = min(length, end - start)
                for first in range(start, end - size + 1) if size else ():
                    found.append((int(runs[size][first]), window_text(data, words, first, size),
                                  ids[row + first_row + at], int(size)))
        row += len(chunk)
    return found


class Windows:
    """A block of benchmark windows, ready to scan documents for."""

    def __init__(self, windows: list[tuple[int, bytes, str, int]]):
        self.items: dict[tuple[int, int], dict[bytes, set[str]]] = {}
        for key, text, item, size in windows:
            self.items.setdefault((size, key), {}).setdefault(text, set()).add(item)
        self.hashes, self.sieves = {}, {}
        for size in {size for size, _ in self.items}:
            self.hashes[size] = np.array(sorted(k for n, k in self.items if n == size), np.uint64)
            self.sieves[size] = np.zeros(1 << SIEVE_BITS, bool)
            self.sieves[size][self.hashes[size] >> np.uint64(64 - SIEVE_BITS)] = True

    def scan(self, data: np.ndarray, words: Words) -> dict[int, tuple[set[int], set[str]]]:
        """For each text with hits: the hit words, counted from the text's first, and the items."""
        found: dict[int, tuple[set[int], set[str]]] = {}
        for size, hashes in self.hashes.items():
            runs = words.runs(size)
            likely = np.flatnonzero(self.sieves[size][runs >> np.uint64(64 - SIEVE_BITS)])
            near = hashes[np.minimum(np.searchsorted(hashes, runs[likely]), len(hashes) - 1)]
            likely = likely[near == runs[likely]]
            texts = np.searchsorted(words.offsets, likely, "right") - 1
            inside = likely + size <= words.offsets[texts + 1]
            for first, text in zip(likely[inside].tolist(), texts[inside].tolist()):
                items = self.items[size, int(runs[first])].get(window_text(data, words, first, size))
                if items:
                    hits, seen = found.setdefault(text, (set(), set()))
                    place = first - int(words.offsets[text])
                    hits.update(range(place, place + size))
                    seen.update(items)
        return found


def _scanner(spark: SparkSession, block: list[tuple[int, bytes, str, int]]):
    shared = spark.sparkContext.broadcast(block)
    ready: list[Windows] = []  # filled once in each worker process

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Windows(shared.value))
        windows = ready[0]
        counts = np.zeros(len(texts), np.int64)
        hits, items = [[] for _ in texts], [[] for _ in texts]
        for row, end, data, offsets in text_slices(texts):
            words = Words(data, offsets, ALPHANUMERIC)
            counts[row:end] = np.diff(words.offsets)
            for text, (places, seen) in windows.scan(data, words).items():
                hits[row + text], items[row + text] = sorted(places), sorted(seen)
        return pa.StructArray.from_arrays(
            [pa.array(counts), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "hits", "items"])
    return scan


def _blocks(benchmark: DataFrame, length: int) -> Iterator[list[tuple[int, bytes, str, int]]]:
    """The benchmark's windows in blocks that each may be broadcast; one empty block if there are none."""
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    parts = -(-items.count() // ITEMS_AT_ONCE)
    if parts > 1:
        items = stored(items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))), "benchmark")
    block: list[tuple[int, bytes, str, int]] = []
    for part in range(parts):
        block += benchmark_windows((items.where(F.col("part") == part) if parts > 1 else items).toArrow(), length)
        while len(block) > BLOCK_WINDOWS:
            yield block[:BLOCK_WINDOWS]
            block = block[BLOCK_WINDOWS:]
    yield block


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS,
                        into: str = "overlap") -> DataFrame:
    """Add what each document's text shares with the benchmark, as a struct column.

    Its fields are n_words, hits (ascending places of the words inside
    benchmark windows) and items (ids of the items they come from, as sorted
    strings).  Words are runs of letters and digits, a-z for A-Z.  All rows and
    columns stay, but a column that had the struct's name is replaced.  Null texts
    have no words; items without an id are ignored; an empty benchmark hits
    nothing.
    """
    found = None
    for block in _blocks(benchmark, length):
        overlap = _scanner(documents.sparkSession, block)("text")
        if found is None:
            found = documents.withColumn(into, overlap)
        else:
            both = stored(found, "scanned").withColumn(into, F.struct(F.col(into).alias("old"), overlap.alias("new")))
            found = both.withColumn(into, F.struct(F.col(into)["new"]["n_words"].alias("n_words"), *[
                F.array_sort(F.array_union(F.col(into)["old"][name], F.col(into)["new"][name])).alias(name)
                for name in ("hits", "items")]))
    return found


def without_benchmark(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window with the benchmark; a document with any hit is removed whole."""
    found = with_benchmark_hits(documents, benchmark, length, into="benchmark overlap")
    return found.where(F.size(F.col("benchmark overlap")["hits"]) == 0).drop("benchmark overlap")
