"""Near-duplicate documents by circulant MinHash with exact verification.

A document's set holds its distinct shingles of five words.  Documents whose
sets have a Jaccard similarity of at least ``percent`` / 100 are linked, and
every document gets the smallest doc_id that links reach.

1. Each whole text becomes a short sketch: the size of its set, a 128-bit
   identity of the set, and band keys of its MinHash signature.  All signature
   coordinates come from two permutations: one places a shingle, the other,
   shifted by one position for each coordinate, ranks it.
2. Documents with equal sets collapse into the one with the smallest id.
3. Representatives that share a band key are chained; a chain's length follows
   its members, never their pairs.  Chained documents form a family.
4. Boilerplate can chain unlike texts into huge families.  A family of more than
   one block is therefore chained anew by its members' rarest shingles: two sets
   that are similar enough always share one of those, so no link is lost.
5. Full sets are compared exactly, in blocks of bounded size that each hold the
   family's first document too.  Only documents that end up without a connection
   to it are compared with the family's other blocks.
6. A block reports a spanning forest of the links it confirms; connected forests
   give the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.components import connected_components
from opslens.llm.storage import sent_if_short, stored
from opslens.llm.words import NOT_SPACE, Words, mix, powers, text_slices

SHINGLE_WORDS = 5
UNIVERSE = 1 << 20
COORDINATES = 256
BANDS = 48
BAND_ROWS = 7
BLOCK_DOCUMENTS = 512
CHAINED_KEYS = 1 << 22


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle places, ranks seen from each place at every shift, and the bands' coordinates."""
    random = np.random.default_rng(7)
    places = random.permutation(UNIVERSE).astype(np.uint32)
    ranks = random.permutation(UNIVERSE).astype(np.uint32)
    circle = np.concatenate([ranks, ranks[:COORDINATES - 1]])
    bands = np.stack([random.choice(COORDINATES, BAND_ROWS, replace=False) for _ in range(BANDS)])
    return places, np.lib.stride_tricks.sliding_window_view(circle, COORDINATES), bands


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature of a set of 64-bit shingle hashes."""
    places, ranks, _ = _permutations()
    at = places[shingles & np.uint64(UNIVERSE - 1)]
    lowest = np.full(COORDINATES, UNIVERSE, np.uint32)
    for start in range(0, len(at), 2048):
        np.minimum(lowest, ranks[at[start:start + 2048]].min(axis=0), out=lowest)
    return lowest


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = _permutations()[2]
    keys = np.zeros((len(signatures), BANDS), np.uint64)
    for row, power in enumerate(powers(BAND_ROWS + 1)[1:]):
        keys += (signatures[:, bands[:, row]].astype(np.uint64) + np.uint64(1)) * power
    return mix(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def shingle_sets(column: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words make one shingle."""
    for _, _, data, offsets in text_slices(column):
        words = Words(data, offsets, NOT_SPACE)
        runs = words.runs(length)
        short = {n: words.runs(n) for n in range(1, length)}
        for start, end in zip(words.offsets[:-1], words.offsets[1:]):
            count = end - start
            if count >= length:
                yield np.unique(runs[start:end - length + 1])
            else:
                yield short[count][start:start + 1] if count else np.zeros(0, np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, mixed, signatures = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            sums.append(shingles.sum(dtype=np.uint64))
            mixed.append(mix(shingles + np.uint64(1)).sum(dtype=np.uint64))
            signatures.append(signature(shingles))
        if sizes:
            keys = band_keys(np.stack(signatures)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(np.array(sums, np.uint64).view(np.int64)),
                pa.array(np.array(mixed, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel()),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _key_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and their keys, one element for each key, in runs of bounded size."""
    documents, keys, size = [], [], 0
    for batch in batches:
        lists = batch.column("keys")
        documents.append(np.repeat(batch.column("doc_id").to_numpy(), lists.value_lengths().to_numpy()))
        keys.append(lists.flatten().to_numpy())
        size += len(keys[-1])
        if size >= CHAINED_KEYS:
            yield np.concatenate(documents), np.concatenate(keys)
            documents, keys, size = [], [], 0
    if size:
        yield np.concatenate(documents), np.concatenate(keys)


def _own_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain documents of this partition that share a key; pass on one row for each key.

    A key shared by many documents therefore reaches the shuffle a few times
    from each partition, not once for each document.
    """
    for documents, keys in _key_runs(batches):
        order = np.argsort(keys, kind="stable")
        documents, keys = documents[order], keys[order]
        again = np.zeros(len(keys), bool)
        again[1:] = keys[1:] == keys[:-1]
        links = np.unique(np.stack([documents[again], documents[np.flatnonzero(again) - 1]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([keys[~again], links[:, 0]])),
             pa.array(np.concatenate([documents[~again], links[:, 0]])),
             pa.array(np.concatenate([np.zeros((~again).sum(), np.int64), links[:, 1]]),
                      mask=np.arange((~again).sum() + len(links)) < (~again).sum())],
            ["key", "a", "b"])


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours with equal keys in rows sorted by key; ready links pass."""
    last_key, last = None, None
    for batch in batches:
        ready = batch.column("b").is_valid().to_numpy(zero_copy_only=False)
        a, b = batch.column("a").to_numpy(), batch.column("b").fill_null(0).to_numpy()
        keys, open_ends = batch.column("key").to_numpy()[~ready], a[~ready]
        if last_key is not None:
            keys, open_ends = np.append(last_key, keys), np.append(last, open_ends)
        if len(keys):
            last_key, last = keys[-1], open_ends[-1]
        same = np.flatnonzero(keys[1:] == keys[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([a[ready], open_ends[same + 1]])),
             pa.array(np.concatenate([b[ready], open_ends[same]]))], ["a", "b"])


def _member_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles.tobytes() for shingles in shingle_sets(batch.column("text"))]
        columns = [batch.column(name) for name in ("doc_id", "family", "block", "blocks")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sets, pa.binary())],
                                         ["doc_id", "family", "block", "blocks", "shingles"])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of a bounded list of shingle sets."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, feature, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    number = np.cumsum(shared) - 1
    owners, feature = owners[shared[feature]], number[feature[shared[feature]]]
    order = np.argsort(feature, kind="stable")
    owners, feature = owners[order], feature[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(shared.sum()), width):
        start, end = np.searchsorted(feature, [first, first + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owners[start:end], feature[start:end] - first] = 1
        total += present @ present.T
    return total.astype(np.int64)


def confirmed_links(documents: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs whose sets are similar enough."""
    sizes = np.array([len(s) for s in sets])
    common = common_shingles(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    todo, forest = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        queue = [root] if todo[root] else []
        todo[root] = False
        while queue:
            at = queue.pop()
            found = np.flatnonzero(linked[at] & todo)
            todo[found] = False
            forest += [(documents[x], documents[at]) for x in found]
            queue += found.tolist()
    return forest


def _verify(percent: int):
    def verify(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        return pd.DataFrame(confirmed_links(group["doc_id"].to_numpy(), sets, percent),
                            columns=["a", "b"], dtype="int64")
    return verify


def _frequent_shingles(family: pd.DataFrame) -> pd.DataFrame:
    """Shingles that at least one in 32 of these sets holds, rarest first."""
    found, uses = np.unique(np.concatenate([np.frombuffer(s, np.uint64) for s in family["shingles"]]), return_counts=True)
    frequent = uses * 32 > len(family)
    ordered = found[frequent][np.argsort(uses[frequent], kind="stable")]
    return family[["family", "blocks"]].head(1).assign(frequent=[ordered.tobytes()])


def rarest(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a sorted set of which any set similar enough must share one.

    Similar sets have at least percent / 100 of either set in common.  Leaving
    out one shingle fewer than that, in an order that is the same for both,
    leaves a common one.  The order only decides how many unlike sets meet.
    """
    count = len(shingles) * (100 - percent) // 100 + 1
    if not len(frequent):
        return shingles[:count]
    by_hash = np.argsort(frequent)
    at = by_hash[np.minimum(np.searchsorted(frequent, shingles, sorter=by_hash), len(frequent) - 1)]
    place = np.where(frequent[at] == shingles, at, -1)
    return shingles[np.argsort(place, kind="stable")[:count]]


def _rarest_keys(percent: int):
    def keys(group: tuple, members: pd.DataFrame, frequent: pd.DataFrame) -> pd.DataFrame:
        family = mix(np.array(group[:1], np.int64).view(np.uint64))
        known = np.frombuffer(b"".join(frequent["frequent"]), np.uint64)
        return pd.DataFrame({"doc_id": members["doc_id"], "keys": [
            mix(rarest(np.frombuffer(s, np.uint64), known, percent) ^ family).view(np.int64)
            for s in members["shingles"]]})
    return keys


def _families(keys: DataFrame) -> DataFrame:
    """Documents (node) chained by shared keys, with the smallest doc_id of their family (component)."""
    links = (keys.mapInArrow(_own_chains, "key long, a long, b long")
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(_chains, "a long, b long").where("a <> b").distinct())
    return connected_components(links)


def _blocks(families: DataFrame) -> DataFrame:
    """Members of families (doc_id, family), dealt into blocks of bounded size."""
    sizes = families.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    return stored(families.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")), "members")


def _sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The full shingle sets of these members."""
    return texts.join(sent_if_short(members), "doc_id").select("doc_id", "family", "block", "blocks", "text").mapInArrow(
        _member_sets, "doc_id long, family long, block int, blocks int, shingles binary")


def _split(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Members of large families in smaller ones, which still hold all their links."""
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    frequent = (_sets(texts, members.where("block = 0")).groupBy("family")
                .applyInPandas(_frequent_shingles, "family long, blocks int, frequent binary").withColumn("block", every))
    keys = (_sets(texts, members).groupBy("family", "block").cogroup(frequent.groupBy("family", "block"))
            .applyInPandas(_rarest_keys(percent), "doc_id long, keys array<long>"))
    return _blocks(_families(keys))


def _components(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Components of the members over links that full sets confirm: node and component."""
    number = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = F.when(F.col("doc_id") == F.col("family"), number).otherwise(F.array("block"))
    links = (_sets(texts, members).withColumn("block", F.explode(first)).groupBy("family", "block")
             .applyInPandas(_verify(percent), "a long, b long"))
    components = stored(connected_components(links), "components")
    large = members.where("blocks > 1")
    apart = stored(large.join(components, large["doc_id"] == components["node"], "left")
                   .where("component is null or component <> family").select("doc_id", "family"), "apart")
    if apart.isEmpty():
        return components
    parts = apart.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("parts"))
    dealt = apart.select("doc_id", F.lit(True).alias("apart")).distinct()
    sets = _sets(texts, stored(large.join(parts.select("family"), "family", "left_semi"), "compared"))
    sets = sets.join(parts, "family").join(dealt, "doc_id", "left")
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")).cast("int")
    to_parts = sets.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    to_blocks = sets.where("apart").withColumns({"part": own, "block": F.explode(number)})
    more = (to_parts.unionByName(to_blocks).groupBy("family", "part", "block")
            .applyInPandas(_verify(percent), "a long, b long"))
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.union(more))


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Near-duplicate component of every document.

    Takes doc_id and text (other columns are ignored) and returns one row for
    each: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, itself included) and kept (doc_id = component_id).  Null, empty and
    blank texts have no shingles and no links.  Rows with a null doc_id are
    left out; rows that repeat a doc_id are separate rows, but a text linked to
    one of them is linked to all.  A very long text costs one task eight bytes
    for each of its words.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    identity = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*identity).agg(F.min("doc_id").alias("first_id"))
    first = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = _blocks(_families(first.select("doc_id", F.col("bands").alias("keys"))))
    large = members.where("blocks > 1")
    if not large.isEmpty():
        members = members.where("blocks = 1").union(_split(texts, stored(large, "large-families"), percent))
    components = _components(texts, stored(members, "members"), percent)
    answer = classes.join(components, classes["first_id"] == components["node"], "left").select(
        *identity, F.coalesce("component", "first_id").alias("component_id"))
    return sketches.join(answer, identity, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))


def without_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without those that a near duplicate with a smaller doc_id stands for; all columns stay."""
    gone = stored(near_duplicates(documents, percent).where("not kept").select("doc_id").distinct(), "near-duplicates")
    return documents.join(sent_if_short(gone), "doc_id", "left_anti").select(documents.columns)
