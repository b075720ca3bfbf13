"""Document fingerprints from closed syncmers.

Of every 24 consecutive bytes, those whose smallest 8-byte hash stands at
either end are anchors.  Whether they are depends on these bytes alone, so
shared passages give the same anchors wherever they stand.  The fingerprint
keeps the smallest anchor hashes of a whole text: a digest to compare whole
texts by.  ``shared_passages`` matches all anchors with their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.ranges import range_bounds, range_number
from opslens.llm.words import mix, text_slices

INNER = 8
ANCHOR = 24
KEPT = 128
PART_CHARACTERS = 16_000_000
ROWS_AT_ONCE = 256
COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Closed syncmers of some bytes: where each starts, and its 64-bit hash."""
    if len(data) < ANCHOR:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inner = mix(np.ndarray(len(data) - INNER + 1, "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64))
    span = ANCHOR - INNER + 1
    lowest, width = inner, 1
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[:len(inner) - span + 1], lowest[span - width:])
    places = np.flatnonzero((inner[:len(lowest)] == lowest) | (inner[span - 1:] == lowest))
    parts = [inner[places + step] for step in range(0, ANCHOR, INNER)]
    return places, mix(parts[0] + mix(parts[1] + mix(parts[2])))


def sketches(texts: list[str]) -> Iterator[np.ndarray]:
    """The smallest distinct anchor hashes of each text, ascending; a text too short for one anchor is one itself."""
    for row, end, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        places, hashes = anchors(data)
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        first = np.searchsorted(places, offsets[:-1])
        last = np.searchsorted(places, offsets[1:] - ANCHOR, "right")
        for text, a, b, start, stop in zip(texts[row:end], first, last, offsets, offsets[1:]):
            if b > a:
                yield np.unique(hashes[a:b])[:KEPT]
            elif text:
                padded = np.zeros(-(-(stop - start) // ANCHOR) * ANCHOR, np.uint8)
                padded[:stop - start] = data[start:stop]
                yield (mix(padded.view("<u8").sum(keepdims=True) + np.uint64(stop - start)) >> np.uint64(32)).astype(np.uint32)
            else:
                yield np.zeros(0, np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common anchors among all anchors of two texts; 1 for two empty ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.union1d(a, b)[:KEPT]
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), both, assume_unique=True).sum() / len(both))


def written(sketch: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits for each hash."""
    return sketch.astype(">u4").tobytes().hex()


def compared(rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
    """Fingerprints of some texts (doc_id, text, next text), of their edited forms, and how alike they are."""
    ids, texts, following = zip(*rows)
    edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2] for text, after in zip(texts, following)]
    distinct = list(dict.fromkeys([*texts, *following, *edited]))
    own = dict(zip(distinct, sketches(distinct)))
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(text) for text in texts], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
        pa.array([written(own[text]) for text in texts]), pa.array([written(own[text]) for text in edited]),
        pa.array([likeness(own[a], own[b]) for a, b in zip(texts, edited)], pa.float64()),
        pa.array([likeness(own[a], own[b]) for a, b in zip(texts, following)], pa.float64()),
    ], [column.split()[0] for column in COMPARED.split(", ")])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the row after it; guests only end their part."""
    waiting, rows = None, []
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            for row in zip(*(part.column(name).to_pylist() for name in ("guest", "doc_id", "text"))):
                if waiting and not waiting[0]:
                    rows.append((waiting[1], waiting[2], row[2]))
                waiting = row
            if rows:
                yield compared(rows)
                rows = []


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and compare it with the next one in descending doc_id.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  The edited text is the document with its second
    half replaced by as much of the next one's start.  The first document
    follows the last.  Null texts are empty; rows without a doc_id have no
    place in the order and are left out.  Texts are shuffled once, in ranges of
    doc_id; the first text of each range also goes to the range before.
    """
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    number = range_number("doc_id", range_bounds(texts, "doc_id", -(-characters // PART_CHARACTERS)))
    heads = texts.select("doc_id", number.alias("part")).groupBy("part").agg(F.max("doc_id")).orderBy("part").collect()
    guests = documents.sparkSession.createDataFrame(  # one row for each range
        [(top, heads[(place + 1) % len(heads)][0]) for place, (_, top) in enumerate(heads)], "top long, visits int")
    rows = texts.withColumn("part", number).join(F.broadcast(guests), F.col("doc_id") == F.col("top"), "left")
    places = F.array_compact(F.array(F.struct("part", F.lit(False).alias("guest")), F.when(
        F.col("visits").isNotNull(), F.struct(F.col("visits").alias("part"), F.lit(True).alias("guest")))))
    return (rows.select("doc_id", "text", F.inline(places)).repartition("part")
            .sortWithinPartitions("part", "guest", F.desc("doc_id"))
            .mapInArrow(_pairs, COMPARED))

