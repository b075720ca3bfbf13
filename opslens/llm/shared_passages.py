"""Passages that also stand elsewhere in a corpus, found by the places of their anchors.

Anchors are the closed syncmers of the fingerprints.  A passage gives the same
anchors wherever it stands, at most 16 bytes apart, so a shared passage of
any length is a chain of shared anchors without gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.llm.fingerprints import ANCHOR, INNER, anchors
from opslens.llm.line_dedup import later_uses
from opslens.llm.words import text_slices


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for row, end, data, offsets in text_slices(batch.column("text")):
            places, hashes = anchors(data)
            text = np.searchsorted(offsets, places, "right") - 1
            whole = places + ANCHOR <= offsets[text + 1]  # others cross into the next text
            places, hashes, text = places[whole], hashes[whole], text[whole]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[row:end][text], pa.int64()), pa.array(places - offsets[text], pa.int32()),
                pa.array(hashes.view(np.int64))], ["doc_id", "place", "window"])


def anchor_places(documents: DataFrame) -> DataFrame:
    """All anchors of all texts: doc_id, place (its first byte in the UTF-8 text) and window (its 64-bit hash).

    Rows with a null doc_id are left out.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_places, "doc_id long, place int, window long")


def shared_passages(documents: DataFrame) -> DataFrame:
    """Every passage that already stands in an earlier document, or earlier in its own.

    Returns doc_id, start and end (exclusive), and sources: its parts, each with
    start, end, and the doc_id and place of the earliest text like it.  All are
    bytes of UTF-8 texts.  Parts may overlap.  Up to 16 bytes at either end of a
    passage can be missing, and passages without a whole anchor (always under
    40 bytes) aren't found.  Each anchor is matched with its earliest use only, so
    frequent ones cost no more than others.
    """
    found = later_uses(anchor_places(documents)).select(
        "doc_id", "place", F.col("earliest.doc_id").alias("of"), F.col("earliest.place").alias("there"))
    found = found.withColumn("shift", F.col("place") - F.col("there"))
    in_order = Window.partitionBy("doc_id").orderBy("place")
    before = lambda name: F.lag(name).over(in_order)
    apart = F.coalesce(F.col("place") - before("place") > ANCHOR - INNER, F.lit(True))
    turns = apart | (F.col("of") != before("of")) | (F.col("shift") != before("shift"))
    marked = found.select("*", apart.cast("int").alias("apart"), turns.cast("int").alias("turns"))
    marked = marked.select("*", F.sum("apart").over(in_order).alias("passage"), F.sum("turns").over(in_order).alias("part"))
    parts = marked.groupBy("doc_id", "passage", "part").agg(
        F.min("place").alias("start"), (F.max("place") + ANCHOR).alias("end"), F.min("of").alias("of"), F.min("there").alias("there"))
    source = F.struct("start", "end", F.col("of").alias("doc_id"), F.col("there").alias("place"))
    return parts.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.array_sort(F.collect_list(source)).alias("sources")).drop("passage")
