"""Compact token files: a corpus as Huffman-coded token ids in document order.

A token file is a folder with two tables.  ``codebook`` holds the bits of each
id's canonical code.  ``blocks`` holds runs of whole documents in ascending
doc_id order; each block is decoded on its own, from bit offsets kept for
every 256th id, so that many stretches decode at once.  Both are Parquet, so
Spark's commit protocol and any file system it knows apply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opslens.llm.byte_level import TEXTS_AT_ONCE, byte_level_encoder
from opslens.llm.huffman import CHECKPOINT, Code, code_lengths
from opslens.llm.ranges import range_bounds
from opslens.llm.storage import stored
from opslens.llm.tokenization import encoder

BLOCK_TOKENS = 1 << 20
PART_TOKENS = 1 << 22
BLOCKS = ("part int, block int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<int>, "
          "payload_ends array<int>, checkpoints array<long>, payload binary")


def _tokens(definition: str, keeps_blanks: bool, end_id: int):
    ending = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_level_encoder(definition) if keeps_blanks else encoder(definition, False)
        kind = "<u2" if own.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [np.frombuffer(found + ending, "<u4") for found in own.encode(texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([x.astype(kind).tobytes() for x in ids], pa.binary()),
                     pa.array([len(x) for x in ids], pa.int32())], ["doc_id", "ids", "n_tokens"])
    return run


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(ids, f"<u{len(ids) // n}") for ids, n in
            zip(batch.column("ids").to_pylist(), batch.column("n_tokens").to_pylist())]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        if len(batch):
            found = np.bincount(np.concatenate(_ids(batch)), minlength=len(total))
            found[:len(total)] += total
            total = found
    present = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(total[present])], ["token", "uses"])


def _code(lengths: np.ndarray, bounds: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            coded = [code.encode(ids) for ids in _ids(batch)]
            parts = np.searchsorted(bounds, batch.column("doc_id").to_numpy(), "left").astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts), batch.column("doc_id"), batch.column("n_tokens"),
                 pa.array([payload for payload, _ in coded], pa.binary()),
                 pa.array([starts.tobytes() for _, starts in coded], pa.binary())],
                ["part", "doc_id", "n_tokens", "payload", "starts"])
    return run


class _BlockWriter:
    """Gathers documents of one part until a block is full."""

    def __init__(self):
        self.part, self.block, self.before, self.rows = None, 0, 0, []
        self.tokens = 0

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            ids, lengths, payloads, starts = zip(*self.rows)
            ends = np.cumsum([len(p) for p in payloads])
            bits = 8 * (ends - [len(p) for p in payloads])
            offsets = np.concatenate([np.frombuffer(s, np.uint32) + b for s, b in zip(starts, bits)])
            values = [self.part, self.block, self.before, self.tokens, list(ids), list(lengths),
                      ends.tolist(), offsets.astype(np.int64), b"".join(payloads)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                     pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
            names = [column.split()[0] for column in BLOCKS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)
            self.block, self.before, self.rows, self.tokens = self.block + 1, self.before + self.tokens, [], 0

    def add(self, part: int, row: tuple) -> Iterator[pa.RecordBatch]:
        if part != self.part or self.tokens >= BLOCK_TOKENS:
            yield from self.flush()
        if part != self.part:
            self.part, self.block, self.before = part, 0, 0
        self.rows.append(row)
        self.tokens += row[1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    writer = _BlockWriter()
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("part", "doc_id", "n_tokens", "payload", "starts")]
        for part, *row in zip(*columns):
            yield from writer.add(part, tuple(row))
    yield from writer.flush()


def write_token_file(documents: DataFrame, path: str, definition: str, end_id: int,
                     keeps_blanks: bool = True) -> None:
    """Encode every whole text, end it with end_id, and write a token file to a new path.

    Takes doc_id and text; a null text is empty, rows without a doc_id have no
    place in the order and are left out, and equal doc_ids stay separate
    documents beside each other.  ``definition`` is the tokenizer's JSON.
    """
    spark = documents.sparkSession
    encoded = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = stored(encoded.mapInArrow(_tokens(definition, keeps_blanks, end_id),
                                        "doc_id long, ids binary, n_tokens int"), "tokens")
    counts = encoded.mapInArrow(_count, "token long, uses long").groupBy("token").agg(F.sum("uses").alias("uses"))
    uses = counts.toPandas()  # one row for each id of the vocabulary at most
    total = np.zeros(int(uses["token"].max()) + 1 if len(uses) else 1, np.int64)
    total[uses["token"]] = uses["uses"]
    lengths = code_lengths(total)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)],
                          "token int, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    bounds = range_bounds(encoded, "doc_id", -(-int(total.sum()) // PART_TOKENS))
    (encoded.mapInArrow(_code(lengths, bounds), "part int, doc_id long, n_tokens int, payload binary, starts binary")
     .repartition("part").sortWithinPartitions("part", "doc_id")
     .mapInArrow(_blocks, BLOCKS).write.parquet(f"{path}/blocks"))


def _read(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for block in batch.to_pylist():
                sizes = np.array(block["lengths"])
                rows = code.decode(block["payload"], np.array(block["checkpoints"]))
                first = np.cumsum(-(-sizes // CHECKPOINT)) * CHECKPOINT - -(-sizes // CHECKPOINT) * CHECKPOINT
                flat = np.ascontiguousarray(rows).ravel()
                starts = block["base"] + np.cumsum(sizes) - sizes
                for at in range(0, len(sizes), 1000):
                    here = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block["doc_ids"][here], pa.int64()), pa.array(starts[here]),
                         pa.array(sizes[here].astype(np.int64)),
                         pa.array([flat[f:f + n].astype("<u4").tobytes()
                                   for f, n in zip(first[here], sizes[here])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
    return run


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start (ids before it), n_tokens and ids.

    ids are little-endian unsigned 32-bit integers in one binary value.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas()  # bounded by the vocabulary
    lengths = np.zeros(int(book["token"].max()) + 1 if len(book) else 1, np.uint8)
    lengths[book["token"]] = book["bits"]
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    return (blocks.join(F.broadcast(before), "part")  # one row for millions of ids
            .withColumn("base", F.col("before") + F.col("start_in_part"))
            .select("base", "doc_ids", "lengths", "checkpoints", "payload")
            .mapInArrow(_read(lengths), "doc_id long, start long, n_tokens long, ids binary"))
