"""BPE encoding that encodes passages shared by many documents once, and decoding.

A rolling hash over the last characters cuts texts into chunks where the
content says so, hence shared passages give equal chunks wherever they stand.
Each worker remembers what the inside of a chunk encodes to.  A cut may fall
inside a word, so the words on both sides of a join are put together and
encoded again, from the last blank before it to the first blank after it:
there both encodings agree, because tokens never cross a blank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.tokenization import TEXTS_AT_ONCE, Encoder, encoder

WINDOW = 16
CUT_BITS = 9
KNOWN_CHUNKS = 10_000
_STEP = np.uint32(0x9E3779B1)
FIRST_BLANK = re.compile(r"(?<=\S) (?=\S)")


def chunks(text: str) -> list[str]:
    """Cut a text after each place where the rolling hash of WINDOW characters has CUT_BITS zeros."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) < 2 * WINDOW:
        return [text]
    rolling, width = codes * _STEP, 1
    while width < WINDOW:  # the hash of twice the characters from two hashes side by side
        rolling = rolling[:-width] * _STEP + (rolling[width:] ^ (rolling[width:] >> np.uint32(15)))
        width *= 2
    cuts = np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + WINDOW
    return [text[a:b] for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(text)]) if a < b]


class ChunkEncoder:
    """Encodes whole texts chunk by chunk for a tokenizer that drops white space."""

    def __init__(self, pieces: Encoder):
        self.pieces = pieces
        self.known: dict[str, tuple[str, bytes, str] | None] = {}

    @staticmethod
    def ends(chunk: str) -> tuple[str, str, str] | None:
        """Cut a chunk at its first and last blank between words: head, inside, tail; None without two."""
        first = FIRST_BLANK.search(chunk)
        last = chunk.rfind(" ", first.end() if first else len(chunk))
        while last > 0 and (chunk[last - 1].isspace() or chunk[last + 1:last + 2].isspace() or last + 1 == len(chunk)):
            last = chunk.rfind(" ", first.end(), last)
        return (chunk[:first.start()], chunk[first.end():last], chunk[last + 1:]) if last > 0 else None

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text, as little-endian unsigned 32-bit integers."""
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        cut = [chunks(text) for text in texts]
        new = {chunk: self.ends(chunk) for own in cut for chunk in own if chunk not in self.known}
        inside = [parts[1] for parts in new.values() if parts]
        encoded = iter(self.pieces.encode(inside))
        self.known.update((chunk, (parts[0], next(encoded), parts[2]) if parts else None) for chunk, parts in new.items())
        plans, joins = [], []
        for own in cut:
            plan, open_end = [], ""
            for chunk in own:
                known = self.known[chunk]
                if known is None:
                    open_end += chunk
                else:
                    joins.append(open_end + known[0])
                    plan.append(known[1])
                    open_end = known[2]
            joins.append(open_end)
            plans.append(plan)
        repaired = iter(self.pieces.encode(joins))
        found = []
        for plan in plans:
            parts = [next(repaired)]
            for ids in plan:
                parts += [ids, next(repaired)]
            found.append(b"".join(parts))
        return found


def _encode(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunked, tokenizer = ChunkEncoder(encoder(definition, False)), encoder(definition, False).tokenizer
        words = None
        if tokenizer.decoder is None:  # such tokenizers join their tokens with blanks
            words = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = chunked.encode([text or "" for text in part.column("text").to_pylist()])
                numbers = (np.frombuffer(own, "<u4").tolist() for own in ids)
                decoded = [" ".join([words[i] for i in own]) if words else
                           tokenizer.decode(own, skip_special_tokens=False) for own in numbers]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"])
    return run


def encode_and_decode(documents: DataFrame, definition: str) -> DataFrame:
    """The ids of each document's text, and the text that they decode to.

    Takes doc_id and text, and the JSON of a tokenizer that drops white space.
    Returns one row for each: doc_id, ids (little-endian unsigned 32-bit
    integers in one binary value) and decoded.  Null and empty texts have no ids.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encode(definition), "doc_id long, ids binary, decoded string")
