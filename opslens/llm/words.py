"""Words of whole texts as 64-bit hashes, computed on Arrow string buffers with numpy.

Texts stay UTF-8 bytes from Spark to numpy: no Python string is made per text
or word.  A word is a longest run of bytes of one class; A-Z counts as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about max_bytes (one row at least).

    Yields (first row, end row, the texts' bytes joined, each text's start in
    them and the end of the last).  A null text is empty.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    """The first powers of the hash base, modulo 2**64."""
    steps = np.full(max(count, 1), _BASE)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Words:
    """Words of a slice of texts: hashes, byte ranges, and each text's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_class: np.ndarray):
        inside = word_class[data]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        starts_of_texts = offsets[:-1][offsets[:-1] < len(data)]
        before[starts_of_texts] = False
        self.starts = np.flatnonzero(inside & ~before)
        kept = np.flatnonzero(inside)
        first = np.searchsorted(kept, self.starts)
        lengths = np.diff(first, append=len(kept))
        self.ends = self.starts + lengths
        if len(kept):
            place = np.arange(len(kept)) - np.repeat(first, lengths)
            codes = _BYTE_CODES[data[kept]] * powers(int(lengths.max()))[place]
            self.hashes = mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64))
        else:
            self.hashes = np.zeros(0, np.uint64)
        self.offsets = np.searchsorted(self.starts, offsets)

    def runs(self, length: int) -> np.ndarray:
        """Hash of the length words from each word on; runs may cross into the next text."""
        count = max(len(self.hashes) - length + 1, 0)
        total = np.full(count, length, np.uint64)
        for place, power in enumerate(powers(length + 1)[1:]):
            total += self.hashes[place:place + count] * power
        return mix(total)
