"""Canonical length-limited Huffman codes for token ids, packed and unpacked with numpy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code, 0 for symbols that never occur (package-merge)."""
    lengths = np.zeros(len(counts), np.uint8)
    symbols = np.flatnonzero(counts)
    if len(symbols) > 1 << max_bits:
        raise ValueError(f"{len(symbols)} symbols need codes longer than {max_bits} bits")
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    weights = counts[symbols].astype(np.int64)
    packages, levels = weights[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        levels.append(order < len(weights))
        even = len(merged) // 2 * 2
        packages = merged[:even:2] + merged[1:even:2]
    take = 2 * (len(symbols) - 1)
    for is_symbol in reversed(levels):
        chosen = int(is_symbol[:take].sum())
        lengths[symbols[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Code:
    """The canonical code that a list of code lengths defines."""

    def __init__(self, lengths: np.ndarray, max_bits: int = MAX_BITS):
        self.lengths = lengths.astype(np.uint64)
        self.max_bits = np.uint64(max_bits)
        order = np.lexsort([np.arange(len(lengths)), lengths])
        self.order = order[lengths[order] > 0]
        spans = np.uint64(1) << (self.max_bits - self.lengths[self.order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.order] = (np.cumsum(spans) - spans) >> (self.max_bits - self.lengths[self.order])
        self.spans = spans.astype(np.int64)
        self.table = None

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Pack ids; returns the bytes and the bit offset of every CHECKPOINT-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.uint32)
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        word = (starts >> np.uint64(5)).astype(np.int64)
        shifted = self.codes[ids] << (np.uint64(64) - bits - (starts & np.uint64(31)))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        packed = np.zeros(int(ends[-1] >> np.uint64(5)) + 2, np.uint64)
        packed[word[first]] = np.add.reduceat(shifted >> np.uint64(32), first)
        packed[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return (packed.astype(">u4").tobytes()[:int(ends[-1] + np.uint64(7)) // 8],
                starts[::CHECKPOINT].astype(np.uint32))

    def decode(self, payload: bytes, starts: np.ndarray) -> np.ndarray:
        """CHECKPOINT ids from each bit offset on, one row each; rows run on past their text's end."""
        if self.table is None:
            bits = int(self.max_bits)
            table = np.zeros(1 << bits, np.uint32)
            filled = np.repeat(self.order.astype(np.uint32) << np.uint32(5)
                               | self.lengths[self.order].astype(np.uint32), self.spans)
            table[:len(filled)] = filled
            self.table = table
        words = np.frombuffer(payload + b"\0" * (12 - len(payload) % 4), ">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at, last = starts.astype(np.uint64), np.uint64(32 * (len(pairs) - 1))
        ids = np.empty((CHECKPOINT, len(starts)), np.uint32)
        room = np.uint64(64) - self.max_bits
        for step in range(CHECKPOINT):
            peeked = (pairs[at >> np.uint64(5)] << (at & np.uint64(31))) >> room
            entry = self.table[peeked]
            ids[step] = entry >> np.uint32(5)
            at = np.minimum(at + (entry & np.uint32(31)), last)
        return ids.T
