"""Exact encoding for byte-level BPE tokenizers, which keep blanks, with few calls to the tokenizer.

Texts are cut where such tokenizers always cut: before a blank or a lone line
feed, and before a comma or full stop that ends a word.  New words go to the
tokenizer many at a time, and a worker remembers the words that keep coming.
Arrow cuts and joins, so Python looks up each distinct word once for many texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opslens.llm.tokenization import Encoder

# Some 100 MB in a worker, and as much again for what was known before.
KNOWN_PIECES = 500_000

WORDS_AT_ONCE = 200
TEXTS_AT_ONCE = 1024
BLANK, NOTHING = pa.scalar(" ", pa.large_string()), pa.scalar(b"", pa.large_binary())
#: How byte-level vocabularies write a blank and a line feed.
WRITTEN = {" ": "Ġ", "\n": "Ċ"}
MARK_AFTER_NO_WORD = re.compile(r"[,.](?<![^\W_].)[ \n]")


class ByteLevelEncoder(Encoder):
    """Ids of whole texts; pieces are words after a blank, "\\n" and a word, or a mark and "\\n"."""

    def __init__(self, definition: str):
        super().__init__(definition, keeps_blanks=True)
        vocabulary = self.tokenizer.get_vocab()
        self.starts = {mark: np.zeros(max(vocabulary.values()) + 1, bool) for mark in WRITTEN}
        for mark, written in WRITTEN.items():
            self.starts[mark][[i for token, i in vocabulary.items() if token[0] == written]] = True
        self.ends = {f"{mark}\n": self.marks[mark] for mark in ",."}
        self.seldom: dict[str, bytes] = {}
        self.pieces = dict(self.ends)

    @staticmethod
    def _spaced(text: str) -> str:
        """The text with a blank at every place to cut."""
        cut = text.replace("\n", " \n")
        if not MARK_AFTER_NO_WORD.search(text):
            cut = cut.replace(", ", " ,\n ").replace(". ", " .\n ")
        return cut

    def _ids(self, words: list[str], mark: str) -> dict[str, bytes]:
        """Ids of words that follow a blank or a lone line feed, with those of that mark.

        Only the first token of such a word starts with the mark, so the ids of
        many words are cut there.
        """
        groups = [words[start:start + WORDS_AT_ONCE] for start in range(0, len(words), WORDS_AT_ONCE)]
        texts, known = [mark + mark.join(group) for group in groups], {}
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            starts = (4 * np.flatnonzero(self.starts[mark][ids])).tolist()
            if len(starts) == len(group):
                data = ids.tobytes()
                known.update(zip(group, [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]))
            else:
                known.update((word, self.directly(mark + word)) for word in group)
        return known

    def _learn(self, pieces: set[str]) -> None:
        seldom = self.seldom
        again = [piece for piece in pieces if piece in seldom]
        self.pieces.update((piece, seldom[piece]) for piece in again)
        words, lines, cuts = set(), set(), []  # cuts: pieces that aren't one word after a blank
        for piece in pieces.difference(again):
            if piece.isalpha():
                words.add(piece)
                continue
            line = piece.removeprefix("\n")
            if line and not line[0].isspace() and not line[-1].isspace():
                end = line[-1] if line[-1] in ",." and line[-2:-1].isalnum() else ""
                word = line[:len(line) - len(end)]
                (words if line == piece else lines).add(word)
                if word != piece:
                    cuts.append((piece, line != piece, word, end))
        self.pieces.update(self._ids(list(words.difference(self.pieces)), " "))
        after_feed = self._ids(list(lines), "\n")
        self.pieces.update([(piece, (after_feed if feed else self.pieces)[word] + self.marks[end])
                            for piece, feed, word, end in cuts])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each whole text."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self.pieces) > KNOWN_PIECES:  # what doesn't come again before the next time is forgotten then
                self.seldom, self.pieces = self.pieces, dict(self.ends)
            own = texts[start:start + TEXTS_AT_ONCE]
            split = pc.split_pattern(pa.array(map(self._spaced, own), pa.large_string(), size=len(own)), " ")
            ends = split.offsets.to_numpy()
            firsts = split.values.take(pa.array(ends[:-1])).to_pylist()
            others = np.ones(len(split.values), bool)
            others[ends[:-1]] = False
            pieces = split.values.filter(pa.array(others)).dictionary_encode()
            every = pa.ListArray.from_arrays(pa.array([0, len(pieces.dictionary)], pa.int32()), pieces.dictionary)
            distinct = pc.binary_join(every, BLANK)[0].as_py().split(" ")  # much faster than to_pylist
            self._learn(set(distinct).difference(self.pieces))
            ids = pa.array(map(self.pieces.get, distinct), pa.large_binary(), size=len(distinct)).take(pieces.indices)
            ends = ends - np.arange(len(ends))
            rests = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids), NOTHING).to_pylist()
            for text, first, rest in zip(own, firsts, rests):  # a text without a rest, or with unknown pieces, goes whole
                yield self.directly(first) + rest if rest and first and not first[-1].isspace() else self.directly(text)


@lru_cache(maxsize=2)
def byte_level_encoder(definition: str) -> ByteLevelEncoder:
    """One encoder for each worker process and tokenizer."""
    return ByteLevelEncoder(definition)
