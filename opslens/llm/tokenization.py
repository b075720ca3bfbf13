"""Exact BPE encoding of whole texts that encodes each distinct word once per worker.

Public BPE tokenizers split a text into pre-tokens and never merge across
them.  A single blank between two other characters always starts a pre-token;
so does a lone line feed, and so does a comma or full stop after a letter or
digit.  Cutting there and joining the ids of the parts therefore equals
encoding the whole text.  A text where other white space touches a blank goes
to the tokenizer whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

KNOWN_PIECES = 300_000
TEXTS_AT_ONCE = 256


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class Encoder:
    """Ids of whole texts, with a bounded memory of the pieces seen.

    ``blank`` is what a piece that follows a blank starts with: the blank, or
    nothing for tokenizers that drop white space.
    """

    def __init__(self, definition: str, keeps_blanks: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.blank = " " if keeps_blanks else ""
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.marks = {mark: self.directly(mark) for mark in ("", "\n", ",", ".")}

    def directly(self, text: str) -> bytes:
        """Encode one string with the tokenizer as it is."""
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _cut(self, piece: str) -> list[tuple[str, str, str]] | None:
        """Cut a piece into lines, each a word to encode and a mark that ends it; None if that isn't safe."""
        lines, found = piece.split("\n"), []
        for place, line in enumerate(lines):
            if not line or line[0].isspace() or line[-1].isspace():
                return None
            end = line[-1] if line[-1] in ",." and line[-2:-1].isalnum() else ""
            found.append(("\n" if place else "", ("" if place else self.blank) + line[:len(line) - len(end)], end))
        return found

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces that each follow a blank, but for those that can't be encoded apart."""
        known = self.known
        plain = {piece: self.blank + piece for piece in pieces if piece.isalpha()}
        cuts = {piece: cut for piece in pieces.difference(plain) if (cut := self._cut(piece))}
        words = set(plain.values())
        words.update(word for cut in cuts.values() for _, word, _ in cut)
        new = list(words.difference(known))
        known.update(zip(new, [packed(encoded.ids) for encoded in
                               self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]))
        self.pieces.update((piece, known[word]) for piece, word in plain.items())
        marks = self.marks
        for piece, cut in cuts.items():
            self.pieces[piece] = b"".join([marks[start] + known[word] + marks[end] for start, word, end in cut])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each whole text."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self.pieces) > KNOWN_PIECES:
                self.known, self.pieces = {}, {}
            split = [text.split(" ") for text in texts[start:start + TEXTS_AT_ONCE]]
            self._learn(set(chain.from_iterable(pieces[1:] for pieces in split)).difference(self.pieces))
            for text, pieces in zip(texts[start:], split):
                first = pieces[0]
                if len(pieces) > 1 and first and not first[-1].isspace():
                    try:
                        yield self.directly(first) + b"".join(map(self.pieces.__getitem__, pieces[1:]))
                        continue
                    except KeyError:
                        pass
                yield self.directly(text)


@lru_cache(maxsize=2)
def encoder(definition: str, keeps_blanks: bool) -> Encoder:
    """One encoder for each worker process and tokenizer."""
    return Encoder(definition, keeps_blanks)


def read_definition(path: str) -> str:
    """The tokenizer's JSON file, read where the job starts and sent along to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()
