"""Spelling variants: rare words that are one edit away from a much more frequent one.

Comparing all words with each other is out of the question, and so is listing
every string one edit away from a word over a full alphabet.  Letters are
therefore hashed to eight symbols first.  Two words one edit apart have reduced
words at most one edit apart, and a reduced word has only some 17 such
neighbours for each of its letters:

1. Count the words of all texts.
2. List all neighbours of each reduced word, as hashes, and keep those that a
   bitmap of the reduced vocabulary may hold.  The bitmap has a fixed size;
   once it is full it lets more through, never less.
3. Join the neighbours with the reduced vocabulary and compare the original
   words of each match.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.storage import stored
from opslens.llm.words import mix, powers

SYMBOLS = 8
BITMAP_BITS = 1 << 28
CHUNK_BITS = 1 << 16
WORDS_AT_ONCE = 400_000
HASHES_AT_ONCE = 1 << 21

_BASE = powers(2)[1]
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Runs of Latin letters (A-Z lower-cased, U+00C0 to U+00FF) in UTF-8.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
        found.clear()
        return batch

    for batch in batches:
        for text in batch.column("text").cast(pa.large_binary()):
            found.update(WORD.findall((text.as_py() or b"").lower()))
            if len(found) > WORDS_AT_ONCE:
                yield flush()
    yield flush()


def word_counts(documents: DataFrame) -> DataFrame:
    """Distinct words of all texts with their uses: word and n.

    A word is a longest run of letters from A to Z, a to z and U+00C0 to U+00FF; only
    A-Z are lower-cased.
    """
    return (documents.select("text").mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of each word length with their matrix of symbols (1 to SYMBOLS)."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for few in np.array_split(rows, max(1, -(-len(rows) * int(length) * SYMBOLS // HASHES_AT_ONCE))):
            if len(few):
                yield few, (letters[starts[few][:, None] + np.arange(length)] % SYMBOLS + 1).astype(np.uint64)


def _sums(symbols: np.ndarray) -> np.ndarray:
    """Hash of each word's first 0, 1, ... symbols; the last column is the whole word's."""
    sums = np.zeros((len(symbols), symbols.shape[1] + 1), np.uint64)
    np.cumsum(symbols * powers(symbols.shape[1]), axis=1, out=sums[:, 1:])
    return sums


def reduced_hashes(words: pa.Array) -> np.ndarray:
    """One 64-bit hash of each word's symbols."""
    found = np.zeros(len(words), np.uint64)
    for rows, symbols in _by_length(words):
        found[rows] = mix(_sums(symbols)[:, -1])
    return found


def neighbours(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of everything at most one edit from each row of symbols, a slice of places at a time."""
    sums, length = _sums(symbols), symbols.shape[1]
    whole, power = sums[:, -1:], powers(length + 1)
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    step = max(1, HASHES_AT_ONCE // (len(symbols) * SYMBOLS))
    for first in range(0, length + 1, step):
        put = slice(first, min(first + step, length + 1))
        inserted = (sums[:, put] + (whole - sums[:, put]) * _BASE)[:, :, None] + power[put, None] * every
        yield mix(inserted.reshape(len(symbols), -1))
        at = slice(first, min(first + step, length))
        if at.start < at.stop:
            after = slice(at.start + 1, at.stop + 1)
            yield mix(sums[:, at] + (whole - sums[:, after]) * _INVERSE)
            replaced = (whole - symbols[:, at] * power[at])[:, :, None] + power[at, None] * every
            yield mix(replaced.reshape(len(symbols), -1))


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with one bit set for each key."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            places = batch.column("key").to_numpy().view(np.uint64) % np.uint64(BITMAP_BITS)
            numbers, inside = places // np.uint64(CHUNK_BITS), (places % np.uint64(CHUNK_BITS)).astype(np.int64)
            order = np.argsort(numbers, kind="stable")
            present, first = np.unique(numbers[order], return_index=True)
            for number, own in zip(present.tolist(), np.split(inside[order], first[1:])):
                chunks.setdefault(number, np.zeros(CHUNK_BITS, bool))[own] = True
        yield pa.RecordBatch.from_arrays([
            pa.array(chunks.keys(), pa.int64()),
            pa.array([np.packbits(bits, bitorder="little").tobytes() for bits in chunks.values()], pa.binary())],
            ["number", "bits"])

    size = F.lit(BITMAP_BITS // CHUNK_BITS)
    number = F.pmod(F.shiftright("key", CHUNK_BITS.bit_length() - 1), size)
    bits = np.zeros((BITMAP_BITS // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
    for row in keys.repartition(number).mapInArrow(fill, "number long, bits binary").toLocalIterator():
        bits[row["number"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            keys = pa.array(reduced_hashes(batch.column("word")).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], ["word", "n", "key"])


def _likely_neighbours(bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            for rows, symbols in _by_length(batch.column("word")) if len(batch) else ():
                found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
                for keys in neighbours(symbols):
                    places = keys % np.uint64(BITMAP_BITS)
                    word, place = np.nonzero(bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1)
                    found.append((rows[word], keys[word, place]))
                owners, keys = map(np.concatenate, zip(*found))
                order = np.lexsort((keys, owners))
                owners, keys = owners[order], keys[order]
                new = np.ones(len(keys), bool)
                new[1:] = (owners[1:] != owners[:-1]) | (keys[1:] != keys[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word").take(pa.array(owners[new])), pa.array(keys[new].view(np.int64))], ["word", "key"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character.

    Takes distinct words with n and returns word, other and other_n, each pair
    both ways.
    """
    spark = words.sparkSession
    keyed = stored(words.select("word", "n").mapInArrow(_with_keys, "word string, n long, key long"), "reduced-words")
    bitmap = spark.sparkContext.broadcast(_bitmap(keyed.select("key")))
    likely = keyed.select("word").mapInArrow(_likely_neighbours(bitmap), "word string, key long")
    others = keyed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return likely.join(others, "key").where(F.levenshtein("word", "other", 1) == 1).select("word", "other", "other_n")


def spelling_variants(documents: DataFrame, min_length: int = 7, min_uses: int = 2, ratio: int = 10) -> DataFrame:
    """Group words with the frequent word that they most likely misspell.

    Takes text; other columns are ignored, and null or empty texts have no
    words.  Returns one row for each distinct word of at least min_length characters
    and min_uses uses: word, form (its most frequent near word, the first in
    code-point order among equals, if that has at least ratio times its uses; else
    null), root (the end of the chain of forms; the word itself without a form),
    n, n_near (how many near words it has) and form_n.
    """
    words = stored(word_counts(documents).where((F.length("word") >= min_length) & (F.col("n") >= min_uses)), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:  # uses grow tenfold with each form, so chains are short and every round halves them
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                             F.col("next").isNotNull().alias("moved"))
        moved = stored(moved, "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
