"""Document quality from hashed word n-grams, learned with follow-the-regularised-leader updates.

Features are single words and pairs of neighbours, in two readings of the
text: its runs of letters and digits, and its runs of other signs.  All pairs
of a word with itself are one feature.  A text is
a sparse vector of how often each feature occurs, scaled to length one; its
score is one dot product with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.words import ALPHANUMERIC, NOT_SPACE, Words, text_slices

FEATURE_BITS = 18
MAX_LABELLED = 6_000
UPDATES = 12_000
SIGNS = NOT_SPACE & ~ALPHANUMERIC


def vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's features and their values; the first feature is always on."""
    shift = np.uint64(64 - FEATURE_BITS)
    for _, _, data, offsets in text_slices(texts):
        readings = []
        for word_class in (ALPHANUMERIC, SIGNS):
            words = Words(data, offsets, word_class)
            pairs = (words.runs(2) >> shift).astype(np.int32)
            pairs[words.hashes[1:] == words.hashes[:-1]] = 1
            readings.append((words.offsets, (words.hashes >> shift).astype(np.int32), pairs))
        for text in range(len(offsets) - 1):
            parts = []
            for starts, single, pairs in readings:
                first, end = starts[text], starts[text + 1]
                parts += [single[first:end], pairs[first:max(end - 1, first)]]
            index, counts = np.unique(np.concatenate(parts), return_counts=True)
            index, values = index[index > 0], np.log1p(counts[index > 0])
            length = np.sqrt(values @ values) or 1.0
            yield np.append(0, index), np.append(1.0, values / length)


class Ftrl:
    """Per-coordinate follow-the-regularised-leader for logistic loss."""

    def __init__(self, alpha: float = 1.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.leaning, self.squares = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        leaning = self.leaning[index]
        pull = np.sign(leaning) * np.maximum(np.abs(leaning) - self.l1, 0)
        return -pull / ((self.beta + np.sqrt(self.squares[index])) / self.alpha + self.l2)

    def learn(self, index: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(index)
        slope = (1 / (1 + np.exp(-(weights @ values))) - label) * values
        squares = self.squares[index]
        self.leaning[index] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.alpha * weights
        self.squares[index] = squares + slope**2


def train(texts: pa.Array, labels: list[int]) -> np.ndarray:
    """Weights after some passes over labelled texts, in the order given; few texts are passed over more often."""
    model, own = Ftrl(), list(vectors(texts))
    for _ in range(min(40, max(3, UPDATES // max(len(own), 1)))):
        for (index, values), label in zip(own, labels):
            model.learn(index, values, label)
    return model.weights()


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    sums = np.array([weights[index] @ values for index, values in vectors(texts)], float)
    return 1 / (1 + np.exp(-sums))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int32())]))
    weights = train(pa.concat_arrays(rows.column("text").chunks or [pa.array([], pa.string())]),
                    rows.column("label").to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary())], ["weights"])


def quality_weights(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Learn from at most max_labelled labelled texts, taken in the order of their doc_id's hash.

    ``labels`` holds doc_id and quality (1 good, 0 bad); rows with a null in
    either are ignored.  Without labelled texts all weights are 0.
    """
    order = F.xxhash64("doc_id")
    sample = (labels.where("doc_id is not null and quality is not null")
              .select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(order, "doc_id", "label").limit(max_labelled))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = (texts.repartition(1).sortWithinPartitions(order, "doc_id", "label").select("text", "label")
             .mapInArrow(_fit, "weights binary").first())
    return np.frombuffer(found[0], np.float32).astype(float) if found else np.zeros(1 << FEATURE_BITS)


def quality_score(documents: DataFrame, weights: np.ndarray, into: str = "score") -> DataFrame:
    """Add each whole text's quality, 0 to 1; null and empty texts get the score of no words."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scores(texts, shared.value))
    return documents.withColumn(into, score("text"))
