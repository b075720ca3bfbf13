"""Held-out accuracy of the quality model on made-up texts, and odd rows."""

import random

import pyarrow as pa

from opslens.llm import quality


def made_up(pick, good, vocabulary):
    words = pick.choices(vocabulary, k=80)
    if good:
        return " ".join(words)
    return pick.choice([" ".join(w + "%%%" for w in words), " ".join([words[0]] * 70), "!! ".join(words).upper()])


def test_held_out_accuracy():
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdehilmnorstu", k=5)) for _ in range(2000)]
    rows = [(made_up(pick, i % 4 > 0, vocabulary), int(i % 4 > 0)) for i in range(900)]
    weights = quality.train(pa.array([text for text, _ in rows[:600]]), [label for _, label in rows[:600]])
    found = quality.scores(pa.array([text for text, _ in rows[600:]]), weights)
    assert sum((score >= 0.3) == label for score, (_, label) in zip(found, rows[600:])) >= 294


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, "good words"), (2, None), (3, ""), (None, "x" * 100_000), (1, "good words")],
                                      "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (9, 0), (2, None)], "doc_id long, quality int")
    weights = quality.quality_weights(documents, labels)
    scores = [r.score for r in quality.quality_score(documents, weights).collect()]
    assert len(scores) == 5 and all(0 <= score <= 1 for score in scores)
    assert not quality.quality_weights(documents, labels.limit(0)).any()
    assert quality.quality_score(documents.limit(0), weights).count() == 0
