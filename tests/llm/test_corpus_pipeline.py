"""The stages one after another on a small corpus made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_only(spark, tmp_path):
    pick = random.Random(11)
    vocabulary = ["".join(pick.choices("abcdefghiklmnoprstu", k=pick.randrange(2, 9))) for _ in range(900)]
    text = lambda n: ". ".join(" ".join(pick.choices(vocabulary, k=9)).capitalize() for _ in range(n)) + "."
    clean = {i: text(20) for i in range(60)}
    junk = {100 + i: " ".join(f"{w}%%%" for w in pick.choices(vocabulary, k=120)) for i in range(90)}
    item, passage = text(3), text(9)
    words = clean[1].split(" ")
    words[50] = "changed"
    others = {200: clean[0], 201: " ".join(words), 202: f"{text(12)} {item} {text(9)}", 203: f"{text(9)}\n{passage}\n{text(4)}",
              204: f"{text(9)}\n{passage}\n{text(4)}", 205: ""}
    rows = [(i, t, "en", "made up", len(t)) for i, t in (clean | junk | others).items()]
    frame = lambda data, schema: spark.createDataFrame(data, schema)
    frame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(i, 0, 0) for i in range(100, 190) if i % 3]
    frame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    frame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert {i: kept[i].text for i in clean if i in kept} == clean
    assert not set(kept) & set(junk) and not set(kept) & {200, 202} and {203, 204} <= set(kept)
    assert len(kept[201].text) < 300  # of the edited copy, only the lines around the edit are new
    assert passage in kept[203].text and passage not in kept[204].text and kept[204].n_chars == len(kept[204].text)
    coded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in coded.collect()} == set(kept) and "n_tokens" in coded.columns
