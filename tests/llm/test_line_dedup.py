"""Removal of repeated windows of lines against a plain-Python version."""

import random
import re

from opslens.llm import line_dedup as ld


def split_lines(text):
    """Cut after line feeds, sentences, words of seven characters and eight words; white space stays with the line before it."""
    found, count = [], 0
    for word in re.findall(r"\s*\S+|\s+$", text):
        space, rest = re.match(r"(\s*)(.*)", word, re.S).groups()
        if found:
            found[-1] += space
        elif space:
            found, count = [space], 8
        if rest:
            last = found[-1].split()[-1:] if found else []
            if not last or count == 8 or "\n" in space or last[0][-1] in ".!?" or len(last[0]) == 7:
                found.append("")
                count = 0
            found[-1] += rest
            count += 1
    return found


def brute_force(rows):
    first, found = {}, {}
    split = {doc: split_lines(text) for doc, text in rows if text is not None}
    for doc in sorted(split):
        own = [line.rstrip() for line in split[doc]]
        later = []
        for at in range(len(own) - 2):
            if first.setdefault(tuple(own[at:at + 3]), (doc, at)) != (doc, at):
                later.append(at)
        gone = {at + more for at in later for more in range(3)}
        found[doc] = ("".join(x for i, x in enumerate(split[doc]) if i not in gone), len(gone))
    return found | {doc: (None, 0) for doc, text in rows if text is None}


def test_equals_plain_version(spark):
    pick = random.Random(8)
    sentences = [f"Made up sentence {i} of {'x' * (i % 9)}." for i in range(60)] + ["Hm.", "So?", "No!"]
    passage = " ".join(sentences[:7])
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "a"), (62, " \n " + "long words without an end " * 20), (63, "words without an end " * 20), (5, "One. Two.\nThree.\n"), (6, "same line.\n" * 9)]
    for doc in range(7, 60):
        text = "".join(pick.choice(sentences) + pick.choice([" ", "\n", "\n\n"]) for _ in range(pick.randrange(12)))
        rows.append((doc, text + (passage + pick.choice([" ", "\n"]) if doc % 5 == 0 else "") + "Own end."))
    rows += [(60, rows[20][1]), (61, rows[20][1])]
    pick.shuffle(rows)
    frame = spark.createDataFrame([(*r, 7, "s") for r in rows], "doc_id long, text string, n_removed int, place string")
    found = {r.doc_id: (r.text, r.n_removed) for r in ld.without_repeated_lines(frame).collect()}
    expected = brute_force(rows)
    assert {d: v for d, v in found.items() if v != expected[d]} == {}
    assert len(found) == len(rows) and found[61][0] == ""


def test_odd_rows(spark):
    text = "First made up line.\nSecond made up line.\nThird made up line.\n"
    frame = spark.createDataFrame([(None, text), (1, text), (1, text), (None, text)], "doc_id long, text string")
    assert {r.text for r in ld.without_repeated_lines(frame).collect()} == {text}
    assert ld.without_repeated_lines(frame.limit(0)).count() == 0


def test_short_passages_go_too(spark):
    rows = [(1, "Own start one.\nA b.\nC d.\nE f.\nOwn end one."), (2, "Own start two.\nA b.\nC d.\nE f.\nOwn end two.")]
    found = ld.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(*rows[0], 0), (2, "Own start two.\nOwn end two.", 3)}


def test_passages_go_wherever_they_start(spark):
    pick = random.Random(5)
    text = lambda n: " ".join("".join(pick.choices("aeioulnrst", k=pick.randrange(2, 10))) for _ in range(n))
    passage = text(60)
    rows = [(at, f"{text(20 + at)}{'.' if at % 3 == 0 else ''} {passage} {text(30)}") for at in range(24)]
    found = ld.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {r.doc_id: len(set(passage.split()) & set(r.text.split())) for r in found}
    assert left.pop(0) == len(set(passage.split())) and max(left.values()) < 20
