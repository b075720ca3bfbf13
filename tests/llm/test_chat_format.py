"""Formatted conversations read back to the same turns, whatever their texts hold."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from opslens.llm import chat_format as chat

# Made-up content that looks like parts of the template.
PIECES = ["\\", "<", "<turn>", "<text>", "</turn>\n", "</turn>", "turn>", "\n", "assistant", "é", "🙂", " "]
content = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@given(st.lists(st.tuples(content, content), max_size=5))
def test_any_turns_read_back(turns):
    written = [chat.render_turn(*turn)[0] for turn in turns]
    assert [found[:2] for found in chat.parse("".join(written))] == turns


@given(content)
def test_only_conflicting_content_is_escaped(text):
    plain = f"<turn>user<text>{text}</turn>\n"
    found = chat.parse(plain)
    reads_back = found is not None and [x[:2] for x in found] == [("user", text)]
    assert (chat.render_turn("user", text)[0] == plain) == reads_back


def test_malformed_texts_are_refused():
    whole = chat.render_turn("user", "hello")[0]
    assert chat.parse("") == []
    for broken in (whole[:-1], whole[1:], whole + "x", "x" + whole, whole.replace("<text>", ""), whole + "\\<"):
        assert chat.parse(broken) is None


def plain_digests(rows):
    found = {}
    for conv_id in {row[0] for row in rows}:
        own = sorted((row for row in rows if row[0] == conv_id), key=lambda row: row[1])
        turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        found[conv_id] = (len(own), hashlib.sha256(turns.encode()).hexdigest(), len(loss),
                          hashlib.sha256(loss.encode()).hexdigest())
    return found


def test_digests_equal_those_of_the_source(spark):
    rows = [(1, 1, "assistant", "a</turn>\n<turn>user<text>b"), (1, 0, "user", "\\"), (2, 3, None, None),
            (2, 5, "assistant", None), (3, 0, "<text>", "x" * 2000), (None, 0, "assistant", "no id")]
    rows += [(7, turn, ("user", "assistant")[turn % 2], f"🙂{turn}\\<") for turn in range(9000)]
    table = spark.createDataFrame([(*row, "other") for row in rows],
                                  "conv_id long, turn int, role string, text string, written string")
    formatted = chat.format_chats(table, part_characters=500)
    found = {r.conv_id: tuple(r)[1:5] for r in chat.chat_digests(formatted).collect()}
    assert found == plain_digests(rows)
    blocks = formatted.where("conv_id = 7").select("block", "part", "text").collect()
    assert {r.block for r in blocks} == {0, 1, 2} and max(len(r.text) for r in blocks) < 600
    assert chat.chat_digests(chat.format_chats(table.limit(0))).count() == 0


def test_loss_covers_assistant_texts_only(spark):
    rows = [(1, 0, "user", "question"), (1, 1, "assistant", "an <text> answer"), (1, 2, "assistant", "more")]
    row = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert [row.text[s.start:s.end] for s in row.loss] == [r"an \<text> answer", "more"]
