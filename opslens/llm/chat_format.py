r"""Conversations as training text that reads back to exactly the same turns.

The grammar:

    chat = turn*
    turn = "<turn>" role "<text>" text "</turn>" line feed

Inside a role or text, ``\\`` and ``\<`` stand for a backslash and ``<``; any
other backslash is itself.  Each turn is written as it is first and parsed
again.  Only where that doesn't give the same turn back are the conflicting
parts escaped, and the turn is written and compared once more.  A complete turn
leaves the parser where it started, so turns that read back one by one also
read back joined.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.storage import sent_if_short, stored

TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"
TRAINED_ROLE = "assistant"
BLOCK_TURNS = 4096
PART_CHARACTERS = 1 << 24

_TOKEN = re.compile(r"\\[\\<]|<turn>|<text>|</turn>\n")
_ESCAPED = re.compile(r"\\([\\<])")
_CONFLICT = re.compile(r"\\(?=[\\<]|\Z)|<(?=turn>|text>|/turn>)")

FORMATTED = ("conv_id long, block long, part int, whole boolean, text string, "
             "loss array<struct<start: int, end: int>>")


def escape(content: str) -> str:
    """Put a backslash before everything that the parser would take for something else."""
    return _CONFLICT.sub(r"\\\g<0>", content)


def unescape(written: str) -> str:
    return _ESCAPED.sub(r"\1", written)


def parse(chat: str) -> list[tuple[str, str, int, int]] | None:
    """Turns of a formatted chat: role, text, and where the written text starts and ends; None if malformed."""
    turns, opening, after, role = [], 0, 0, ""
    expected = TURN
    for token in _TOKEN.finditer(chat):
        mark = token[0]
        if mark[0] == "\\":
            continue
        if mark != expected or (mark == TURN and token.start() != after):
            return None
        if mark == TEXT:
            role = unescape(chat[opening:token.start()])
        elif mark == END:
            turns.append((role, unescape(chat[opening:token.start()]), opening, token.start()))
            after = token.end()
        opening = token.end()
        expected = {TURN: TEXT, TEXT: END, END: TURN}[mark]
    return turns if expected == TURN and after == len(chat) else None


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """Write one turn so that it parses to itself; also where its written text starts and ends."""
    for own_role, own_text in ((role, text), (role, escape(text)), (escape(role), escape(text))):
        written = f"{TURN}{own_role}{TEXT}{own_text}{END}"
        found = parse(written)
        if found and len(found) == 1 and found[0][:2] == (role, text):
            return written, *found[0][2:]
    raise ValueError("a turn doesn't read back")  # escaped content always does


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
        turns = [render_turn(role or "", text or "") for role, text in zip(roles, texts)]
        trained = [role == TRAINED_ROLE for role in roles]
        written, starts, ends = zip(*turns) if turns else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, ("conv_id", "block", "single", "turn")), pa.array(written, pa.string()),
             pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(trained, pa.bool_())],
            ["conv_id", "block", "single", "turn", "written", "start", "end", "trained"])


def _join(part_characters: int):
    """Join written turns, sorted by conversation and turn, into one text for each block."""
    columns = ("conv_id", "block", "single", "written", "start", "end", "trained")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, alone, part, size, texts, loss = None, True, 0, 0, [], []
        for batch in batches:
            rows = []
            for conv_id, block, single, written, start, end, trained in zip(*(batch.column(c).to_pylist() for c in columns)):
                same = (conv_id, block) == key
                if texts and (not same or size >= part_characters):
                    rows.append((*key, part, alone and not part and not same, "".join(texts), loss))
                    part, size, texts, loss = part + 1, 0, [], []
                if not same:
                    key, alone, part = (conv_id, block), single, 0
                if trained:
                    loss.append({"start": size + start, "end": size + end})
                texts.append(written)
                size += len(written)
            yield _formatted(rows)
        if texts:
            yield _formatted([(*key, part, alone and not part, "".join(texts), loss)])
    return run


def _formatted(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.string(),
             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                      ["conv_id", "block", "part", "whole", "text", "loss"])


def format_chats(conversations: DataFrame, part_characters: int = PART_CHARACTERS) -> DataFrame:
    """One training text for each conversation, with the stretches that the loss covers.

    Takes conv_id, turn, role and text; other columns are ignored.  Returns
    conv_id, block, part, whole, text and loss: start and end (exclusive) of each
    assistant text as written, in characters of text.  Turns are in order of turn;
    rows without a turn come first, and rows with equal turns are in order of role
    and text.  A null role or text is empty.  Conversations of more than 4,096 turns
    continue in further blocks, and blocks of over part_characters in further
    parts, so that no task holds a whole huge conversation; whole tells that a row
    is all of its conversation.  Rows with a null
    conv_id are one conversation.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(0)).cast("long")
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), block.alias("block"),
                                 F.col("turn").cast("long").alias("turn"), "role", "text")
    several = sent_if_short(stored(turns.where("block <> 0").select(F.col("conv_id").alias("of")).distinct().withColumn(
        "more", F.lit(True)), "long-conversations"))
    turns = turns.join(several, F.col("conv_id").eqNullSafe(F.col("of")), "left").withColumn("single", F.col("more").isNull())
    written = turns.drop("of", "more").mapInArrow(_render, "conv_id long, block long, single boolean, turn long, "
                                                  "written string, start int, end int, trained boolean")
    return (written.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "written")
            .mapInArrow(_join(part_characters), FORMATTED))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def row() -> tuple:
        return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted

    conv_id, n_turns, turns, loss_chars, loss, formatted = None, 0, None, 0, None, 0
    for batch in batches:
        rows = []
        for own_id, text, spans in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "text", "loss"))):
            if turns is None or own_id != conv_id:
                if turns is not None:
                    rows.append(row())
                conv_id, n_turns, turns, loss_chars, loss, formatted = own_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0
            found = parse(text)
            if found is None:
                raise ValueError(f"conversation {own_id} doesn't read back")
            for role, content, _, _ in found:
                turns.update(f"{role}\n{content}\n".encode("utf-8", "surrogatepass"))
            for span in spans:
                content = unescape(text[span["start"]:span["end"]])
                loss.update(content.encode("utf-8", "surrogatepass"))
                loss_chars += len(content)
            n_turns, formatted = n_turns + len(found), formatted + len(text)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)], names)
    if turns is not None:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row(), kinds)], names)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and return checksums of what they hold.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text and line feed
    of each turn), loss_chars and loss_sha256 (all text that the loss covers) and
    formatted_chars.  Conversations in one row are read where they are.  A checksum
    follows its conversation's order, so of the others one task streams over each
    and holds one of its parts at a time.
    """
    found = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    several = formatted.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "block", "part")
    return formatted.where("whole").mapInArrow(_digest, found).union(several.mapInArrow(_digest, found))
