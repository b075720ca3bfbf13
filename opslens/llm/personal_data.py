"""Personal data in documents: exact patterns, and disguised forms that boosted trees confirm.

Mail addresses, IP addresses, card numbers and phone numbers in their plain
form follow fixed patterns and checks.  Looser generators also propose forms
such as ``name at mail dot org`` or a phone number without its plus sign;
trees judge them by format and context, and each kind's threshold is the
lowest that keeps enough precision on held-out examples.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from opslens.llm.boosting import Trees
from opslens.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int>>"

# Each pattern also consumes the longest start that can't match, so a search never tries a run of characters twice.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE = {
    "email": re.compile(r"(?<!\w)[\w.+-]{1,64}+ ?(?:@|[(\[]at[)\]]| at ) ?[\w-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[\w-]{1,63}){1,4}(?!\w)", re.I),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?(?:\.|[(\[](?:\.|dot)[)\]]| dot ) ?[0-9]{1,3}){3}(?![\w.]*[0-9])", re.I),
    "card": re.compile(r"(?<!\w)[0-9](?:[ ._/-]{0,3}[0-9]){13,18}(?!\w)"),
    "phone": re.compile(r"(?<!\w)\(?[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?!\w)"),
}
# A text without a digit, an @ or this has nothing that a pattern could match.
AT = re.compile(rb"[(\[]at[)\]]| at ", re.I)
CONTEXT = {
    "email": re.compile(r"mail|contact|write|reach|address|@", re.I), "ip": re.compile(r"\bip\b|host|server|address|login|from", re.I),
    "card": re.compile(r"card|visa|credit|payment|pay", re.I), "phone": re.compile(r"phone|call|tel|mobile|fax|contact|reach", re.I),
    "other": re.compile(r"order|invoice|isbn|version|page|date|total|serial|ticket|meet|price|id\b|no\.", re.I),
}


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans in plain form: start, end and kind, by start and then kind."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email") for m in EMAIL.finditer(text) if m[1]]
    for m in IP.finditer(text):
        if m[1] and all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def candidates(text: str) -> list[tuple[int, int, str]]:
    """Overlapping proposals of the loose generators."""
    return [(*m.span(), kind) for kind in KINDS for m in LOOSE[kind].finditer(text)]


def features(text: str, start: int, end: int, kind: str) -> list[float]:
    """Format of a proposal and the words around it."""
    own, before, after = text[start:end], text[max(0, start - 30):start], text[end:end + 15]
    digits = re.sub(r"\D", "", own)
    groups = [len(g) for g in re.findall(r"[0-9]+", own)]
    marks = re.findall(r"[^\w]+|\bat\b|\bdot\b", own)
    return [
        KINDS.index(kind), len(own), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
        groups[-1] if groups else 0, groups[0] if groups else 0, len(set(marks)), own.count("("), own.count("["),
        bool(digits) and passes_luhn(digits), all(int(g) <= 255 for g in re.findall(r"[0-9]+", own)),
        len(re.findall(r"\bdot\b", own, re.I)), len(re.findall(r"\bat\b", own, re.I)), own.count("."), own.count("/"),
        own.count("-"), bool(re.search(r"\b(?:com|org|net|edu|info|io|de|fr|es|uk)$", own, re.I)),
        before[-1:] in ("+", "#", "$", "€", "="), after[:1] in ("%", "€", "$"),
        *[bool(pattern.search(before)) for pattern in CONTEXT.values()]]


def sentences(seed: int) -> Iterator[tuple[str, int, int, str, bool]]:
    """Made-up sentences without end: text, start, end and kind of a disguised item, or of a look-alike (False)."""
    pick = random.Random(seed)
    number = lambda n: "".join(pick.choices("0123456789", k=n))
    word = lambda: "".join(pick.choices("abcdeghilmnoprstu", k=pick.randrange(2, 9)))
    end = lambda: pick.choice(["com", "org", "net", "de", "fr", "example"])

    def card() -> str:
        while not passes_luhn(found := pick.choice("3456") + number(15)):
            pass
        return found

    def email() -> str:
        at, dot = pick.choice([(" at ", " dot "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("[at]", "."), ("(at)", "."),
                               (" (at) ", "."), (" [at] ", "."), (" (at) ", " dot ")])
        return f"{word()}{pick.choice(['', '.', '_'])}{word()}{at}{word()}{dot}{end()}"

    real = {
        "email": email,
        "ip": lambda: pick.choice(["[.]", " . ", "(dot)", " dot "]).join(str(pick.randrange(1, 256)) for _ in range(4)),
        "card": lambda: pick.choice([".", "/", "  ", " - ", "_"]).join(re.findall("....", card())),
        "phone": lambda: pick.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "1-{}-{}-{}", "({}){}-{}"]).format(
            pick.randrange(200, 990), number(3), number(4)),
    }
    alike = [
        lambda: f"{number(4)}-{number(2)}-{number(2)} {number(2)}", lambda: number(pick.randrange(7, 20)),
        lambda: f"{number(2)}.{number(2)}.{number(4)}", lambda: f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
        lambda: f"{word()} at {word()} dot {word()}", lambda: f"{number(4)}-{number(4)}", lambda: " ".join(number(3) for _ in range(4)),
        lambda: f"{pick.randrange(300, 999)} . {number(3)} . {number(3)} . {number(3)}", lambda: f"{word()} at {word()}. {word()}",
        lambda: f"{word()} at {word()}.{pick.choice([end(), word()])}", lambda: ".".join([number(4)] * 4), lambda: f"{number(3)} {number(3)} {number(2)}", lambda: f"{number(3)}/{number(5)}",
    ]
    hints = {"email": ["mail", "write to"], "ip": ["ip", "server"], "card": ["card", "pay with"], "phone": ["call", "phone"]}
    while True:
        kind = pick.choice(KINDS)
        label = pick.random() < 0.5
        own = real[kind]() if label else pick.choice(alike)()
        hint = pick.choice(hints[kind]) if pick.random() < (0.4 if label else 0.05) else pick.choice(["order", "page", word(), word(), word()])
        lead = f"{word()} {hint}{pick.choice([' ', ': '])}"
        yield f"{lead}{own} {word()} {word()}", len(lead), len(lead) + len(own), kind, label


def examples(count: int, seed: int) -> list[tuple[str, int, int, str, int]]:
    """Proposals in made-up sentences: text, start, end, kind, and 1 if it is the whole item."""
    found = ((text, *own, int(label and own == (start, end, kind)))
             for text, start, end, kind, label in sentences(seed) for own in candidates(text))
    return list(islice(found, count))


@lru_cache(maxsize=1)
def judge(precision: float = 0.99) -> tuple[Trees, dict[str, float]]:
    """Trees trained on made-up examples, and each kind's threshold, calibrated on others."""
    table = lambda rows: np.array([features(*row[:4]) for row in rows], float)
    rows, held_out = examples(3000, 1), examples(3000, 2)
    trees = Trees().fit(table(rows), np.array([row[4] for row in rows], float))
    chances, thresholds = trees.predict(table(held_out)), {}
    for kind in KINDS:
        own = np.array([row[3] == kind for row in held_out])
        order = np.argsort(-chances[own], kind="stable")
        right = np.array([row[4] for row in held_out])[own][order]
        good = np.flatnonzero(np.cumsum(right) >= precision * np.arange(1, len(right) + 1))
        thresholds[kind] = max(0.5, float(chances[own][order][good[-1]])) if len(good) else 1.1
    return trees, thresholds


def confirmed(text: str, taken: list[tuple[int, int, str]], model: tuple[Trees, dict[str, float]]) -> list[tuple[int, int, str]]:
    """Proposals over their kind's threshold that overlap neither a taken span nor a likelier proposal."""
    trees, thresholds = model
    proposed = [own for own in candidates(text) if not any(own[0] < end and start < own[1] for start, end, _ in taken)]
    if not proposed:
        return []
    chances, found = trees.predict(np.array([features(text, *own) for own in proposed], float)), []
    for at in np.argsort(-chances, kind="stable"):
        start, end, kind = proposed[at]
        if chances[at] >= thresholds[kind] and not any(start < b and a < end for a, b, _ in found):
            found.append((start, end, kind))
    return found


def _as_spans(rows: list[list[tuple[int, int, str]]]) -> pa.Array:
    return pa.array([[{"kind": kind, "start": start, "end": end} for start, end, kind in row] for row in rows],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def personal_data(text: Column | str) -> Column:
    """Personal data in a text, as a struct of two span lists: plain and added.

    A span has kind (email, ip, card or phone), start and end (exclusive), in
    characters; lists are ordered by start, then kind.  Null and empty texts
    have no spans.
    """
    model = judge()

    @F.arrow_udf(f"plain {SPANS}, added {SPANS}")
    def find(texts: pa.Array) -> pa.Array:
        plain, added = [[] for _ in texts], [[] for _ in texts]
        for row, _, data, offsets in text_slices(texts):
            signs = np.flatnonzero(((data >= 0x30) & (data <= 0x39)) | (data == 0x40))
            counts = np.diff(np.searchsorted(signs, offsets))
            for at in range(len(counts)):
                own = data[offsets[at]:offsets[at + 1]].tobytes()
                if counts[at] or AT.search(own):
                    decoded = own.decode()
                    plain[row + at] = plain_spans(decoded)
                    added[row + at] = sorted(confirmed(decoded, plain[row + at], model))
        return pa.StructArray.from_arrays([_as_spans(plain), _as_spans(added)], ["plain", "added"])
    return find(text)
