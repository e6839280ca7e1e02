"""Personal data in texts, also when it is disguised, with exact source positions.

Plain identifiers are found by pattern. Then small transducers rewrite what
people use to hide them: look-alike letters and digits, spelled-out digits,
and words or brackets for "@" and ".". Each rewrite remembers which source
characters it stands for. The same patterns run over the rewritten text, and
what they find is mapped back to the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.llm.common import slices_by_bytes, text_or_empty

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, 0, done
        at = text.find("@", max(at + 1, done))


def identifiers(text: str) -> list[Span]:
    """Plain identifiers, leftmost and not overlapping within a kind, in order."""
    found = list(emails(text)) if "@" in text else []
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if text.count(".") > 2:
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


#: Letters that look like Latin ones, and what they look like.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXo"))
#: Full-width forms of the printable ASCII characters.
LOOK_ALIKES |= {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
LOOK_ALIKE = re.compile(f"[{''.join(map(re.escape, LOOK_ALIKES))}]")
TO_ASCII = str.maketrans(LOOK_ALIKES)

#: The digits 0 to 9 in English, French, German and Spanish.
SPELLED = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_WORDS = {word: str(digit) for words in SPELLED for digit, word in enumerate(words.split())}
_DIGIT = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_SIGN = r"plus|dot|point|punkt|punto"
#: At least four spelled digits in a row, with signs between them.
DIGIT_RUN = re.compile(rf"\b(?:plus[ ,-]+)?(?:{_DIGIT})(?:[ ,-]+(?:(?:{_SIGN})[ ,-]+)?(?:{_DIGIT}))" r"{3,}\b", re.IGNORECASE)
RUN_PART = re.compile(rf"(?P<digit>{_DIGIT})|(?P<sign>{_SIGN})|[ ,-]+", re.IGNORECASE)

_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
BRACKETED = re.compile(rf"{_OPEN}(?:(?P<at>at|@|arobase|arroba|klammeraffe)|(?P<dot>dot|\.|{_SIGN[5:]})){_CLOSE}", re.IGNORECASE)
#: What stands for "@" in "name at host dot example".
SPOKEN_AT = re.compile(rf"(?<=[A-Za-z0-9._%+-])(?:(?P<bare> +at +)|@|{_OPEN}(?:at|@){_CLOSE})(?=[A-Za-z0-9-])", re.IGNORECASE)
#: A part of a host and the spelled dot after it; the same for names, in reversed text.
HOST_DOT = re.compile(r"[A-Za-z0-9.-]+( +dot +)(?=[A-Za-z0-9-])", re.IGNORECASE)
NAME_DOT_REVERSED = re.compile(r"[A-Za-z0-9._%+-]+( +tod +)(?=[A-Za-z0-9._%+-])", re.IGNORECASE)

Edit = tuple[int, int, str]  # source start, source end, replacement


def spelled_dots(pattern: re.Pattern, text: str, at: int) -> Iterator[tuple[int, int]]:
    """The spelled dots between the words that follow each other from `at` on."""
    while found := pattern.match(text, at):
        yield found.span(1)
        at = found.end()


def spoken_addresses(text: str) -> Iterator[Edit]:
    """Rewrites for addresses with spelled dots; a bare "at" counts only in front of one."""
    reverse, size = text[::-1], len(text)
    for m in SPOKEN_AT.finditer(text):
        after = list(spelled_dots(HOST_DOT, text, m.end()))
        if m["bare"] and not after:
            continue
        before = [(size - b, size - a) for a, b in spelled_dots(NAME_DOT_REVERSED, reverse, size - m.start())]
        if m[0] != "@":
            yield *m.span(), "@"
        yield from ((*dot, ".") for dot in before + after)


def disguises(text: str) -> list[Edit]:
    """The rewrites that undo disguises, in order and not overlapping."""
    edits: list[Edit] = []
    if "[" in text or "(" in text or "{" in text or "<" in text:
        edits += [(m.start(), m.end(), "@" if m["at"] else ".") for m in BRACKETED.finditer(text)]
    if re.search(" dot ", text, re.IGNORECASE):
        edits += spoken_addresses(text)
    for run in DIGIT_RUN.finditer(text):
        for m in RUN_PART.finditer(text, *run.span()):
            sign = "+" if (m["sign"] or "").lower() == "plus" else "."
            edits.append((*m.span(), DIGIT_WORDS[m["digit"].lower()] if m["digit"] else sign if m["sign"] else ""))
    edits.sort()
    apart: list[Edit] = []
    for edit in edits:
        if not apart or edit[0] >= apart[-1][1]:
            apart.append(edit)
    return apart


class Rewritten:
    """A text with edits applied, and the way back to its source."""

    def __init__(self, text: str, edits: list[Edit]):
        parts, self.starts, self.sources = [], [0], [(0, False)]
        at = size = 0
        for start, end, new in edits:
            parts += [text[at:start], new]
            size += start - at
            if new:
                self._mark(size, start, True)
                size += len(new)
            self._mark(size, end, False)
            at = end
        self.text = "".join([*parts, text[at:]])
        self.ends = {start: end for start, end, _ in edits}

    def _mark(self, place: int, source: int, replaced: bool) -> None:
        if self.starts[-1] == place:
            self.starts.pop(), self.sources.pop()
        self.starts.append(place)
        self.sources.append((source, replaced))

    def source(self, place: int) -> tuple[int, int]:
        """Start and end of the source characters behind one character."""
        i = bisect_right(self.starts, place) - 1
        source, replaced = self.sources[i]
        if replaced:
            return source, self.ends[source]
        source += place - self.starts[i]
        return source, source + 1


def hidden_identifiers(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show once disguises are undone, as source positions."""
    clear = text if text.isascii() or not LOOK_ALIKE.search(text) else text.translate(TO_ASCII)
    edits = disguises(clear)
    if not edits and clear is text:
        return []
    rewritten, found = Rewritten(clear, edits), []
    for start, kind, end in identifiers(rewritten.text):
        start, end = rewritten.source(start)[0], rewritten.source(end - 1)[1]
        if not any(s <= start and end <= e for s, _, e in plain):
            found.append((start, kind, end))
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and `spans` of every row: kind, start, end (code points, end exclusive) and `hidden`.

    Kinds are email, ip, card and phone. Spans are in order of start, then
    kind. `hidden` marks those found only after undoing a disguise; one may
    extend a plain span, but never lies within one. Whole texts are searched; null and empty texts have no
    spans. Ids may be null or repeat; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("hidden", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_bytes(batches, "text", 4 << 20):
            rows = []
            for text in part.column("text").to_pylist():
                plain = identifiers(text)
                both = sorted([(*s, False) for s in plain] + [(*s, True) for s in hidden_identifiers(text, plain)])
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "hidden": h} for a, k, b, h in both])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, pa.list_(span))], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    schema = f"id {id_type}, spans array<struct<kind: string, start: long, end: long, hidden: boolean>>"
    return rows.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def as_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(kind: str):
    """A filter for spans of one kind."""
    return lambda span: span["kind"] == kind
