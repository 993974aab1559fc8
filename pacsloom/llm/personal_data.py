"""Personal data in text, also where it is disguised.

Patterns find e-mail addresses, IP addresses, payment card and phone numbers
as written. Then transducers undo common disguises (look-alike letters, digits
spelled as words, "at" and "dot" for the signs) while keeping, for every
rewritten stretch, where it stood in the source. Identifiers found in the
rewritten text are mapped back to source characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .secrets import span_text
from .text import text_key

KINDS = ("email", "ip", "card", "phone")

_LOCAL = r"[A-Za-z0-9._%+-]+"
_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_HERE = re.compile(_LOCAL + _DOMAIN)
# A match can only fail at the start of a run if it fails within the run too.
_EMAIL_NEXT = re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL + "+" + _DOMAIN)
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT_WORD = "(?ai:" + "|".join(_DIGITS) + ")"
# A number word beside an identifier may be prose ("this one 4111 ..."), so long
# runs are read as digits first, and shorter ones add what shows only with them.
_LEAST_RUNS = (7, 2, 1)
# Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = dict(zip("аеорсухіјѕԁԛԝАВЕКМНОРСТХІЈЅοΟαΑΒΕΖΗΙΚΜΝΡΤΥΧ", "aeopcyxijsdqwABEKMHOPCTXIJSoOaABEZHIKMNPTYX"))
_FOREIGN = re.compile("[" + "".join(_LOOKALIKES) + "！-～]")
# A bare "at" before a site is a disguised sign only if the site ends like a domain and
# no word stands before it that people put there in prose ("see us at example.com").
_SITE = r"(?!(?ai:www)\.)(?:[A-Za-z0-9-]+\.)+(?ai:com|org|net|edu|gov|mil|int|info|biz|[a-z]{2})(?![A-Za-z0-9-]|\.[A-Za-z0-9])"
_PROSE = (
    "us me him her them it you this that these more online here there out up look looking meet available "
    "found find hosted site website page visit details and or is are was were be"
).split()
_NOT_PROSE = "".join(rf"(?<!\b(?ai:{word}))" for word in _PROSE)
# The first look at each place only saves time: every match starts with such a character.
_SIGN = re.compile(
    r"(?=[\s\[({<])(?:"
    r"(?P<at>\s{0,3}[\[({<]\s{0,3}(?:at|AT|@)\s{0,3}[\])}>]\s{0,3}"
    r"|\s{1,3}(?:at|AT)\s{1,3}(?=[A-Za-z0-9-]+\s{0,3}[\[({<]?\s{0,3}(?:dot|DOT)\b)"
    rf"|(?=\s{{1,3}}(?:at|AT)\s){_NOT_PROSE}\s{{1,3}}(?:at|AT)\s{{1,3}}(?={_SITE}))"
    r"|(?P<dot>\s{0,3}[\[({<]\s{0,3}(?:dot|DOT|\.)\s{0,3}[\])}>]\s{0,3}|\s{1,3}(?:dot|DOT)\s{1,3}))"
)
_NUMBER = re.compile(rf"(?=[zotfsenZOTFSEN])\b{_DIGIT_WORD}(?:[\s-]{{1,3}}{_DIGIT_WORD})*\b")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str):
    at = 0
    while True:
        # Right after a match the rest of a run may start another one.
        m = (_EMAIL_HERE.match(text, at) if at else None) or _EMAIL_NEXT.search(text, at)
        if not m:
            return
        yield m.start(), m.end(), "email"
        at = m.end()


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the identifiers written plainly."""
    found = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return _in_order(found)


def _disguises(text: str) -> list[tuple[int, int, str, int]]:
    """``(start, end, meaning, number words)`` of each disguised stretch, in text order."""
    found = [(m.start(), m.end(), "@" if m.lastgroup == "at" else ".", 0) for m in _SIGN.finditer(text)]
    for m in _NUMBER.finditer(text):
        new = "".join(_DIGITS[w.lower()] for w in re.findall(_DIGIT_WORD, m[0]))
        found.append((m.start(), m.end(), new, len(new)))
    for m in _FOREIGN.finditer(text):
        found.append((m.start(), m.end(), _LOOKALIKES.get(m[0]) or chr(ord(m[0]) - 0xFEE0), 0))
    return sorted(found)


def _rewrite(text: str, disguises: list[tuple[int, int, str, int]]) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without these disguises, and ``(new start, new end, start, end)`` of each rewritten stretch."""
    parts, stretches, end, length = [], [], 0, 0
    for start, stop, new, _ in disguises:
        if start < end:
            continue
        length += start - end
        parts += [text[end:start], new]
        stretches.append((length, length + len(new), start, stop))
        length += len(new)
        end = stop
    return "".join([*parts, text[end:]]), stretches


def _source(position: int, stretches, starts: list[int], end: bool) -> int:
    """The source character of a position in the rewritten text."""
    i = bisect_right(starts, position - end) - 1
    if i < 0:
        return position
    new_start, new_end, start, stop = stretches[i]
    if position - end < new_end:
        return stop if end else start
    return stop + position - new_end


def disguised_spans(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Identifiers that show only without disguises, and touch no plain one."""
    found: list[tuple[int, int, str]] = []
    every, before = _disguises(text), 0
    for least in _LEAST_RUNS:
        disguises = [d for d in every if not 0 < d[3] < least]
        if len(disguises) == before:
            continue
        before = len(disguises)
        rewritten, stretches = _rewrite(text, disguises)
        starts, ends = [s[0] for s in stretches], [s[1] for s in stretches]
        known = plain + found
        for start, stop, kind in plain_spans(rewritten):
            if bisect_right(starts, stop - 1) == bisect_right(ends, start):
                continue
            a, b = _source(start, stretches, starts, False), _source(stop, stretches, starts, True)
            if not any(x < b and a < y for x, y, _ in known):
                found.append((a, b, kind))
    return found


def _in_order(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Returns ``doc_id``, ``text_key``, ``plain`` and ``spans``: arrays of
    ``start``, ``end`` (exclusive, in characters) and ``kind`` in text order,
    for identifiers as written and for all of them. A null text has none.
    Every input row returns a row; other columns are ignored.
    """

    def scan(frames):
        for frame in frames:
            texts = frame.pop("text").fillna("")
            plain = [plain_spans(t) for t in texts]
            every = [_in_order(p + disguised_spans(t, p)) for t, p in zip(texts, plain)]
            for name, found in (("plain", plain), ("spans", every)):
                frame[name] = [[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in found]
            yield frame

    spans = "array<struct<start:int,end:int,kind:string>>"
    rows = documents.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    return rows.mapInPandas(scan, f"doc_id long, text_key long, plain {spans}, spans {spans}")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of plain identifiers, and where all stand."""
    found = scan_personal_data(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id",
        *[_count(F.col("plain"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_text(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
