"""Personal data in text, disguised or not: e-mail and IP addresses, card and phone numbers.

Plain ones are found in the text as written. Then two transducers rewrite it, each output
character remembering the source span it stands for: one character by character (look-alike
letters, full-width forms, digits of other scripts, invisible characters), one phrase by
phrase (``(at)``, ``[dot]``, spelled digits, ``plus``). The bare words "at" and "plus" are
ordinary prose, so they count only with another sign of a disguise. What the same patterns find in the
result is mapped back to source positions and added, unless a plain find of its kind covers
it whole: a plain find may be just the tail of a disguised one.

Rows: null and empty texts have no finds. Positions count code points, ends are exclusive.
Repeated rows are each searched.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A first digit by itself lets the search skip to digits.
DOTTED = re.compile(r"[0-9][0-9]*(?:\.[0-9]+){3,}")
PART = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, each above its twin.
LOOKALIKES = dict(
    zip(
        "авсԁеһіјкморԛѕтухԝАВСЕНІЈКМОРЅТУХαικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "abcdehijkmopqstyxwABCEHIJKMOPSTYXaiknoptuxABEZHIKMNOPTYX",
        strict=True,
    )
)
DIGITS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789", strict=True))
SPELLED = f"(?a:{'|'.join(DIGITS)})"  # ASCII letters only: ſ or ı would match s or i
# Endings of spelled-out domains; those that are also common words are left out.
ENDINGS = "com|org|net|edu|gov|info|io|uk|eu|fr"
SPELLED_DOT = r"(?:\s+dot\s+|\s*[\[({<]\s*dot\s*[\])}>]\s*)"
# White space is taken from its start only, which keeps long runs of it linear.
PHRASE = re.compile(
    r"(?:(?<!\s)\s+)?[\[({<]\s*(?:(?P<at>at|@)|(?P<dot>dot|\.))\s*[\])}>]\s*"
    rf"|(?<!\s)\s+(?P<spelled_at>at)\s+(?=[a-z0-9-]+(?:{SPELLED_DOT}[a-z0-9-]+){{0,3}}{SPELLED_DOT}(?:{ENDINGS})\b)"
    r"|(?<!\s)\s+(?P<bare_at>at)\s+(?=[a-z0-9-]+\.[a-z])"
    r"|(?<=[a-z0-9])\s+(?P<bare_dot>dot)\s+(?=[a-z0-9])"
    rf"|\b(?P<digit>{SPELLED})\b|\b(?P<spelled_plus>plus)\s+(?=(?:{SPELLED}\W+){{3}})|\b(?P<bare_plus>plus)\s+(?=[0-9]|{SPELLED}\b)",
    re.IGNORECASE,
)
# What must come right before the name of "name at example.org", and before "plus 49 30 ...".
BEFORE = {
    "bare_at": re.compile(r"\b(?:write|e-?mail|mail|contact|address)(?:\s+\w+)?\s*:\s*[\w.%+-]+$", re.IGNORECASE),
    "bare_plus": re.compile(r"\b(?:write|call|dial|phone|telephone|tel|mobile|fax|sms|whatsapp)\b\W*(?:\w+\W+){0,2}$", re.IGNORECASE),
}
SIGN_WITHIN = 80
# Every PHRASE begins with one of these or with white space before it. Case is ignored, which lets ſ stand for s.
WORDS = ("at", "dot", "plus", "pluſ", *DIGITS)
BRACKETS = "[({<"
# From this character on, characters may pass for others.
UNUSUAL = "ɐ"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    # Going from one @ to the next keeps long runs without one linear.
    taken, at = 0, text.find("@")
    while at >= 0:
        start = taken + len(text[taken:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        taken = domain.end() if domain else at + 1
        at = text.find("@", taken)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in DOTTED.finditer(text):
        parts = list(PART.finditer(text, run.start(), run.end()))
        for i in range(0, len(parts) - 3, 4):
            if all(len(p := m[0].lstrip("0")) < 4 and int(p or 0) <= 255 for m in parts[i : i + 4]):
                yield parts[i].start(), parts[i + 3].end()


def digits_of(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def find(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all plain finds, by kind and then start."""
    spans = [("email", *s) for s in emails(text)]
    spans += [("ip", *s) for s in addresses(text)]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if len(m[0]) > 15 and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return spans


def plain_character(c: str) -> str:
    """What a character passes for: an ASCII one, nothing if it can't be seen, or itself."""
    if c < UNUSUAL:
        return c
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    if unicodedata.category(c) == "Cf":
        return ""
    if (digit := unicodedata.digit(c, None)) is not None:
        return str(digit)
    folded = unicodedata.normalize("NFKC", c)
    return folded if len(folded) == 1 and folded < UNUSUAL else c


def is_disguise(m: re.Match) -> bool:
    """Whether a phrase stands for a character here, or is an ordinary word."""
    sign = BEFORE.get(m.lastgroup)
    return sign is None or sign.search(m.string[max(0, m.start() - SIGN_WITHIN) : m.start()]) is not None


def places(text: str, part: str) -> Iterator[int]:
    """Where ``part`` stands in the text."""
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def phrases(text: str) -> list[re.Match]:
    """All matches of PHRASE, as ``finditer`` gives them, but tried only where one can begin."""
    small = text.replace("İ", "i").lower()  # only İ has a longer small form, which would move the places
    marks = [at for word in WORDS for at in places(small, word) if not (at and small[at - 1].isalnum())]
    marks += [at for bracket in BRACKETS for at in places(small, bracket)]
    found, done = [], 0
    for at in sorted(marks):
        if at >= done:
            space = done + len(text[done:at].rstrip())
            m = PHRASE.match(text, space) or PHRASE.match(text, at)
            if m:
                found.append(m)
            done = m.end() if m else at + 1
    return found


def undisguise(text: str) -> tuple[str, Sequence[int], Sequence[int]]:
    """The text without disguises, and the source start and end of each of its characters."""
    seen, starts, stops = text, range(len(text)), range(1, len(text) + 1)
    unusual = {} if text.isascii() else {c: plain_character(c) for c in set(text) if c >= UNUSUAL}
    for c, plain in unusual.items():
        if plain != c:
            seen = seen.replace(c, plain)
    if len(seen) < len(text):
        starts = [i for i, c in enumerate(text) if unusual.get(c, c)]
        stops = [i + 1 for i in starts]
    disguises = [*filter(is_disguise, phrases(seen))]
    if not disguises:
        return seen, starts, stops
    out, begins, ends, at = [], [], [], 0
    for m in [*disguises, None]:
        upto = m.start() if m else len(seen)
        out.append(seen[at:upto])
        begins += starts[at:upto]
        ends += stops[at:upto]
        if m:
            kind = m.lastgroup
            out.append("@" if kind.endswith("at") else "." if kind.endswith("dot") else "+" if kind.endswith("plus") else DIGITS[m[0].lower()])
            begins.append(starts[m.start()])
            ends.append(stops[m.end() - 1])
            at = m.end()
    return "".join(out), begins, ends


def find_disguised(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """What is found only after undoing disguises, at its place in the source."""
    clear, begins, ends = undisguise(text)
    if clear == text:
        return []
    starts = {k: [a for kind, a, _ in plain if kind == k] for k in KINDS}
    stops = {k: [b for kind, _, b in plain if kind == k] for k in KINDS}
    out = []
    for kind, a, b in find(clear):
        a, b = begins[a], ends[b - 1]
        at = bisect_right(starts[kind], a) - 1  # finds of a kind don't overlap: only this one can cover it
        if at < 0 or stops[kind][at] < b:
            out.append((kind, a, b))
    return out


def listed(spans: list[tuple[str, int, int]]) -> str:
    """``kind:start:end`` of each, by kind and start."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


FOUND = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long"


def personal_data(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Counts and digest of the plain finds, all finds as text, and how many were disguised."""
    names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"]
    for texts in batches:
        rows = []
        for text in texts:
            plain = find(text or "")
            more = find_disguised(text or "", plain)
            kinds = [k for k, _, _ in plain]
            digest = hashlib.sha256(listed(plain).encode()).hexdigest()
            rows.append((*map(kinds.count, KINDS), digest, listed(plain + more), len(more)))
        yield pd.DataFrame(rows, columns=names)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row, beside its ``doc_id``."""
    search = F.pandas_udf(personal_data, FOUND)
    return docs.select("doc_id", search("text").alias("p")).select("doc_id", "p.*")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
