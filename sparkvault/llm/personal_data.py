"""Personal data in text, also where it is disguised: e-mail and IP addresses, payment cards and
phone numbers.

Detection runs on the text as it is, and again on a normalised copy: look-alike letters and digits
become ASCII, spelled digits become figures, and disguises such as "name [at] host [dot] org" become
an address. Each normalising step is a small transducer that records, for every character it
writes, which source characters it came from. Spans found in the copy are thus reported, and
masked, at their true place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from bisect import bisect_right
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.frames import column

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A stretch of text in code points, `end` exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool = False


LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: The look-behind and the possessive first part keep long runs of digits linear to search.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")


def emails(text: str):
    """Leftmost addresses `local@host.domain`, found from their at signs."""
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(last, at + 1))


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def detect(text: str) -> list[Span]:
    """Plainly written personal data, by start and then by kind; leftmost and non-overlapping
    within a kind."""
    found = [Span("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = NO_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(Span("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(NO_DIGIT.sub("", m[0])) <= 15:
                found.append(Span("phone", *m.span()))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅοανικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhlABEKMHOPCTXIJSoavikABEZHIKMNOPTYX", strict=True))
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
DASHES = "\u2010\u2011\u2012\u2013\u2014\u2212"
SPACES = "\u00a0\u2007\u2009\u202f"
#: Digits by name in English, German, French and Spanish.
DIGIT_NAMES = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "zwo": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8",
    "nueve": "9",
}
NAMED = "(?:" + "|".join(sorted(DIGIT_NAMES, key=len, reverse=True)) + ")"
AT, DOT = "(?:at|arroba|arobase|chez)", "(?:dot|punkt|point|punto)"
HOST = r"[a-z0-9-]+"
#: Endings of an address that is wholly spelled out. Those that are words too only count after some words for a dot.
ENDING = (rf"(?:{DOT} +(?:com|net|org|edu|gov|int|info|biz|io|eu|uk|fr|nl|ch|ca|example|invalid|test)"
          r"|(?:dot|punkt) +(?:de|es|at|it|us|be))")


@lru_cache(maxsize=None)
def ascii_form(character: str) -> str:
    """The ASCII character that another one imitates, or itself."""
    if character in LOOK_ALIKES:
        return LOOK_ALIKES[character]
    if character in INVISIBLE:
        return ""
    if character in DASHES:
        return "-"
    if character in SPACES:
        return " "
    plain = unicodedata.normalize("NFKC", character)  # full-width, styled and foreign digits and letters
    if plain.isdecimal() and len(plain) == 1:
        return str(unicodedata.decimal(plain))
    return plain if plain.isascii() and len(plain) == 1 else character


class Transducer(NamedTuple):
    """Rewrites each match of `pattern`, piece by piece: `parts` splits a match into source pieces
    and what they become."""

    pattern: re.Pattern
    write: object  # (matched piece) -> text
    pieces: re.Pattern | None = None  # pieces of a match that are rewritten; default: all of it


def digit_or_mark(piece: str) -> str:
    word = piece.strip(" -,").lower()
    return DIGIT_NAMES.get(word, "." if re.fullmatch(DOT, word) else "+" if word == "plus" else "")


TRANSDUCERS = (
    Transducer(re.compile(r"[^\x00-\x7F]"), ascii_form),
    # Four or more digits by name in a row, also with "dot" between and "plus" before them.
    Transducer(
        re.compile(rf"(?i)\b(?:plus[ -]+)?{NAMED}(?:[ ,-]+(?:{DOT}[ ,-]+)?{NAMED}){{3,}}\b"), digit_or_mark,
        re.compile(r"[^ ,-]+[ ,-]*"),
    ),
    # name [at] host, name (dot) org
    Transducer(re.compile(rf"(?i)(?<!\s)\s*+[\[({{<]\s*+(?:{AT}|@)\s*+[\])}}>]\s*+"), lambda _: "@"),
    Transducer(re.compile(rf"(?i)(?<!\s)\s*+[\[({{<]\s*+(?:{DOT}|\.)\s*+[\])}}>]\s*+"), lambda _: "."),
    # name at host dot org: only where both words are spelled out
    Transducer(re.compile(rf"(?i)(?<=[a-z0-9]) +{AT} +(?={HOST}(?: +{DOT} +{HOST})*? +{ENDING}\b)"), lambda _: "@"),
    Transducer(re.compile(rf"(?i)(?<=[a-z0-9]) +{DOT} +(?={HOST})"), lambda _: "."),
    # name @ host.org
    Transducer(re.compile(rf"(?i)(?<=[a-z0-9]) *@ *(?={HOST}\.[a-z]{{2,}})"), lambda _: "@"),
)
#: Wherever a transducer for words and signs changes a text, one of these is in it.
SUSPICIOUS = re.compile(
    rf"(?i:[\[({{<]\s*(?:{AT}|{DOT}|@|\.)\s*[\])}}>]| {DOT} | @|@ )"
    rf"|(?i:\b{NAMED}(?:[ ,-]+(?:{DOT}[ ,-]+)?{NAMED}){{3}})"
)


def may_be_disguised(text: str) -> bool:
    """False only for texts that no transducer changes."""
    if not text.isascii() and any(ascii_form(c) != c for c in set(text) if c > "\x7f"):
        return True
    return SUSPICIOUS.search(text) is not None


class Aligned(NamedTuple):
    """A rewritten text; character i stands for source characters starts[i] to ends[i]."""

    text: str
    starts: array
    ends: array

    def rewrite(self, step: Transducer) -> Aligned:
        text, starts, ends, last = [], array("i"), array("i"), 0

        def keep(a: int, b: int):
            text.append(self.text[a:b])
            starts.extend(self.starts[a:b])
            ends.extend(self.ends[a:b])

        for m in step.pattern.finditer(self.text):
            keep(last, m.start())
            for piece in step.pieces.finditer(self.text, *m.span()) if step.pieces else (m,):
                written = step.write(piece[0])
                text.append(written)
                # Blanks around a piece are no part of what it stands for, unless it is one itself.
                a = piece.start() + (0 if piece[0].isspace() else len(piece[0]) - len(piece[0].lstrip()))
                b = max(a + 1, piece.end() - len(piece[0]) + len(piece[0].rstrip(" ,-")))
                starts.extend([self.starts[a]] * len(written))
                ends.extend([self.ends[b - 1]] * len(written))
            last = m.end()
        keep(last, len(self.text))
        return Aligned("".join(text), starts, ends)


def personal_data(text: str) -> list[Span]:
    """All spans of personal data: those that are plain to see, and disguised ones, unless a plain
    span of the same kind covers them. A disguised address may thus overlap its own plain part."""
    plain = detect(text)
    if not may_be_disguised(text):
        return plain
    copy = Aligned(text, array("i", range(len(text))), array("i", range(1, len(text) + 1)))
    for step in TRANSDUCERS:
        copy = copy.rewrite(step)
    hidden = []
    of_kind = {kind: [s for s in plain if s.kind == kind] for kind in KINDS}
    for s in detect(copy.text):
        start, end = copy.starts[s.start], copy.ends[s.end - 1]
        before = bisect_right(of_kind[s.kind], start, key=lambda p: p.start)
        if not before or end > of_kind[s.kind][before - 1].end:
            hidden.append(Span(s.kind, start, end, True))
    return sorted(plain + hidden, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) per row of `docs`. Each span has its kind (email, ip, card or phone), start and
    end in code points, and whether it was disguised.

    Null and empty texts have no spans; null keys and repeated rows are kept; other columns are
    ignored; an empty table gives an empty result."""
    import pyarrow as pa

    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])

    def each(batches):
        for batch in batches:
            spans = [[s._asdict() for s in personal_data(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["key", "spans"])

    slim = docs.select(column(docs, key).alias("key"), column(docs, text).cast("string").alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInArrow(each, f"key {kind}, spans array<struct<kind: string, start: int, end: int, disguised: boolean>>")


def masked(text: str | None) -> str | None:
    """The text with every span of personal data replaced by its kind, such as `<EMAIL>`. Spans
    that overlap are replaced together, under the kind of the first."""
    spans = personal_data(text) if text else ()
    parts, last = [], 0
    for s in spans:
        if s.start >= last:
            parts += [text[last : s.start], f"<{s.kind.upper()}>"]
        last = max(last, s.end)
    return "".join(parts) + text[last:] if parts else text


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with personal data in `text` replaced by its kind. All rows and all other columns stay
    as they are; null and empty texts stay null and empty."""
    mask = F.pandas_udf(lambda texts: pd.Series([masked(t) for t in texts], dtype=object), "string")
    return docs.select(*(
        mask(column(docs, c).cast("string")).alias(c) if c.lower() == text.lower() else column(docs, c) for c in docs.columns
    ))
