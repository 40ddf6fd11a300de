"""Find e-mail addresses, IP addresses, card and phone numbers, plain or disguised.

Every text is searched as it is. Then a chain of small rewriting steps undoes
disguises: look-alike letters and digits of other scripts, "(at)" and "[dot]"
spellings, and numbers spelled out digit by digit. Each step notes which
source characters a rewritten piece stands for, so what is found in the
rewritten text is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from meteoloom.llm.arrays import chunks
from meteoloom.llm.exchange import with_columns
from meteoloom.llm.spans import SPANS

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){12,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters of other scripts that look like Latin ones.
_LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοι", "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoi"))
_DIGITS = {c: str(unicodedata.decimal(c)) for c in map(chr, range(0x80, 0x1FC00)) if c.isdecimal()}
_WIDE = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
_FOLDED = str.maketrans({**_LOOK_ALIKES, **_DIGITS, **_WIDE})
_FOREIGN = re.compile("[" + "".join(map(re.escape, {**_LOOK_ALIKES, **_DIGITS, **_WIDE})) + "]")

#: Number words by value; single digits may also be read out one after the other.
_UNITS = "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_DIGIT_WORDS = {w: str(i) for i, w in enumerate(_UNITS[:10])} | {"oh": "0"}
_VALUES = {w: i for i, w in enumerate(_UNITS)} | {w: 10 * i for i, w in enumerate(_TENS, 2)} | {"hundred": 100}
_DIGIT, _VALUE = "|".join(_DIGIT_WORDS), "|".join([*_VALUES, "oh"])
_SPELLED = rf"(?:plus[\x20-]+)?\b(?:{_DIGIT})(?:[\x20,-]+(?:{_DIGIT})){{8,}}\b"
_NINE_DIGITS = re.compile(_SPELLED)
_PART = rf"(?:{_VALUE})(?:[\x20-](?:{_VALUE}))*"

#: Domain endings that an address spelled without brackets must have, because "at" and "dot" are also ordinary words.
_ENDINGS = (
    "com|org|net|edu|gov|mil|int|info|biz|name|dev|app|io|ai|co|me|tv|eu|uk|us|ca|au|nz|ie|de|fr|es|it|nl|be|ch|at|pt|pl|cz|se|no|dk|fi"
    "|gr|ro|hu|ru|ua|tr|il|in|jp|kr|cn|hk|sg|br|ar|mx|za"
)
_HOST = rf"(?!(?:the|a|an|this|that|my|your)\x20)[a-z0-9-]+(?:\x20dot\x20[a-z0-9-]+)*\x20dot\x20(?:{_ENDINGS})\b(?!\x20dot\x20)"
_INVISIBLE = "\u00ad\u200b-\u200d\u2060\ufeff"
_DISGUISE = re.compile(
    rf"(?P<at>\x20?[\[({{<]\x20?at\x20?[\])}}>]\x20?|(?<=[a-z0-9])\x20at\x20(?={_HOST}))"
    rf"|(?P<dot>\x20?[\[({{<]\x20?dot\x20?[\])}}>]\x20?"
    rf"|(?<=[a-z0-9])\x20dot\x20(?=(?:[a-z0-9-]+\x20dot\x20)*(?:(?:{_ENDINGS})\b|[a-z0-9-]+\x20at\x20{_HOST})))"
    rf"|(?P<octets>\b{_PART}(?:\x20dot\x20{_PART}){{3}}\b)|(?P<number>{_SPELLED})|(?P<nothing>[{_INVISIBLE}]+)",
    re.IGNORECASE | re.ASCII,
)
_DOT, _BRACKETED_AT, _NOTHING = re.compile(r"\bdot\b"), re.compile(r"[\[({<]\x20?at\b"), re.compile(f"[{_INVISIBLE}]")


def _octet(words: str) -> str:
    """The number that words spell, by value or digit by digit."""
    parts = re.split("[\x20-]", words)
    if all(w in _DIGIT_WORDS for w in parts):
        return "".join(_DIGIT_WORDS[w] for w in parts)
    total = 0
    for w in parts:
        total = max(total, 1) * 100 if w == "hundred" else total + _VALUES.get(w, 0)
    return str(total)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def find(text: str) -> list[tuple[str, int, int]]:
    """Identifiers in plain text by kind and start; matches of one kind never overlap."""
    out, free, previous, at = [], 0, 0, text.find("@")
    while at >= 0:
        begin = max(free, previous)
        start = begin + len(text[begin:at].rstrip(_LOCAL))
        previous = at + 1
        if start < at and (m := _DOMAIN.match(text, at)):
            out.append(("email", start, m.end()))
            free = m.end()
        at = text.find("@", previous)
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return out


def _disguised(text: str) -> bool:
    """Whether a rewriting step may apply: a bracketed "at", a "dot", an invisible character, or nine spelled digits."""
    text = text.lower()
    if "dot" in text and _DOT.search(text) or _BRACKETED_AT.search(text) or not text.isascii() and _NOTHING.search(text):
        return True
    return sum(map(text.count, _DIGIT_WORDS)) > 8 and _NINE_DIGITS.search(text) is not None


def plain(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text without disguises, and for each piece of it (start, source start, source end).

    A piece as long as its source stands for it character by character.
    """
    folded = text.translate(_FOLDED) if not text.isascii() and _FOREIGN.search(text) else text
    out, pieces, size, end = [], [], 0, 0
    for m in _DISGUISE.finditer(folded) if _disguised(folded) else ():
        if m["number"]:
            digits = "".join(_DIGIT_WORDS[w] for w in re.findall("[a-z]+", m[0].lower()) if w in _DIGIT_WORDS)
            new = digits if len(digits) >= 13 else "+" + digits
        elif m["octets"]:
            new = ".".join(map(_octet, m[0].lower().split(" dot ")))
        else:
            new = "@" if m["at"] else "." if m["dot"] else ""
        for piece, start, stop in ((folded[end : m.start()], end, m.start()), (new, *m.span())):
            out.append(piece)
            pieces.append((size, start, stop))
            size += len(piece)
        end = m.end()
    return "".join([*out, folded[end:]]), [*pieces, (size, end, len(text))]


def _source(pieces: list[tuple[int, int, int]], length: int, start: int, end: int) -> tuple[int, int]:
    """Source span of a span in the rewritten text."""

    def piece(position: int) -> tuple[int, int, int, bool]:
        i = bisect_right(pieces, (position, length + 1 << 40)) - 1
        at, first, last = pieces[i]
        size = (pieces[i + 1][0] if i + 1 < len(pieces) else at + last - first) - at
        return at, first, last, size == last - first

    at, first, _, same = piece(start)
    begin = first + start - at if same else first
    at, first, last, same = piece(end - 1)
    return begin, first + end - at if same else last


def with_disguised(text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The plain spans ``found`` in a text and the disguised ones that reach beyond them, by kind, then start."""
    found = list(found)
    rewritten, pieces = plain(text)
    if rewritten != text:
        taken = {kind: [s[1:] for s in found if s[0] == kind] for kind in KINDS}
        for kind, start, end in find(rewritten):
            start, end = _source(pieces, len(text), start, end)
            i = bisect_right(taken[kind], (start, len(text)))
            if not (i and taken[kind][i - 1][1] >= end):
                found.append((kind, start, end))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``plain`` spans found in the text as it is, and ``spans`` with the disguised ones too.

    Null and empty texts have none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def rows(spans: list) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans], kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [find(t) for t in texts]
            every = [with_disguised(t, spans) for t, spans in zip(texts, found)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows(found), rows(every)], names=["doc_id", "plain", "spans"])

    return docs.select("doc_id", "text").mapInArrow(search, with_columns(docs, ("plain", SPANS), ("spans", SPANS)))
