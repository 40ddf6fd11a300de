"""Find credentials with regular expressions behind a trigram index.

Each rule's expression yields a Boolean query over the trigrams that any
match must contain. Every batch of documents is one segment of an inverted
index that holds postings for the trigrams those queries mention; the
postings are intersected and united as the query says, and only the
documents left are searched with the expression itself. Rules without
mandatory trigrams search every document. The index folds A-Z to lower case,
so it may offer too many documents but never too few.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteoloom.llm.arrays import FOLD, Texts, chunks
from meteoloom.llm.exchange import with_columns
from meteoloom.llm.spans import SPANS

BASE_KINDS = ["assign", "access", "hex"]
MIN_VALUE = 12

#: From the BEGIN line to the END line, whatever lies between, but never past another BEGIN line. A key that is cut off
#: before its END line reaches as far as header lines, key characters and line breaks (also written as \n) go.
_PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]|-(?!----BEGIN |----END ))*+-----END (?:[A-Z]+ )*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\s|\\[nr])++[A-Z][A-Za-z-]*+:(?:[^\n\\]|\\(?![nr]))*+)*+(?:[A-Za-z0-9+/=\s]|\\[nr])*+)"
)

#: Kind and expression of each rule. Public credential formats follow the three general ones.
RULES = {
    "assign": r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "private_key": _PRIVATE_KEY,
    "hosting_token": r"gh[opsur]_[A-Za-z0-9]{36,}",
    "chat_token": r"xox[abeoprs]-[A-Za-z0-9-]{10,}",
    "cloud_key": r"AIza[A-Za-z0-9_-]{35}",
    "payment_key": r"[rs]k_live_[A-Za-z0-9]{16,}",
    "web_token": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
    # Both parts end at a slash, so that no character is read for more than one "://".
    "url_login": r"://[^\s/:@]++:[^\s/@]++@",
}
_MOST_STRINGS = 64

ALL = ("all",)


def _strings(op, arg) -> set[str] | None:
    """Every string the parsed item can match, or None if they are many or unbounded."""
    if op is parser.LITERAL:
        return {chr(arg)}
    if op in (parser.AT, parser.ASSERT, parser.ASSERT_NOT):
        return {""}
    if op is parser.IN:
        chars = set()
        for kind, value in arg:
            if kind is parser.LITERAL:
                chars.add(chr(value))
            elif kind is parser.RANGE and value[1] - value[0] < 8:
                chars |= {chr(c) for c in range(value[0], value[1] + 1)}
            else:
                return None
        return chars
    if op is parser.SUBPATTERN:
        return _sequence(arg[3])
    if op is parser.BRANCH:
        options = [_sequence(x) for x in arg[1]]
        return None if None in options else set().union(*options)
    if op in (parser.MAX_REPEAT, parser.MIN_REPEAT) and arg[:2] == (0, 1):
        inner = _sequence(arg[2])
        return None if inner is None else inner | {""}
    return None


def _sequence(items) -> set[str] | None:
    out = {""}
    for op, arg in items:
        more = _strings(op, arg)
        if more is None or len(out) * len(more) > _MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, more)}
    return out


def _any_of(queries: list) -> tuple:
    return ALL if ALL in queries else ("or", *queries)


def _all_of(queries: list) -> tuple:
    queries = [q for q in queries if q != ALL]
    return ("and", *queries) if queries else ALL


def _holding(strings: set[str]) -> tuple:
    """Some string of the set occurs: all its trigrams do."""
    texts = [s.lower().encode() for s in strings]
    return _any_of([_all_of([t[i : i + 3] for i in range(len(t) - 2)]) for t in texts])


def _query(items) -> tuple:
    found, current = [], {""}
    for op, arg in items:
        more = _strings(op, arg)
        if more is not None and len(current) * len(more) <= _MOST_STRINGS:
            current = {a + b for a, b in product(current, more)}
            continue
        found.append(_holding(current))
        current = more or {""}
        if more is None:
            if op is parser.SUBPATTERN:
                found.append(_query(arg[3]))
            elif op is parser.BRANCH:
                found.append(_any_of([_query(x) for x in arg[1]]))
            elif op in (parser.MAX_REPEAT, parser.MIN_REPEAT) and arg[0] > 0:
                found.append(_query(arg[2]))
    return _all_of([*found, _holding(current)])


def trigram_query(pattern: str) -> tuple:
    """Nested ``("and", ...)``, ``("or", ...)`` over trigrams that every match contains, or ``("all",)``."""
    return _query(parser.parse(pattern))


def _trigrams(query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*(_trigrams(q) for q in query[1:]))


class Segment:
    """Inverted index over one batch: which texts hold each of the wanted trigrams."""

    def __init__(self, texts: Texts, wanted: np.ndarray):
        data = FOLD[texts.data].astype(np.int32)
        codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        at = np.flatnonzero(wanted[codes])
        text = np.searchsorted(texts.offsets, at, "right") - 1
        whole = at + 3 <= texts.offsets[text + 1]
        pairs = np.unique(codes[at[whole]].astype(np.int64) * len(texts) + text[whole])
        self.n, self.codes, self.texts = len(texts), pairs // max(len(texts), 1), pairs % max(len(texts), 1)

    def search(self, query) -> np.ndarray:
        """Mask of the texts that satisfy the query."""
        if isinstance(query, bytes):
            code = int.from_bytes(query, "big")
            mask = np.zeros(self.n, bool)
            mask[self.texts[slice(*np.searchsorted(self.codes, [code, code + 1]))]] = True
            return mask
        if query == ALL:
            return np.ones(self.n, bool)
        return (np.logical_and if query[0] == "and" else np.logical_or).reduce([self.search(q) for q in query[1:]])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list, list]]:
    """Each batch with its texts and their spans, by start and then by rule."""
    rules = [(number, kind, re.compile(p), trigram_query(p)) for number, (kind, p) in enumerate(RULES.items())]
    codes = np.array(sorted(int.from_bytes(t, "big") for r in rules for t in _trigrams(r[3])))
    wanted = np.zeros(1 << 24, bool)
    wanted[codes] = True
    for batch in chunks(batches):
        index = Segment(Texts(batch.column("text")), wanted)
        texts = batch.column("text").to_pylist()
        spans: list[list] = [[] for _ in texts]
        for number, kind, rule, query in rules:
            for i in np.flatnonzero(index.search(query)):
                for m in rule.finditer(texts[i] or ""):
                    if kind != "assign" or len(m[2]) >= MIN_VALUE:
                        spans[i].append((m.start(), number, kind, m.end()))
        yield batch, texts, [[(kind, start, end) for start, _, kind, end in sorted(s)] for s in spans]


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document with its ``spans``; null and empty texts have none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, spans in _scan(batches):
            kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, with_columns(docs, ("spans", SPANS)))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with every run of secret spans in ``text`` replaced by ``mark``."""

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, spans in _scan(batches):
            for i, found in enumerate(spans):
                out, end = [], 0
                for _, start, stop in found:
                    if start >= end:
                        out += [texts[i][end:start], mark]
                    end = max(end, stop)
                if found:
                    texts[i] = "".join([*out, texts[i][end:]])
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(redact, docs.schema)
