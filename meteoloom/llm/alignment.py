"""Align the tokens that two tokenizers give for the same text, and weigh the links by the whole corpus.

Both token sequences cover the same bytes, so each is an ascending array of
end offsets. Where a stretch of tokens matches one to one, the arrays agree at
a constant shift of the index. The search doubles its stride while they agree
and halves it at the end of the stretch. A group that does not match one to
one is walked through token by token, which also gives the next shift.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meteoloom.llm.arrays import BLOCK_BYTES, Texts, chunks
from meteoloom.llm.exchange import stored
from meteoloom.llm.pretokens import Encoder, gather
from meteoloom.llm.tallies import pack, pack_keys, read_replies, totals, unpack
from meteoloom.llm.token_files import library_encoder

SPACE = 0x20


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each sequence lie before every offset where both have a token end.

    ``a`` and ``b`` are ascending end offsets with the same last value.
    """
    a, b = array("q", a.astype(np.int64).tobytes()), array("q", b.astype(np.int64).tobytes())
    i = j = 0
    runs = []
    while i < len(a):
        start, shift = i, j - i
        stride, growing = 1, True
        while stride and i < len(a):
            if a[i : i + stride] == b[i + shift : i + shift + stride]:
                i = min(i + stride, len(a))
                stride = stride * 2 if growing else stride // 2
            else:
                growing, stride = False, stride // 2
        if i > start:
            runs.append((start, start + shift, i - start))
        j = i + shift
        if i < len(a):
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            runs.append((i, j, 1))
            i, j = i + 1, j + 1
    first_a, first_b, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
    return np.repeat(first_a, lengths) + within, np.repeat(first_b, lengths) + within


class Tokens:
    """The bytes of every token of a vocabulary, and an encoder."""

    def __init__(self, tokens: list[bytes], encoder: Encoder):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes, self.encoder = np.frombuffer(b"".join(tokens), np.uint8), encoder

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, where each text's start, and which texts their tokens' bytes give back."""
        ids, bounds = self.encoder(texts)
        made = gather(self.bytes, self.starts[ids], self.lengths[ids])
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])[bounds]
        whole = [np.array_equal(made[a:b], texts.data[c:d]) for a, b, c, d in zip(ends[:-1], ends[1:], texts.offsets[:-1], texts.offsets[1:])]
        return ids, bounds, np.array(whole, bool)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(1)
def byte_level(tokenizer: str) -> Tokens:
    """Tokens of a byte-level BPE tokenizer, from its JSON text."""
    letters, vocabulary = _byte_letters(), Tokenizer.from_str(tokenizer).get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(letters.get(c, 0) for c in token)
    return Tokens(tokens, library_encoder(tokenizer))


def spaced_pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts of all runs of spaces with the word behind them, as ``pretokens.pieces`` returns them."""
    data = texts.data
    opens = data == SPACE
    opens[1:] &= data[:-1] != SPACE
    opens[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.append(np.flatnonzero(opens), len(data))
    return starts, np.searchsorted(starts, texts.offsets)


@lru_cache(1)
def sentence_pieces(model: bytes) -> Tokens:
    """Tokens of a sentencepiece model, for texts that open with a space.

    No token of such a model continues a word over a space, so each word is encoded by itself, once.
    """
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    alone = library.piece_to_id("▁")

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The library puts the first space back, unless nothing else is left.
        found = [ids or [alone] for ids in library.encode([p[1:].decode() for p in pieces], num_threads=1)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    names = [library.id_to_piece(i) for i in range(library.vocab_size())]
    if any(SPACE in name.replace("▁", " ").lstrip(" ").encode() for name in names):
        raise ValueError("the model has tokens that reach over a space")
    tokens = [bytes([int(n[3:5], 16)]) if library.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Tokens(tokens, Encoder(encode, spaced_pieces))


@lru_cache(1)
def _decimals(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    written = [b"%d," % i for i in range(size)]
    lengths = np.array([len(w) for w in written], np.int64)
    return np.frombuffer(b"".join(written), np.uint8), np.cumsum(lengths) - lengths, lengths


def write_groups(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;`` for each group end to end, and where each of the tokens, in the order written, starts."""
    before_a, before_b = (np.concatenate([[0], e[:-1]]) for e in (ends_a, ends_b))
    ids = np.empty(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + np.repeat(before_b, ends_a - before_a)] = a
    ids[np.arange(len(b)) + np.repeat(ends_a, ends_b - before_b)] = b
    digits, starts, lengths = _decimals(1 << 17)
    out, places = gather(digits, starts[ids], lengths[ids]), np.concatenate([[0], np.cumsum(lengths[ids])])
    out[places[ends_a + before_b] - 1] = ord("|")
    out[places[ends_a + ends_b] - 1] = ord(";")
    return out, places


def _align(tokenizer: str, model: bytes) -> Callable:
    """Align one block of documents at a time and count, for each linked pair of ids, the documents that hold it."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, block = byte_level(tokenizer), sentence_pieces(model), TaskContext.get().partitionId() << 32
        for batch in chunks(batches, size=BLOCK_BYTES):
            texts = Texts(pa.array([" " + t if t else "" for t in batch.column("text").to_pylist()], pa.string()))
            (a, bounds_a, whole_a), (b, bounds_b, whole_b) = first.encode(texts), second.encode(texts)
            good = (whole_a & whole_b).astype(np.int64)
            a, b = (ids[np.repeat(good, np.diff(bounds)) == 1] for ids, bounds in ((a, bounds_a), (b, bounds_b)))
            n_a, n_b = np.diff(bounds_a) * good, np.diff(bounds_b) * good
            bounds_a, bounds_b = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
            to_a, to_b = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])

            ends_a, ends_b = shared_ends(to_a, to_b)
            written, places = write_groups(a, b, ends_a, ends_b)
            spans = places[bounds_a + bounds_b]
            n_groups = np.diff(np.searchsorted(ends_a, bounds_a, "right"))

            # Every offset where a token of either side starts opens one link.
            starts_a, starts_b = to_a - first.lengths[a], to_b - second.lengths[b]
            starts = np.union1d(starts_a, starts_b)
            of_a, of_b = (np.searchsorted(s, starts, "right") - 1 for s in (starts_a, starts_b))
            doc = np.searchsorted(bounds_a, of_a, "right") - 1
            keys, place = np.unique(pair_keys(a[of_a], b[of_b]), return_inverse=True)
            held, times = np.unique(place * len(batch) + doc, return_counts=True)
            place, doc = np.divmod(held, len(batch))
            yield pa.RecordBatch.from_pydict({
                "block": [block], "keys": [pack_keys(keys)], "counts": [pack(np.bincount(place, minlength=len(keys)))],
                "docs": [pack(doc)], "times": [pack(times)],
                "rows": [[
                    dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), row)) for row in zip(
                        batch.column("doc_id").to_pylist(), n_a.tolist(), n_b.tolist(), n_groups.tolist(), (n_a + n_b - n_groups).tolist(),
                        [hashlib.sha256(written[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(spans[:-1], spans[1:])],
                    )
                ]],
            }, schema=_BLOCK)
            block += 1

    return align


_ROW = [("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string())]
_BLOCK = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("keys", "counts", "docs", "times")), ("rows", pa.list_(pa.struct(_ROW)))])
_ROW_DDL = "doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A key of its own for each pair of ids; pairs with the same first id share their upper 32 bits."""
    return (a.astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)) << np.uint64(32) | b.astype(np.uint64)


def best_of_first(keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Twice each pair's sum, plus one if no other pair with the same first id has more."""
    first = keys >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
    most = np.repeat(np.maximum.reduceat(sums, starts), np.diff(np.append(starts, len(keys))))
    return 2 * sums + (sums == most)


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            replies, _ = read_replies(block["replies"])
            doc, times, n = unpack(block["docs"]).astype(np.int64), unpack(block["times"]).astype(np.int64), len(block["rows"])
            reply = np.repeat(replies, unpack(block["counts"]).astype(np.int64))
            order = np.argsort(doc, kind="stable")
            bounds = np.searchsorted(doc[order], np.arange(n + 1))
            best, total = (np.diff(np.concatenate([[0], np.cumsum((x * times)[order])])[bounds]) for x in (reply & 1, reply >> 1))
            rows = pa.RecordBatch.from_pylist(block["rows"], schema=pa.schema(_ROW))
            yield rows.add_column(5, "n_best", pa.array(best, pa.int64())).add_column(6, "count_sum", pa.array(total, pa.int64()))


def aligned_tokens(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """One row per document: how its tokens by a byte-level BPE tokenizer (A) and by a sentencepiece model (B) match.

    The text is read with a space before it. Offsets where tokens of both
    sides end cut it into ``n_groups`` groups; ``n_links`` pairs of an A and a
    B token share bytes. A pair of ids counts once for each document that
    links it. ``n_best`` are the links whose A id has no B id with a higher
    count, ``count_sum`` adds up the counts of all links, and
    ``groups_sha256`` is the digest of the groups written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that either side's tokens do not give
    back byte for byte, have no tokens: zeros, and an empty digest. Every row
    counts as a document of its own, whatever its ``doc_id`` (an integer or null).
    """
    with open(tokenizer_file, encoding="utf-8") as t, open(model_file, "rb") as m:
        files = docs.sparkSession.sparkContext.broadcast((t.read(), m.read()))
    blocks = stored(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(
        lambda batches: _align(*files.value)(batches),
        f"block long, keys binary, counts binary, docs binary, times binary, rows array<struct<{_ROW_DDL}>>",
    ), "aligned-blocks")
    weighed = blocks.drop("keys").join(totals(blocks, best_of_first).hint("merge"), "block", "left")
    return weighed.mapInArrow(_weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
