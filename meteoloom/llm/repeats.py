"""Remove passages that an earlier document already holds, by windows of growing length.

Windows are compared by hash in two lengths, the second twice the first less
one shared word. At the first length every long window is represented by the
smallest hash among its short windows, so equal long windows have equal
representatives. Only long windows whose representative occurs in several
documents are extended and compared themselves.

Documents are dealt out in blocks. A block asks about each distinct hash once,
however often it holds it, and gets back the first document of every hash that
is shared; a passage that very many documents share costs one entry a block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.llm.arrays import NON_SPACE, Texts, Words, covered
from meteoloom.llm.exchange import tasks
from meteoloom.llm.pretokens import gather

WINDOW_WORDS = 13
BLOCKS_PER_TASK = 4
NO_ID = np.iinfo(np.int64).max
ASKED = "block int, bucket int, entries binary"


class _Block:
    """Words and windows of one block of documents."""

    def __init__(self, docs: pa.Table, size: int):
        self.ids = docs.column("doc_id").fill_null(NO_ID).to_numpy()
        self.texts = Texts(docs.column("text").combine_chunks())
        self.words = Words(self.texts, NON_SPACE)
        hashes, short = self.words.hashes(), (size + 1) // 2
        self.first, self.long = self.words.windows(hashes, size)
        at, values = self.words.windows(hashes, short)
        by_word = np.zeros(len(self.words), np.uint64)
        by_word[at] = values
        self.short = np.minimum.reduce([by_word[self.first + i] for i in range(size - short + 1)])
        self.doc = self.ids[self.words.text_of[self.first]]


def ask(block: int, keys: np.ndarray, docs: np.ndarray, buckets: int) -> pa.Table:
    """Each distinct key with the first and last document that hold it here, dealt out by hash."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    last = np.append(new[1:], len(keys)) - 1 if len(keys) else new
    entries = np.stack([keys[new].view(np.int64), docs[new], docs[last]])
    bucket = (keys[new] % np.uint64(buckets)).astype(np.int64)
    entries = entries[:, np.argsort(bucket, kind="stable")]
    parts = np.split(entries, np.cumsum(np.bincount(bucket, minlength=buckets))[:-1], axis=1)
    full = np.flatnonzero([p.size for p in parts]).astype(np.int32)
    return pa.table({"block": np.full(len(full), block, np.int32), "bucket": full, "entries": pa.array([parts[i].tobytes() for i in full], pa.binary())})


def answer(batches):
    """For every block, the keys it asked about that several documents hold, with the first of those documents; one row a block."""
    blocks, parts = [], []
    for batch in batches:
        blocks += batch.column("block").to_pylist()
        parts += [np.frombuffer(x, np.int64).reshape(3, -1) for x in batch.column("entries").to_pylist()]
    if not parts:
        return
    keys, first, last = np.concatenate(parts, axis=1)
    blocks, place = np.unique(np.array(blocks, np.int32), return_inverse=True)
    asked = np.repeat(place, [p.shape[1] for p in parts])
    order = np.argsort(keys, kind="stable")
    keys, first, last, asked = keys[order], first[order], last[order], asked[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if len(starts):
        sizes = np.diff(np.append(starts, len(keys)))
        first, last = np.repeat(np.minimum.reduceat(first, starts), sizes), np.repeat(np.maximum.reduceat(last, starts), sizes)
    shared = first < last
    found, asked = np.stack([keys[shared], first[shared]]), asked[shared]
    found = found[:, np.argsort(asked, kind="stable")]
    parts = np.split(found, np.cumsum(np.bincount(asked, minlength=len(blocks)))[:-1], axis=1)
    full = [i for i, part in enumerate(parts) if part.size]
    yield pa.RecordBatch.from_pydict({"block": blocks[full], "answer": pa.array([parts[i].tobytes() for i in full], pa.binary())})


def first_holders(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """First holder of each key, or NO_ID where no other one has it."""
    parts = [np.frombuffer(x, np.int64).reshape(2, -1) for x in answers.column("answer").to_pylist()]
    known, first = np.concatenate([np.zeros((2, 0), np.int64), *parts], axis=1)
    if not len(known):
        return np.full(len(keys), NO_ID)
    order = np.argsort(known.view(np.uint64))
    known, first = known.view(np.uint64)[order], first[order]
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, first[at], NO_ID)


def without_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed``, and SHA-256 of the words kept, joined by single spaces.

    A word is removed if a window of ``window_words`` words that covers it
    also starts in a document with a smaller ``doc_id`` (an integer). A null
    id comes after all others. Null and empty texts have no words.
    """
    n = tasks(docs.sparkSession)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS_PER_TASK * n)).cast("int")
    dealt = docs.select(F.col("doc_id").cast("long"), "text").withColumn("block", block).repartition(n, "block")

    def short(group: pa.Table) -> pa.Table:
        own = _Block(group, window_words)
        return ask(group.column("block")[0].as_py(), own.short, own.doc, n)

    def long(group: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(group):
            return ask(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), n)
        own = _Block(group, window_words)
        alive = first_holders(own.short, answers) < NO_ID
        return ask(group.column("block")[0].as_py(), own.long[alive], own.doc[alive], n)

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Block(group, window_words)
        gone = own.first[first_holders(own.long, answers) < own.doc]
        words, removed = own.words, covered(len(own.words), gone, gone + window_words)
        lengths = (words.ends - words.starts)[~removed] + 1
        kept = gather(np.append(own.texts.data, np.uint8(32)), words.starts[~removed], lengths)
        kept[np.cumsum(lengths) - 1] = 32
        n_removed = np.bincount(words.text_of[removed], minlength=len(group))
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(words.counts - n_removed)])]
        return pa.table([
            group.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(n_removed.astype(np.int64)),
            pa.array([hashlib.sha256(kept[a : max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string()),
        ], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    def answered(asked: DataFrame) -> DataFrame:
        return asked.repartition(n, "bucket").mapInArrow(answer, "block int, answer binary")

    by_block = dealt.groupBy("block")
    shared = answered(by_block.applyInArrow(short, ASKED))
    repeated = answered(by_block.cogroup(shared.groupBy("block")).applyInArrow(long, ASKED))
    return by_block.cogroup(repeated.groupBy("block")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string")
