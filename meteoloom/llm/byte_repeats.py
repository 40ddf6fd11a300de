"""Remove every long run of bytes that the corpus holds more than once, by suffix arrays.

A suffix array finds repeats only inside its own text, so text that may repeat
has to meet first. Each window of ``WINDOW_BYTES`` bytes is anchored at the
smallest hash among the short strings inside it; equal windows have equal
anchors. Neighbouring windows with one anchor form a segment. Segments whose
anchor string occurs once in the corpus are left out, equal segments are
counted and sent once, and the others are dealt out by anchor into shards.
Every shard is sorted by itself, and the common prefixes of its suffixes show
which windows repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.llm.arrays import Texts, covered, hash_bytes, runs
from meteoloom.llm.exchange import tasks
from meteoloom.llm.pretokens import gather
from meteoloom.llm.repeats import ASKED, BLOCKS_PER_TASK, NO_ID, answer, ask, first_holders
from meteoloom.llm.suffix_arrays import repeated_windows

WINDOW_BYTES = 200
ANCHOR_BYTES = 50
SHARD_BYTES = 1 << 22
NO_TEXT = 0xFF


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest value of every ``width`` neighbours."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:n], values[width - reach :][:n])


class _Segments:
    """Segments of one block of documents: start, number of windows, end, anchor and hash of the bytes."""

    def __init__(self, docs: pa.Table):
        self.texts = Texts(docs.column("text").combine_chunks())
        data, offsets = self.texts.data, self.texts.offsets
        self.anchors, self.anchor_at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        first, lowest = np.zeros(0, np.int64), self.anchors
        if len(data) >= WINDOW_BYTES:
            at, width = np.arange(len(data) - ANCHOR_BYTES + 1), WINDOW_BYTES - ANCHOR_BYTES + 1
            short = hash_bytes(data, at, at + ANCHOR_BYTES) | np.uint64(1)
            lowest = _slide(np.minimum, short, width)
            self.anchor_at = np.flatnonzero(_slide(np.maximum, np.pad(lowest, width - 1), width) == short)
            self.anchors = short[self.anchor_at]
            first = np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets))[: len(lowest)] - np.arange(len(lowest)) >= WINDOW_BYTES)
            lowest = lowest[first]
        new = np.ones(len(first), bool)
        new[1:] = (lowest[1:] != lowest[:-1]) | (first[1:] != first[:-1] + 1)
        place = np.arange(len(first))
        new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % WINDOW_BYTES == 0
        opens = np.flatnonzero(new)
        self.start, self.key = first[opens], lowest[opens]
        self.end = self.start + np.diff(np.append(opens, len(first))) - 1 + WINDOW_BYTES
        self.hash = hash_bytes(data, self.start, self.end)


def _anchors(docs: pa.Table, buckets: int) -> pa.Table:
    """Ask where else the anchor strings of a block occur."""
    own, block = _Segments(docs), docs.column("block")[0].as_py()
    return ask(block, own.anchors, own.anchor_at + (block << 40), buckets)


def _candidates(docs: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """Distinct segments of a block whose anchor occurs again, with their count, dealt out by anchor."""
    rows = {"block": [], "bucket": [], "entries": [], "text": []}
    if len(docs):
        own = _Segments(docs)
        again = np.flatnonzero(first_holders(own.key, answers) < NO_ID)
        _, one, count = np.unique(own.hash[again], return_index=True, return_counts=True)
        one = again[one]
        bucket = (own.key[one] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))
        data = np.append(own.texts.data, np.uint8(NO_TEXT))
        for b in np.flatnonzero(np.diff(ends, prepend=0)):
            part = order[ends[b - 1] if b else 0 : ends[b]]
            at = one[part]
            sizes = own.end[at] - own.start[at] + 1
            text = gather(data, own.start[at], sizes)
            text[np.cumsum(sizes) - 1] = NO_TEXT
            entries = np.stack([own.key[at].view(np.int64), own.hash[at].view(np.int64), sizes, count[part]])
            for name, value in zip(rows, (docs.column("block")[0].as_py(), int(b), entries.tobytes(), text.tobytes())):
                rows[name].append(value)
    return pa.table(rows, schema=pa.schema({"block": pa.int32(), "bucket": pa.int32(), "entries": pa.binary(), "text": pa.binary()}))


def _shard_runs(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Rows (segment, first window, end) for the runs of repeated windows among the given segments."""
    ends = np.cumsum(size)
    mask = repeated_windows(gather(data, start, size), WINDOW_BYTES)
    mask &= np.repeat(ends, size) - np.arange(len(mask)) > WINDOW_BYTES
    opens, closes = runs(mask)
    segment = np.searchsorted(ends, opens, "right")
    before = (ends - size)[segment]
    return np.stack([segment, opens - before, closes - before])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every block, the runs of repeated windows in the segments that it sent."""
    blocks, entries, texts = [], [], []
    for batch in batches:
        blocks += batch.column("block").to_pylist()
        entries += [np.frombuffer(x, np.int64).reshape(4, -1) for x in batch.column("entries").to_pylist()]
        texts += [np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column("text")]
    if not blocks:
        return
    key, digest, size, count = np.concatenate(entries, axis=1)
    data, start = np.concatenate(texts), np.cumsum(size) - size
    del texts
    order = np.lexsort((digest, key))
    new = np.ones(len(order), bool)
    new[1:] = (digest[order][1:] != digest[order][:-1]) | (key[order][1:] != key[order][:-1])
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new) - 1
    whole = np.add.reduceat(count[order], np.flatnonzero(new)) > 1
    key, start, size = key[order][new], start[order][new], size[order][new]

    alone = np.diff(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])))
    open_ones = np.flatnonzero(~(np.repeat(alone, alone) == 1) | ~whole)
    own_key = key[open_ones]
    key_start = np.maximum.accumulate(np.where(np.concatenate([[True], own_key[1:] != own_key[:-1]])[: len(own_key)], np.arange(len(own_key)), 0))
    shard = ((np.cumsum(size[open_ones]) - size[open_ones]) // SHARD_BYTES)[key_start]
    found = [np.stack([np.flatnonzero(whole), np.zeros(whole.sum(), np.int64), size[whole] - WINDOW_BYTES])]
    for part in np.split(open_ones, np.flatnonzero(np.diff(shard)) + 1):
        if len(part):
            segment, first, end = _shard_runs(data, start[part], size[part])
            partly = ~whole[part[segment]]
            found.append(np.stack([part[segment], first, end])[:, partly])
    segment, first, end = np.concatenate(found, axis=1)
    by_segment = np.argsort(segment, kind="stable")
    segment, first, end = segment[by_segment], first[by_segment], end[by_segment]
    left, right = np.searchsorted(segment, kind), np.searchsorted(segment, kind, "right")
    bounds = np.cumsum([0, *(e.shape[1] for e in entries)])
    for block, a, b in zip(blocks, bounds[:-1], bounds[1:]):
        at = gather(np.arange(len(segment)), left[a:b], (right - left)[a:b])
        packed = np.stack([np.repeat(digest[a:b], (right - left)[a:b]), first[at], end[at]])
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "answer": pa.array([packed.tobytes()], pa.binary())})


def _remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Cut the repeated windows out of a block's documents."""
    own = _Segments(docs)
    data, offsets = own.texts.data, own.texts.offsets
    parts = [np.frombuffer(x, np.int64).reshape(3, -1) for x in answers.column("answer").to_pylist()]
    digest, first, end = np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1)
    order = np.argsort(digest.view(np.uint64), kind="stable")
    digest, first, end = digest.view(np.uint64)[order], first[order], end[order]
    left = np.searchsorted(digest, own.hash)
    number = np.searchsorted(digest, own.hash, "right") - left
    at, start = gather(np.arange(len(digest)), left, number), np.repeat(own.start, number)
    gone = covered(len(data), start + first[at], start + end[at] - 1 + WINDOW_BYTES)
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    opens[firsts] = gone[firsts]
    n_removed = own.texts.per_text(np.flatnonzero(gone))
    kept, bounds = data[~gone], offsets - np.concatenate([[0], np.cumsum(n_removed)])
    return pa.table([
        docs.column("doc_id"), pa.array(np.diff(offsets)), pa.array(n_removed), pa.array(own.texts.per_text(np.flatnonzero(opens))),
        pa.array([hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])], pa.string()),
    ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` and SHA-256 of the bytes kept.

    A byte of the UTF-8 text is removed if a string of ``WINDOW_BYTES`` bytes
    that covers it also starts anywhere else, in the same document or another
    one. All copies go, the first included. ``doc_id`` is an integer; rows that
    repeat an id, or have none, are documents of their own. Null texts are empty.
    """
    n = tasks(docs.sparkSession)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS_PER_TASK * n)).cast("int")
    by_block = docs.select(F.col("doc_id").cast("long"), "text").withColumn("block", block).repartition(n, "block").groupBy("block")

    def anchors(group: pa.Table) -> pa.Table:
        return _anchors(group, n)

    def candidates(group: pa.Table, answers: pa.Table) -> pa.Table:
        return _candidates(group, answers, n)

    again = by_block.applyInArrow(anchors, ASKED).repartition(n, "bucket").mapInArrow(answer, "block int, answer binary")
    sent = by_block.cogroup(again.groupBy("block")).applyInArrow(candidates, f"{ASKED}, text binary")
    repeats = sent.repartition(n, "bucket").mapInArrow(_compare, "block int, answer binary")
    return by_block.cogroup(repeats.groupBy("block")).applyInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
