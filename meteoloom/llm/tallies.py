"""Corpus-wide totals of 64-bit keys, for blocks of documents that each know their own counts.

A block states each of its keys once, in ascending order and difference-coded.
The keys are dealt out by ranges, summed where they meet, and every block gets
its replies back in the order of its keys. No task sees all keys, and a key
that every document holds costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.llm.exchange import tasks

BUCKETS_PER_TASK = 4


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers as compressed planes of bytes, because high bytes vary little."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys, by their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def deal(buckets: int):
    """Split every block's keys and counts into ``buckets`` ranges of equal width."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("block", "keys", "counts"))):
                keys, counts = unpack_keys(keys), unpack(counts)
                ends = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                full = [b for b in range(buckets) if ends[b] < ends[b + 1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block] * len(full), pa.int64()), pa.array(full, pa.int32()),
                    *(pa.array([write(x[ends[b] : ends[b + 1]]) for b in full], pa.binary()) for write, x in ((pack_keys, keys), (pack, counts))),
                ], names=["block", "bucket", "keys", "counts"])

    return deal


def sums_of(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All distinct keys of one range in ascending order, with their sums over the blocks."""
    keys = np.concatenate([unpack_keys(x) for x in group.column("keys").to_pylist()])
    counts = np.concatenate([unpack(x) for x in group.column("counts").to_pylist()]).astype(np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts)


Reply = Callable[[np.ndarray, np.ndarray], np.ndarray]


def totals(blocks: DataFrame, reply: Reply = lambda keys, sums: sums) -> DataFrame:
    """One row per ``block`` that has keys: ``replies``, to be read by ``read_replies``.

    ``blocks`` holds ``block`` (a long, unique), ``keys`` (distinct, by
    ``pack_keys``) and ``counts`` (by ``pack``). ``reply`` takes all distinct
    keys of a range with their sums and returns a number for each; keys that share their
    upper 32 bits always come together. Zero says that a key is of no interest.
    For every other key, one of the blocks that hold it is chosen.
    """
    n = BUCKETS_PER_TASK * tasks(blocks.sparkSession)

    def answer(group: pa.Table) -> pa.Table:
        parts = [unpack_keys(x) for x in group.column("keys").to_pylist()]
        counts = np.concatenate([unpack(x) for x in group.column("counts").to_pylist()]).astype(np.int64)
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        found = np.empty(len(keys), np.int64)
        replies = reply(ordered[starts], np.add.reduceat(counts[order], starts))
        found[order] = np.repeat(2 * replies, np.diff(np.append(starts, len(keys))))
        found[order[starts]] += replies > 0
        ends = np.cumsum([len(p) for p in parts])
        return pa.table([
            group.column("block"), group.column("bucket"), pa.array([pack(x) for x in np.split(found, ends[:-1])], pa.binary())
        ], names=["block", "bucket", "reply"])

    asked = blocks.select("block", "keys", "counts").mapInArrow(deal(n), "block long, bucket int, keys binary, counts binary")
    answered = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket int, reply binary")
    return answered.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "reply")))["reply"].alias("replies"))


def read_replies(replies: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
    """The reply to each key of a block, and whether this block is the one chosen for it."""
    found = np.concatenate([np.zeros(0, np.uint64), *map(unpack, replies or [])]).astype(np.int64)
    return found >> 1, found & 1 == 1
