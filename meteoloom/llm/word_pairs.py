"""How well the words of a document follow each other, judged by all other documents of its language.

A word's probability after another is (n(pair) + PRIOR / VOCABULARY) divided by
(n(first word) + PRIOR), where the counts leave the document itself out. Its
logarithm is a sum of one term a pair and one term a first word, so every
distinct pair and word of a document is sent once to the task that its hash
names, counted there in a sorted array, and only the sums come back. The arrays
grow with the corpus and are split over as many tasks as the session has.

Most first words are common ones. The counts of the COMMON_WORDS most frequent
are known to every task, which adds their terms itself and sends the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.llm.arrays import ALPHANUMERIC, BLOCK_BYTES, Texts, Words, chunks, hash_bytes, mix
from meteoloom.llm.exchange import tasks
from meteoloom.llm.tallies import deal, pack, pack_keys, sums_of, unpack, unpack_keys

PRIOR = 1e4
VOCABULARY = 1e6
COMMON_WORDS = 1 << 20
HELD_KEYS = 1 << 21
MOST_TEXTS = 1 << 14

_WORD_BITS = ~np.uint64(0xFFFF)
_MESSAGE = "bucket int, chunk long, rows binary, entries binary, counts binary"


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and hash of every two neighbouring words; equal words of two languages differ."""
    texts, langs = Texts(batch.column("text")), Texts(batch.column("lang"))
    words = Words(texts, ALPHANUMERIC, fold=True)
    seeds = mix(hash_bytes(langs.data, langs.offsets[:-1], langs.offsets[1:]))
    hashes = mix(words.hashes() ^ seeds[words.text_of]) | np.uint64(1)
    first, pairs = words.windows(hashes, 2)
    return words.text_of[first], mix(hashes[first]) & _WORD_BITS, pairs


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count first words, chunk by chunk, and state them once they fill HELD_KEYS places."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def stated() -> pa.RecordBatch:
        keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in held]), minlength=len(keys)).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_pydict({"block": [0], "keys": [pack_keys(keys)], "counts": [pack(counts)]})

    for batch in chunks(batches):
        held.append(np.unique(_pairs(batch)[1], return_counts=True))
        if sum(len(k) for k, _ in held) >= HELD_KEYS:
            yield stated()
    if held:
        yield stated()


def dealt_words(docs: DataFrame, buckets: int) -> DataFrame:
    """First words and their counts, dealt out by ranges of keys.

    Counting and dealing are one Python step: as two, each would hold a worker process of its own in every running task.
    """
    return docs.select("lang", "text").mapInArrow(
        lambda batches: deal(buckets)(_count(batches)), "block long, bucket int, keys binary, counts binary"
    )


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys of the most frequent first words, and their counts; at most ``most``, each range of keys giving its share."""
    n = tasks(docs.sparkSession)

    def top(group: pa.Table) -> pa.Table:
        keys, sums = sums_of(group)
        best = np.lexsort((keys, -sums))[: most // n]
        return pa.table({"key": keys[best].view(np.int64), "n": sums[best]})

    found = dealt_words(docs, n).groupBy("bucket").applyInArrow(top, "key long, n long").toArrow()
    keys, counts = (found.column(c).to_numpy() for c in ("key", "n"))
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], counts[order]


def _send(buckets: int, common):
    """Deal every chunk's entries out by hash; 32 bits of the hash go along besides the bucket, and odd hashes are pairs."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = common.value
        small = (batch.slice(at, MOST_TEXTS) for batch in chunks(batches, size=BLOCK_BYTES) for at in range(0, len(batch), MOST_TEXTS))
        for number, batch in enumerate(small):
            text_of, heads, pairs = _pairs(batch)
            words, word = np.unique(heads, return_inverse=True)
            at = np.searchsorted(known, words)
            is_common = np.append(known, np.uint64(0))[at] == words
            here = is_common[word]
            codes, own = np.unique(text_of[here] * max(len(words), 1) + word[here], return_counts=True)
            text, place = np.divmod(codes, max(len(words), 1))
            sums = np.bincount(text, -own * np.log(totals[at[place]] - own + PRIOR), minlength=len(batch))

            keys = np.concatenate([pairs | np.uint64(1), mix(heads[~here]) & ~np.uint64(1)])
            text = np.concatenate([text_of, text_of[~here]]).astype(np.uint64)
            bucket = (keys >> np.uint64(33)) % np.uint64(buckets)
            # Buckets stand above 14 bits for the text and 32 for the hash, so one sort groups the messages.
            keys, counts = np.unique(bucket << np.uint64(46) | text << np.uint64(32) | keys & np.uint64(0xFFFFFFFF), return_counts=True)
            ends = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(46))
            chunk = (TaskContext.get().partitionId() << 32) + number
            rows = np.stack([batch.column("row").to_numpy(), np.bincount(text_of, minlength=len(batch)), sums.view(np.int64)]).tobytes()
            home = chunk % buckets
            full = [b for b in range(buckets) if b == home or ends[b] < ends[b + 1]]
            yield pa.RecordBatch.from_arrays([
                pa.array(full, pa.int32()), pa.array(np.full(len(full), chunk)), pa.array([rows if b == home else None for b in full], pa.binary()),
                pa.array([pack_keys(keys[ends[b] : ends[b + 1]] & np.uint64((1 << 46) - 1)) for b in full], pa.binary()),
                pa.array([pack(counts[ends[b] : ends[b + 1]]) for b in full], pa.binary()),
            ], names=["bucket", "chunk", "rows", "entries", "counts"])

    return send


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one task's entries over all chunks, and sum each text's terms."""
    buckets, numbers, rows, texts, hashes, own = [], [], [], [], [], []
    for batch in batches:
        buckets += batch.column("bucket").to_pylist()
        numbers += batch.column("chunk").to_pylist()
        rows += batch.column("rows").to_pylist()
        for entries, counts in zip(batch.column("entries"), batch.column("counts")):
            keys = unpack_keys(entries.as_py())
            texts.append((keys >> np.uint64(32)).astype(np.uint16))
            hashes.append(keys.astype(np.uint32))
            own.append(unpack(counts.as_py()).astype(np.uint32))
    if not buckets:
        return
    # The bucket is part of the key, so that buckets which share a task stay apart.
    keys = np.concatenate(hashes) | np.repeat(np.array(buckets, np.uint64) << np.uint64(32), [len(h) for h in hashes])
    del hashes
    own = np.concatenate(own)
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else order
    del ordered
    others = np.empty(len(keys), np.int64)
    if len(keys):
        others[order] = np.repeat(np.add.reduceat(own[order], starts, dtype=np.int64), np.diff(np.append(starts, len(keys))))
    others -= own
    pair = (keys & np.uint64(1)).astype(bool)
    del keys, order
    terms = np.log(others + np.where(pair, PRIOR / VOCABULARY, PRIOR))
    terms *= own
    terms[~pair] *= -1
    found, sums, end = [], [], 0
    for text in texts:
        first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else np.zeros(0, np.int64)
        found.append(text[first].tobytes())
        sums.append(np.add.reduceat(terms[end : end + len(text)], first).astype(np.float32).tobytes() if len(text) else b"")
        end += len(text)
    yield pa.RecordBatch.from_arrays([
        pa.array(numbers, pa.int64()), pa.array(rows, pa.binary()), pa.array(found, pa.binary()), pa.array(sums, pa.binary())
    ], names=["chunk", "rows", "texts", "sums"])


def _add(group: pa.Table) -> pa.Table:
    rows, n_pairs, known = np.frombuffer(next(x for x in group.column("rows").to_pylist() if x is not None), np.int64).reshape(3, -1)
    texts, sums = (np.frombuffer(b"".join(group.column(c).to_pylist()), kind) for c, kind in (("texts", np.uint16), ("sums", np.float32)))
    total = known.view(np.float64) + np.bincount(texts, sums, minlength=len(rows))
    return pa.table({"row": rows, "log_word_perplexity": pa.array(-total / np.maximum(n_pairs, 1), mask=n_pairs == 0)})


def word_perplexity(docs: DataFrame) -> DataFrame:
    """``log_word_perplexity`` of every ``row`` (a long) of ``docs``, from its ``text`` and ``lang``; null below two words."""
    n = tasks(docs.sparkSession)
    common = docs.sparkSession.sparkContext.broadcast(common_words(docs))
    sent = docs.select("row", "lang", "text").mapInArrow(_send(n, common), _MESSAGE).repartitionById(n, F.col("bucket"))
    return sent.mapInArrow(_judge, "chunk long, rows binary, texts binary, sums binary").groupBy("chunk").applyInArrow(_add, "row long, log_word_perplexity double")
