"""Find benchmark text inside documents by a prefix-filtered containment join.

A benchmark item is cut into windows of 13 consecutive words (a shorter item
is one window). A window lies in a document only if all its shingles do, so
joining on one shingle per window suffices: its necessary prefix is the
rarest one, by counts over all documents. Matches give a start position in
the document; those that do not fit between the document's ends are dropped
and the rest are compared word by word over the whole window.

Windows are sent to the tasks in blocks of bounded size, and every block
meets every document, so a large benchmark adds passes, not memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.llm.arrays import ALPHANUMERIC, Texts, Words, chunks, covered, hash_slices
from meteoloom.llm.exchange import stored, with_columns

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
BLOCK_WINDOWS = 200_000


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(Texts(batch.column("text")), ALPHANUMERIC, fold=True)
            hashes, ids, windows = words.hashes(), [], []
            for item, lo, hi in zip(batch.column("item").to_pylist(), words.bounds[:-1], words.bounds[1:]):
                for start in range(lo, max(hi - size, lo) + 1) if hi > lo else ():
                    ids.append(item)
                    windows.append(hashes[start : min(start + size, hi)].tobytes())
            yield pa.RecordBatch.from_pydict({"item": pa.array(ids, pa.string()), "words": pa.array(windows, pa.binary())})

    return cut


class Windows:
    """One block of benchmark windows, grouped by length."""

    def __init__(self, rows: list):
        self.items = np.array([r["item"] or "" for r in rows], object)
        self.words = [np.frombuffer(r["words"], np.uint64) for r in rows]
        self.by_length: dict[int, np.ndarray] = {}
        lengths = np.array([len(w) for w in self.words], np.int64)
        for length in np.unique(lengths):
            self.by_length[int(length)] = np.flatnonzero(lengths == length)

    def shingles(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each length: shingle size, the windows, their word matrix, and their shingles' hashes by offset."""
        for length, members in self.by_length.items():
            size = min(length, SHINGLE_WORDS)
            matrix = np.stack([self.words[i] for i in members])
            starts = (np.arange(len(members))[:, None] * length + np.arange(length - size + 1)).ravel()
            yield size, members, matrix, hash_slices(matrix.ravel(), starts, starts + size).reshape(len(members), -1)


def _frequencies(docs: DataFrame, block: Windows) -> dict[int, int]:
    """How often each shingle of the block occurs over all documents."""
    wanted: dict[int, np.ndarray] = {}
    for size, _, _, hashes in block.shingles():
        wanted[size] = np.union1d(wanted.get(size, np.zeros(0, np.uint64)), hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
        for batch in chunks(batches):
            words = Words(Texts(batch.column("text")), ALPHANUMERIC, fold=True)
            hashes = words.hashes()
            for size, keys in wanted.items():
                _, found = words.windows(hashes, size)
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                totals[size] += np.bincount(at[keys[at] == found], minlength=len(keys))
        for size, keys in wanted.items():
            seen = totals[size] > 0
            yield pa.RecordBatch.from_pydict({"shingle": keys[seen].view(np.int64), "n": totals[size][seen]})

    if not wanted:
        return {}
    rows = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).collect()
    return {r["shingle"]: r["n"] for r in rows}


def _prefixes(block: Windows, counts: dict[int, int]) -> list[tuple]:
    """Per length: the rarest shingle of each window in ascending order, its offset, the words and the items."""
    out = []
    for size, members, matrix, hashes in block.shingles():
        distinct, at = np.unique(hashes, return_inverse=True)
        rarity = np.array([counts.get(int(h), 0) for h in distinct.view(np.int64)])[at].reshape(hashes.shape)
        offset = rarity.argmin(1)
        prefix = hashes[np.arange(len(members)), offset]
        order = np.argsort(prefix, kind="stable")
        out.append((size, prefix[order], offset[order], matrix[order], block.items[members][order]))
    return out


def _find(words: Words, hashes: np.ndarray, prefixes: list[tuple]) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Verified occurrences: first words, window length and items."""
    limit = np.repeat(words.bounds[1:], words.counts)
    floor = np.repeat(words.bounds[:-1], words.counts)
    for size, prefix, offset, matrix, items in prefixes:
        first, found = words.windows(hashes, size)
        lo, hi = np.searchsorted(prefix, found, "left"), np.searchsorted(prefix, found, "right")
        match = np.flatnonzero(hi > lo)
        n = (hi - lo)[match]
        window = np.repeat(lo[match] - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(first[match], n)
        start, length = at - offset[window], matrix.shape[1]
        fits = (start >= floor[at]) & (start + length <= limit[at])
        start, window = start[fits], window[fits]
        for part in range(0, len(start), 100_000):
            s, w = start[part : part + 100_000], window[part : part + 100_000]
            same = (hashes[s[:, None] + np.arange(length)] == matrix[w]).all(1)
            yield s[same], length, items[w[same]]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` words inside benchmark windows, and the ``items`` found.

    ``benchmark`` has ``item_id`` and ``text``; items with equal ids count
    once, a null id reads as the empty string, and null or wordless texts
    match nothing. ``items`` is sorted as text.
    """
    cut = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(_cut(window_words), "item string, words binary")
    windows = stored(cut.distinct(), "benchmark")
    blocks = max(1, -(-windows.count() // block_windows))
    windows = windows.withColumn("block", F.pmod(F.xxhash64("words"), F.lit(blocks)))
    final = with_columns(docs, ("n_words", "long"), ("n_hit", "long"), ("items", "array<string>"))
    carried = with_columns(docs, ("text", "string"), ("hits", "binary"), ("items", "array<string>"))
    spans = docs.select("doc_id", "text", F.lit(b"").alias("hits"), F.array().cast("array<string>").alias("items"))
    for number in range(blocks):
        block = Windows(windows.where(F.col("block") == number).collect())
        prefixes = docs.sparkSession.sparkContext.broadcast(_prefixes(block, _frequencies(docs, block)))
        last = number == blocks - 1

        def mark(batches: Iterator[pa.RecordBatch], prefixes=prefixes, last=last) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                words = Words(Texts(batch.column("text")), ALPHANUMERIC, fold=True)
                text_of, hashes = words.text_of, words.hashes()
                items = [set(x) for x in batch.column("items").to_pylist()]
                hit = np.zeros(len(words), bool)
                for i, earlier in enumerate(batch.column("hits").to_pylist()):
                    hit[words.bounds[i] + np.frombuffer(earlier, np.int64)] = True
                for start, length, found in _find(words, hashes, prefixes.value):
                    hit |= covered(len(words), start, start + length)
                    for text, item in set(zip(text_of[start].tolist(), found.tolist())):
                        items[text].add(item)
                names = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
                if last:
                    counts = np.bincount(text_of[hit], minlength=len(batch))
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(counts.astype(np.int64)), names], names=final.names)
                else:
                    kept = [np.flatnonzero(hit[lo:hi]).tobytes() for lo, hi in zip(words.bounds[:-1], words.bounds[1:])]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(kept, pa.binary()), names], names=carried.names)

        spans = spans.mapInArrow(mark, final if last else carried)
    return spans


def contaminated(n_hit="n_hit", n_words="n_words"):
    """At least one word in twenty lies inside a benchmark window."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
