"""Exact duplicates: equal texts are combined in three steps, so that a text of any frequency stays spread out.

1. Each batch of documents is reduced to its distinct texts where it is read.
2. The texts left are dealt out by digest. A digest with very many of them is
   dealt out under several salts, in proportion to its share.
3. What the salts of one digest found is combined.

Equal digests only bring texts together: every step compares the texts
themselves. Texts travel once, except for one copy per salt of frequent ones.
Documents point to the text that stood for them in step 1, so their
results come back by a join in which no key is frequent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoloom.llm.arrays import Texts, chunks
from meteoloom.llm.exchange import stored, tasks

HELD_BYTES = 1 << 25
SHARES = 4


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def _reduce(digest: Callable[[bytes], bytes]):
    """Number every document, point it to the largest ``doc_id`` with its text in the same batch, and keep the text there alone."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in chunks(batches, size=HELD_BYTES):
            texts, ids = Texts(batch.column("text")), batch.column("doc_id").to_pylist()
            data, digests, groups = texts.data.tobytes(), [], {}
            for i, (start, end) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
                text = data[start:end]
                digests.append(digest(text))
                groups.setdefault((digests[-1], text), []).append(i)
            home, copies = np.zeros(len(batch), np.int64), [None] * len(batch)
            for members in groups.values():
                best = max(members, key=lambda i: (ids[i] is not None, ids[i] or 0, i))
                home[members], copies[best] = first + best, len(members)
            alone = pa.array([None if n is None else i for i, n in enumerate(copies)], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(first + np.arange(len(batch))), pa.array(home), pa.array(digests, pa.binary()),
                pa.array(copies, pa.int64()), batch.column("text").take(alone),
            ], names=["doc_id", "row", "home", "digest", "copies", "text"])
            first += len(batch)

    return reduce


def _combine(texts: DataFrame, *keys: str) -> DataFrame:
    """One row per distinct text under the keys: its best document, all copies, and the rows it was combined from."""
    return texts.groupBy(*keys, "text").agg(F.max("best").alias("best"), F.sum("copies").alias("copies"), F.collect_list("row").alias("rows"))


def exact_duplicates(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text, digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after ``normalise``; null counts
    as empty. The document with the largest ``doc_id`` (an integer) of each
    group is kept, and ``keep_id`` names it. A null id is smaller than all
    others; of rows that also share their id, one is kept.
    """
    n = tasks(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(normalise(F.col("text")), F.lit("")).alias("text"))
    rows = stored(texts.mapInArrow(_reduce(digest), "doc_id long, row long, home long, digest binary, copies long, text string"), "exact-rows")

    found = rows.where("copies IS NOT NULL").withColumn("best", F.struct("doc_id", "row"))
    share = max(found.count() // (SHARES * n), 1)
    # At most SHARES * n digests can hold more than one share, however large the corpus.
    frequent = found.groupBy("digest").count().where(F.col("count") > share).select("digest", F.ceil(F.col("count") / share).alias("salts"))
    salted = found.join(F.broadcast(frequent), "digest", "left").withColumn("salts", F.coalesce("salts", F.lit(1)))
    by_salt = _combine(salted.withColumn("salt", F.pmod(F.xxhash64("row"), F.col("salts"))), "digest", "salts", "salt")
    by_salt = stored(by_salt.select("digest", F.when(F.col("salts") > 1, F.col("text")).alias("text"), "best", "copies", "rows", F.col("best.row").alias("row")), "exact-texts")

    across = _combine(by_salt.where("text IS NOT NULL"), "digest").select(
        F.explode("rows").alias("row"), F.col("best").alias("best_of_all"), F.col("copies").alias("all_copies")
    )
    groups = by_salt.join(across, "row", "left").select(
        F.explode("rows").alias("home"), F.coalesce("best_of_all", "best").alias("best"), F.coalesce("all_copies", "copies").alias("group_size")
    )
    return rows.select("doc_id", "row", "home", "digest").join(groups, "home").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
