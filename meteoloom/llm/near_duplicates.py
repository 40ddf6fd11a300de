"""Near-duplicate documents: MinHash signatures joined by Hamming distance, links confirmed on full sets.

A document is the set of its shingles (runs of two words, or of as many as the
caller asks for), and documents link when their sets have a Jaccard similarity
of at least 0.8. Signatures have 60 values of 16 bits, cut into 12 chunks of five. If two signatures differ in at most 23
values, some chunk differs in at most one (pigeonhole), so every chunk is
looked up five times, each time without one of its values. Every pair within
that distance therefore meets, and most pairs beyond it.

Equal sets count as one document before any lookup. Where documents meet, only
a spanning forest of the pairs with similar sketches is kept, never all
pairs, and documents that agree in a whole chunk are linked by the first of its
lookups alone. The components of these links hold every possible link, and within
them the full sets are compared in blocks of bounded size, which again report
only forests. Blocks that one common neighbour joins are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoloom.llm.arrays import NON_SPACE, Texts, Words, chunks, hash_slices, mix
from meteoloom.llm.exchange import components, stored, tasks

CHUNKS, CHUNK_VALUES = 12, 5
VALUES = CHUNKS * CHUNK_VALUES
MOST_APART = 23
BLOCK = 256
SHINGLE_WORDS = 2
PERCENT = 80

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, (CHUNKS, CHUNK_VALUES), dtype=np.uint64)


def shingles(texts: Texts, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words in ascending order, and where each text's start.

    A shorter text has all its words as its only shingle; one without words has none.
    """
    words = Words(texts, NON_SPACE, fold=True)
    own = words.hashes()
    first, hashes = words.windows(own, size)
    short = (words.counts > 0) & (words.counts < size)
    whole = words.bounds[:-1][short]
    hashes = np.concatenate([hashes, mix(hash_slices(own, whole, words.bounds[1:][short]) + np.uint64(1))])
    text = words.text_of[np.concatenate([first, whole])]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            hashes, bounds = shingles(Texts(batch.column("text")), size)
            full = np.flatnonzero(np.diff(bounds))
            sums, values = np.zeros(len(batch), np.uint64), np.zeros((len(batch), VALUES), np.uint16)
            if len(full):
                sums[full] = np.add.reduceat(mix(hashes), bounds[full])
                for i, factor in enumerate(_FACTORS):
                    values[full, i] = mix(np.minimum.reduceat(hashes * factor, bounds[full])).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(sums.view(np.int64)), pa.array([v.tobytes() for v in values], pa.binary())
            ], names=["doc_id", "n_shingles", "set_hash", "signature"])

    return sign


def sketches(values: np.ndarray) -> np.ndarray:
    """Two bits of every signature value, packed into two integers a row."""
    places = np.arange(0, VALUES, 2, dtype=np.uint64)
    halves = (values.astype(np.uint64) & np.uint64(3)).reshape(len(values), 2, VALUES // 2)
    return (halves << places).sum(2, dtype=np.uint64)


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sketches differ in at most as many values as signatures may; no pair within that distance fails."""
    bits = a ^ b
    return np.bitwise_count((bits | bits >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(-1) <= MOST_APART


def _keys(buckets: int):
    """Deal every signature's lookup keys out by hash, as packed arrays of (key, document, sketch, rest).

    The rest is the value that the key leaves out. For a chunk's first key it is the document itself, which no other shares.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK_VALUES)
            sketch = sketches(values.reshape(len(values), VALUES))
            terms = mix(values.astype(np.uint64) + _PLACES)
            keys = mix(terms.sum(2, keepdims=True) - terms + _PLACES).ravel()
            reps = batch.column("rep").to_numpy().view(np.uint64)
            rest = values.astype(np.uint64)
            rest[:, :, 0] = reps[:, None]
            entries = np.stack([keys, np.repeat(reps, VALUES), *np.repeat(sketch, VALUES, axis=0).T, rest.ravel()], 1)
            bucket = keys % np.uint64(buckets)
            entries = entries[np.argsort(bucket, kind="stable")]
            ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))
            yield pa.RecordBatch.from_pydict({
                "bucket": np.arange(buckets, dtype=np.int32), "entries": pa.array([p.tobytes() for p in np.split(entries, ends[:-1])], pa.binary())
            })

    return deal


def forest(n: int, near: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Spanning forest of a graph on 0..n-1, where ``near(i)`` masks the neighbours of i."""
    unseen, edges = np.ones(n, bool), []
    for root in range(n):
        queue = [root] if unseen[root] else []
        unseen[root] = False
        while queue and unseen.any():
            at = queue.pop()
            found = np.flatnonzero(near(at) & unseen)
            unseen[found] = False
            edges += [(at, int(i)) for i in found]
            queue += found.tolist()
    return edges


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link documents that share a key and have similar sketches; one forest per key.

    Links between equal rests are left to the chunk's first key, where the same two documents meet.
    """
    packed = b"".join(x for batch in batches for x in batch.column("entries").to_pylist())
    entries = np.frombuffer(packed, np.uint64).reshape(-1, 5)
    entries = entries[np.argsort(entries[:, 0], kind="stable")]
    keys, docs, sketch, rests = entries[:, 0], entries[:, 1].view(np.int64), entries[:, 2:4], entries[:, 4]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(keys)))
    pairs = starts[sizes == 2]
    pairs = pairs[alike(sketch[pairs], sketch[pairs + 1])]
    links = [np.stack([pairs, pairs + 1], 1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        own = sketch[start : start + size]
        edges = forest(size, lambda i: alike(own, own[i]))
        links.append(start + np.array(edges, np.int64).reshape(-1, 2))
    links = np.concatenate(links)
    links = links[rests[links[:, 0]] != rests[links[:, 1]]]
    found = np.unique(np.sort(docs[links], axis=1), axis=0)
    yield pa.RecordBatch.from_pydict({"a": found[:, 0], "b": found[:, 1]})


def _sets(size: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            hashes, bounds = shingles(Texts(batch.column("text")), size)
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("component"), batch.column("blocks"), sets], names=["node", "component", "blocks", "shingles"])

    return gather


def _confirm(group: pa.Table) -> pa.Table:
    """Spanning forest of the links between full sets in one pair of blocks."""
    nodes = group.column("node").to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)

    def near(i: int) -> np.ndarray:
        held = np.zeros(len(distinct), np.int64)
        held[flat[starts[i] : starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(held[flat], starts)
        return 100 * common >= PERCENT * (sizes + sizes[i] - common)

    edges = nodes[np.array(forest(len(nodes), near), np.int64).reshape(-1, 2)]
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def _compared(sets: DataFrame, places: Column) -> DataFrame:
    """Links between sets that share a component and one of their ``places`` (pairs of blocks)."""
    dealt = sets.select("component", "node", "shingles", F.explode(places).alias("place")).select("component", "place.*", "node", "shingles")
    return dealt.groupBy("component", "i", "j").applyInArrow(_confirm, "a long, b long")


def _blocks(rows: Column) -> Column:
    return F.ceil(rows / BLOCK).cast("int")


def _confirmed(texts: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """Components of the exact links inside the candidate components that ``members`` lists.

    First every block is compared with itself and with its component's
    smallest node, which joins the blocks of a group of near copies at the cost of one
    set a block. Only where a component is still in several parts are
    all others compared with its largest part and with each other.
    """
    members = members.join(members.groupBy("component").agg(_blocks(F.count("*")).alias("blocks")), "component").hint("merge")
    sets = stored(texts.join(members, texts["doc_id"] == members["node"]).select("node", "component", "blocks", "text").mapInArrow(
        _sets(size), "node long, component long, blocks int, shingles binary"
    ), "sets")
    hashed = F.xxhash64("node")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.when(F.col("node") == F.col("component"), everywhere).otherwise(F.array(F.pmod(hashed, "blocks").cast("int")))
    links = stored(_compared(sets, F.transform(own, lambda i: F.struct(i.alias("i"), i.alias("j")))), "confirmed")
    parts = components(links)

    large = sets.where("blocks > 1").select("node", "component").distinct().join(parts.select("node", F.col("component").alias("part")), "node", "left")
    large = large.withColumn("part", F.coalesce("part", "node"))
    counts = large.groupBy("component", "part").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), _blocks(F.max("n")).alias("main_blocks"), _blocks(F.sum("n") - F.max("n")).alias("blocks")
    )
    apart = stored(counts.where("blocks > 0"), "apart")
    if apart.isEmpty():
        return parts
    in_main = F.col("part") == F.col("main")
    own = F.when(in_main, F.col("blocks") + F.pmod(hashed, "main_blocks")).otherwise(F.pmod(hashed, "blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1 + F.when(in_main, 0).otherwise(F.col("main_blocks")))
    places = F.transform(others, lambda i: F.struct(F.least(own, i).alias("i"), F.greatest(own, i).alias("j")))
    open_sets = sets.where("blocks > 1").select("node", "shingles").join(large.join(apart, "component"), "node")
    return components(links.union(_compared(open_sets, places)))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (smallest linked ``doc_id``) and ``kept``.

    ``doc_id`` is an integer. Documents without words or without an id link
    with nothing and are kept; rows that repeat an id share its component.
    """
    spark, texts = docs.sparkSession, docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(texts.mapInArrow(_sign(shingle_words), "doc_id long, n_shingles long, set_hash long, signature binary"), "signatures")
    same = ["set_hash", "n_shingles"]
    sets = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.min("signature").alias("signature"))
    n = tasks(spark)
    met = sets.select("rep", "signature").mapInArrow(_keys(n), "bucket int, entries binary").repartition(n, "bucket").mapInArrow(_meet, "a long, b long")

    links = _confirmed(texts, components(met), shingle_words)
    classes = sets.join(links, sets["rep"] == links["node"], "left").select(*same, F.coalesce("component", "rep").alias("class_id"))
    found = signed.join(classes, same, "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
