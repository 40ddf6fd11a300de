"""Byte-level BPE encoding and decoding from a file of token ranks.

A piece of text starts as its bytes. A segment tree over the byte positions
holds the rank of every neighbouring pair that forms a token; its root is the
lowest rank, leftmost among equals. Each merge rewrites that pair as one token
and updates three positions, each in as many steps as the tree is high: the
merged pair's own, the swallowed neighbour's and the left neighbour's. Trees
of pieces of similar length are merged side by side as columns of one array.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteoloom.llm.arrays import Texts, chunks
from meteoloom.llm.exchange import with_columns
from meteoloom.llm.pretokens import Encoder, gather

NONE = np.int64(1) << 62
CELLS = 1 << 20


class Vocabulary:
    """Tokens by id, and the id that each mergeable pair of ids becomes."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each joined pair, or NONE; negative ids stand for no token."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def merge(self, pieces: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge the byte columns of ``pieces`` (positions x pieces); swallowed positions end as -1."""
        size, n = pieces.shape
        column = np.arange(n)
        ids = np.full((size + 1, n), -1, np.int64)
        ids[:size] = np.where(np.arange(size)[:, None] < lengths, self.of_byte[pieces], -1)
        after = np.repeat(np.arange(1, size + 2)[:, None], n, 1)
        before = after - 2
        after[size] = size
        tree = np.full((2 * size, n), NONE)

        def leaf(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
            return np.where(rank < NONE, rank * size + position, NONE)

        tree[size:] = leaf(self.rank(ids[:-1], ids[1:]), np.arange(size)[:, None])
        for node in range(size - 1, 0, -1):
            tree[node] = np.minimum(tree[2 * node], tree[2 * node + 1])
        while len(column := column[tree[1, column] < NONE]):
            at = tree[1, column] % size
            ids[at, column] = tree[1, column] // size
            gone = after[at, column]
            then = after[gone, column]
            ids[gone, column] = -1
            after[at, column] = then
            before[then, column] = at
            left = before[at, column]
            held = np.where(left >= 0, left, gone)
            tree[size + gone, column] = NONE
            tree[size + at, column] = leaf(self.rank(ids[at, column], ids[then, column]), at)
            tree[size + held, column] = np.where(left >= 0, leaf(self.rank(ids[held, column], ids[at, column]), held), NONE)
            nodes = np.stack([gone, at, held]) + size
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[nodes, column] = np.minimum(tree[2 * nodes, column], tree[2 * nodes + 1, column])
        return ids[:size]

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and how many each has."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        starts = np.cumsum(lengths) - lengths
        counts = np.zeros(len(pieces), np.int64)
        sizes = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        found, order = [], []
        for size in np.unique(sizes):
            members = np.flatnonzero(sizes == size)
            for part in np.array_split(members, -(-len(members) * size // CELLS)):
                column = np.minimum(starts[part] + np.arange(size)[:, None], len(data) - 1)
                ids = self.merge(data[column], lengths[part]).T
                counts[part] = (ids >= 0).sum(1)
                found.append(ids[ids >= 0].astype(np.uint32))
                order.append(part)
        flat, order = np.concatenate(found), np.concatenate(order)
        begins = np.empty(len(pieces), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return gather(flat, begins, counts), counts

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of the tokens end to end."""
        return gather(self.bytes, self.starts[ids], self.lengths[ids])


@lru_cache(1)
def _encoder(rank_file: bytes) -> tuple[Vocabulary, Encoder]:
    """Built once per worker process."""
    vocabulary = Vocabulary(rank_file)
    return vocabulary, Encoder(vocabulary.encode)


def encode_and_decode(docs: DataFrame, rank_file: str, keep_ids: bool = False) -> DataFrame:
    """One row per document: ``n_tokens``, SHA-256 of its ids (little-endian, 32 bits each) and of the bytes they decode to.

    Null text counts as empty. ``rank_file`` is read once, on the driver.
    With ``keep_ids`` the ids are returned too, as ``ids array<int>``.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, encoder = _encoder(ranks.value)
        for batch in chunks(batches):
            ids, bounds = encoder(Texts(batch.column("text")))
            spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
            columns = [
                batch.column("doc_id"), pa.array(np.diff(bounds)),
                pa.array([hashlib.sha256(ids[a:b].astype("<u4").tobytes()).hexdigest() for a, b in spans]),
                pa.array([hashlib.sha256(vocabulary.decode(ids[a:b]).tobytes()).hexdigest() for a, b in spans]),
            ]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    added = [("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string"), *([("ids", "array<int>")] if keep_ids else [])]
    schema = with_columns(docs, *added)
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
