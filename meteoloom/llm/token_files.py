"""Token ids of a corpus in seekable files, in ascending document order.

A file is a row of independent zstandard frames and a seek table. The table is
itself a frame that plain decoders skip: for every frame its compressed size,
its size, and the low 32 bits of its XXH64 checksum. A reader fetches the
table from the end of the file and then only the frames that hold the
documents it wants. A frame holds whole documents: their number, their ids
and lengths as 64-bit integers, then all token ids as 32-bit integers,
everything little-endian.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteoloom.llm.arrays import BLOCK_BYTES, Texts, chunks
from meteoloom.llm.exchange import stored, tasks
from meteoloom.llm.pretokens import Encoder, gather
from meteoloom.sources.publish import workspace_root

END_ID = 2
JOINED = 4096
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80
NO_ID = np.iinfo(np.int64).min


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pa.fs.LocalFileSystem(), path)


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with the file system that Spark takes it to be on, which executors could not tell from a bare path."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


@lru_cache(1)
def library_encoder(tokenizer: str) -> Encoder:
    """Encoder that gives each distinct piece to the tokenizers library; ``tokenizer`` is its JSON text."""
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Pieces that open with a space stay apart when joined, so they go to the library as long texts.
        texts = [p.decode() for p in pieces]
        apart = np.array([t[0] == " " and not t.isspace() for t in texts], bool)
        ids, counts, order = [], [], np.concatenate([np.flatnonzero(apart), np.flatnonzero(~apart)])
        for start in range(0, apart.sum(), JOINED):
            group = order[start : min(start + JOINED, apart.sum())]
            found = library.encode("".join([texts[i] for i in group]), add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.bincount(found.word_ids, minlength=len(group)))
        for start in range(apart.sum(), len(texts), JOINED):
            found = library.encode_batch([texts[i] for i in order[start : start + JOINED]], add_special_tokens=False)
            ids += [np.array(e.ids, np.uint32) for e in found]
            counts.append(np.array([len(e) for e in found]))
        lengths, begins = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
        lengths[order] = np.concatenate(counts)
        begins[order] = np.cumsum(lengths[order]) - lengths[order]
        return gather(np.concatenate(ids), begins, lengths), lengths

    return Encoder(encode)


class SeekableWriter:
    """Writes frames to a stream and closes it with their seek table."""

    def __init__(self, stream):
        self.stream, self.table, self.compressor = stream, [], zstandard.ZstdCompressor(level=3)

    def add(self, payload: bytes) -> int:
        """Append one frame and return its number."""
        frame = self.compressor.compress(payload)
        self.stream.write(frame)
        self.table.append(struct.pack("<III", len(frame), len(payload), xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF))
        return len(self.table) - 1

    def close(self) -> None:
        table = b"".join(self.table) + _FOOTER.pack(len(self.table), _HAS_CHECKSUMS, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


class SeekableReader:
    """Reads single frames of a seekable file and checks their checksums."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        frames, _, magic = _FOOTER.unpack(stream.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError("the file does not end in a seek table")
        table = stream.read_at(12 * frames, size - _FOOTER.size - 12 * frames)
        self.sizes = np.frombuffer(table, "<u4").reshape(frames, 3).astype(np.int64)
        self.starts = np.cumsum(self.sizes[:, 0]) - self.sizes[:, 0]

    def frame(self, number: int) -> bytes:
        compressed, size, checksum = self.sizes[number].tolist()
        payload = zstandard.ZstdDecompressor().decompress(self.stream.read_at(compressed, int(self.starts[number])), max_output_size=size)
        if xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return payload


def pack(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    return b"".join([np.int64(len(doc_ids)).tobytes(), doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(), ids.astype("<u4").tobytes()])


def unpack(payload: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = int(np.frombuffer(payload, "<i8", 1)[0])
    doc_ids, lengths = np.frombuffer(payload, "<i8", 2 * n, 8).reshape(2, n)
    return doc_ids, lengths, np.frombuffer(payload, "<u4", -1, 8 + 16 * n)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Write the ids of every document, each closed by ``END_ID``; returns one row per frame.

    Documents are dealt out by ranges of ``doc_id`` (an integer; null comes
    first), one file per range. A repeated task writes a new file, and only
    files named in the returned rows count. Null text counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    _open(folder)[0].create_dir(_open(folder)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder, writer, rows, total = TaskContext.get().partitionId(), None, None, [], 0
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in chunks(batches, size=BLOCK_BYTES):
            if writer is None:
                encoder = library_encoder(tokenizer.value)
                writer = SeekableWriter(_open(path)[0].open_output_stream(_open(path)[1], compression=None))
            ids, bounds = encoder(Texts(batch.column("text")))
            ids = np.insert(ids, bounds[1:], END_ID)
            number = writer.add(pack(batch.column("doc_id").fill_null(NO_ID).to_numpy(), np.diff(bounds) + 1, ids))
            rows.append({"part": part, "path": path, "frame": number, "first": total, "n_tokens": len(ids)})
            total += len(ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist(rows)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(tasks(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "part long, path string, frame long, first long, n_tokens long"), "token-frames")


def read_tokens(frames: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Every document in the given frames, read from the files: place within its file, length and CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] != path:
                    path = row["path"]
                    reader = SeekableReader(_open(path)[0].open_input_file(_open(path)[1]))
                doc_ids, lengths, ids = unpack(reader.frame(row["frame"]))
                ends = np.cumsum(lengths)
                starts = ends - lengths
                columns = {
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID), "part": np.full(len(ends), row["part"]),
                    "path": [path] * len(ends), "frame": np.full(len(ends), row["frame"]), "place": row["first"] + starts,
                    "n_tokens": lengths, "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)],
                }
                if keep_ids:
                    columns["ids"] = [ids[a:b].astype(np.int32) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, part long, path string, frame long, place long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return frames.repartition(tasks(frames.sparkSession), "path", "frame").sortWithinPartitions("path", "frame").mapInArrow(read, schema)


def fetch(index: DataFrame, frames: DataFrame, wanted: DataFrame) -> DataFrame:
    """Ids of the ``wanted`` documents (column ``doc_id``); only frames that hold one are read.

    ``index`` is what ``read_tokens`` returned for all ``frames``.
    """
    hit = index.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").select("path", "frame").distinct()
    found = read_tokens(frames.join(hit, ["path", "frame"], "left_semi"), keep_ids=True)
    return found.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "ids")


def token_table(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write all documents under the shared checkpoint folder and describe each from the files.

    ``start`` counts the ids of all documents before it.
    """
    frames = write_tokens(docs, tokenizer_file, _qualified(docs.sparkSession, f"{workspace_root(docs.sparkSession)}/meteoloom/tokens-{uuid.uuid4().hex}"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = frames.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # Frames learn their place among all ids before they are read, so that no row of a document is joined.
    placed = frames.join(files, "part").withColumn("first", F.col("before") + F.col("first"))
    return read_tokens(placed).select("doc_id", F.col("place").alias("start"), "n_tokens", "ids_crc32")
