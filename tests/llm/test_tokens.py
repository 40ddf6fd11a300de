"""Tokenizing: pieces, ids and files against the public libraries."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from meteoloom.llm import byte_bpe, jobs, token_files
from meteoloom.llm.arrays import Texts
from meteoloom.llm.pretokens import pieces
from tests.llm.plain import sha

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [" ", "  ", "\n", "'", "s", "t", "re", "ve", "ll", "m", "d", "é", "1", "٣", "!", "\t", "x", "'s", "中", "½", "　", "😀", "_", "\x1c"]
TEXTS = [None, "", " ", "hello world's  end\n\n ", "a" * 3000, "<|endoftext|> kept as text", "word " * 2000]


def mixed(n: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens"))
    rows = [(3 * i, t, "clash") for i, t in enumerate(TEXTS + mixed(300))]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(5).write.parquet(f"{path}/documents.parquet")
    return path, {r[0]: r[1] or "" for r in rows}


def test_pieces_equal_the_split_pattern():
    texts = mixed(20_000)
    view = Texts(pa.array(texts))
    starts, bounds = pieces(view)
    data = view.data.tobytes()
    for i, text in enumerate(texts):
        found = [data[starts[j] : starts[j + 1]].decode() for j in range(bounds[i], bounds[i + 1])]
        assert found == regex.findall(PATTERN, text)


def test_byte_bpe_equals_the_library(spark, folder):
    path, texts = folder
    file = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    vocabulary = byte_bpe.Vocabulary(open(file, "rb").read())
    tokens = [vocabulary.decode(np.array([i])).tobytes() for i in range(len(vocabulary.lengths))]
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = byte_bpe.encode_and_decode(jobs.read(spark, path), file, keep_ids=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r["doc_id"]])
        assert (r["ids"], r["n_tokens"]) == (ids, len(ids))
        assert r["ids_sha256"] == sha(np.array(ids, "<u4").tobytes())
        assert r["decoded_sha256"] == sha(texts[r["doc_id"]])


def test_files_hold_every_document_in_order(spark, folder):
    path, texts = folder
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    start = 0
    rows = {r["doc_id"]: r for r in jobs.token_files_job(spark, path).collect()}
    assert len(rows) == len(texts)
    for doc_id in sorted(texts):
        ids = [*library.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        r = rows[doc_id]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_wanted_documents_are_fetched_from_their_frames(spark, folder, tmp_path):
    path, texts = folder
    frames = token_files.write_tokens(jobs.read(spark, path), f"{FOLDER}/byte_bpe_50k.json", str(tmp_path / "out"))
    wanted = spark.createDataFrame([(9,), (30,), (31,)], "doc_id long")
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    found = {r["doc_id"]: r["ids"] for r in token_files.fetch(token_files.read_tokens(frames), frames, wanted).collect()}
    assert found == {i: [*library.encode(texts[i]).ids, 2] for i in (9, 30)}


def test_a_damaged_frame_is_reported(tmp_path):
    path = str(tmp_path / "x.zst")
    writer = token_files.SeekableWriter(pa.OSFile(path, "wb"))
    for text in (b"first" * 100, b"second" * 100):
        writer.add(text)
    writer.close()
    reader = token_files.SeekableReader(pa.OSFile(path))
    assert reader.frame(1) == b"second" * 100
    reader.sizes[1, 2] ^= 1
    with pytest.raises(ValueError):
        reader.frame(1)


def test_empty_tables(spark, folder, tmp_path):
    jobs.read(spark, folder[0]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.token_files_job(spark, str(tmp_path)).count() == 0
    assert jobs.byte_bpe_job(spark, str(tmp_path)).count() == 0
