"""Token alignment against plain Python and whole texts given to both libraries, on rows made up here."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from meteoloom.llm import alignment, jobs, tallies
from tests.llm.plain import sha

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = [" ", "  ", "   ", "\n", "\t", "ing", "the", "The", "é", "12", "中", "😀", "'s", ".", "_", "<s>", "\x00", "x", "<|endoftext|>", "ﬁ", "Straße", "<0x41>"]


def made_up() -> dict[int, str | None]:
    draw = random.Random(6)
    texts = [None, "", " ", "  ", "\n", "a▁b", "▁", "a ", "ends in spaces   ", "word " * 3000, "unbroken" * 4000]
    return dict(enumerate(texts + ["".join(draw.choices(PARTS, k=draw.randint(1, 40))) for _ in range(250)] + ["the same text"] * 20))


def tokens(text: str) -> tuple[list, list]:
    """Ids with their bytes on both sides, or nothing."""
    byte_of = {c: b for c, b in alignment._byte_letters().items()}
    found = LIBRARY.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    b = []
    for i in PIECES.encode(text):
        name = PIECES.id_to_piece(i)
        b.append((i, bytes([int(name[3:5], 16)]) if PIECES.is_byte(i) else name.replace("▁", " ").encode()))
    same = all(b"".join(t for _, t in side) == (" " + text).encode() for side in (a, b))
    return (a, b) if text and same else ([], [])


LIBRARY = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
LIBRARY.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


def plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    links, out, count = {}, {}, Counter()
    for doc, text in texts.items():
        a, b = tokens(text or "")
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(i, e - len(t), e) for (i, t), e in zip(side, ends)])
        links[doc], at = [], 0
        for i, start, end in spans[0]:
            while at and spans[1][at - 1][2] > start:
                at -= 1
            while at < len(b) and spans[1][at][1] < end:
                if spans[1][at][2] > start:
                    links[doc].append((i, spans[1][at][0]))
                at += 1
        both = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        number = {e: n for n, e in enumerate(both)}
        groups = [([], []) for _ in both]
        for side in (0, 1):
            held = []
            for i, _, end in spans[side]:
                held.append(str(i))
                if end in number:
                    groups[number[end]][side].extend(held)
                    held = []
        out[doc] = (len(a), len(b), len(both), len(links[doc]), sha(";".join(",".join(x) + "|" + ",".join(y) for x, y in groups)) if a else "")
        count.update(set(links[doc]))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return {d: (*out[d], sum(count[x] == best[x[0]] for x in links[d]), sum(count[x] for x in links[d])) for d in texts}


def test_rows_equal_plain_python(spark, tmp_path):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, block string").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.aligned_tokens_job(spark, str(tmp_path)).collect()
    found = {r["doc_id"]: tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")) for r in rows}
    want = plain(texts)
    assert len(rows) == len(texts)
    assert {i: (texts[i], found[i]) for i in texts if found[i] != want[i]} == {}
    files = [f"{FOLDER}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert alignment.aligned_tokens(docs.limit(0), *files).count() == 0


@pytest.mark.parametrize("common", [0.02, 0.5, 0.98])
def test_shared_ends_are_the_common_offsets(common):
    draw = np.random.default_rng(8)
    both, a, b = (np.flatnonzero(draw.random(5000) < p) for p in (common, 0.3, 0.3))
    a, b = (np.union1d(np.union1d(both, x), [5000]) for x in (a, b))
    ends = np.intersect1d(a, b)
    found = alignment.shared_ends(a, b)
    assert np.array_equal(found[0], np.searchsorted(a, ends, "right")) and np.array_equal(found[1], np.searchsorted(b, ends, "right"))


def test_totals_add_up_over_blocks(spark):
    draw = random.Random(1)
    counts = {b: {draw.randrange(40) * 0x61C8864680B583EB % (1 << 64): draw.randrange(1, 300) for _ in range(draw.choice([0, 1, 25]))} for b in range(30)}
    rows = []
    for b, own in counts.items():
        keys = np.array(sorted(own), np.uint64)
        rows.append((b, bytearray(tallies.pack_keys(keys)), bytearray(tallies.pack(np.array([own[k] for k in keys.tolist()], np.int64)))))
    found = tallies.totals(spark.createDataFrame(rows, "block long, keys binary, counts binary")).collect()
    want, chosen = Counter(), Counter()
    for own in counts.values():
        want.update(own)
    for r in found:
        sums, first = tallies.read_replies(r["replies"])
        keys = sorted(counts[r["block"]])
        assert sums.tolist() == [want[k] for k in keys]
        chosen.update(k for k, f in zip(keys, first) if f)
    assert chosen == dict.fromkeys(want, 1)
