"""Signature sketches and the word counts that every task knows, on rows made up here."""

import numpy as np
import pytest

from meteoloom.llm import near_duplicates, word_pairs


def test_no_pair_within_the_signature_distance_is_lost():
    draw = np.random.default_rng(5)
    first = draw.integers(0, 1 << 16, (2000, near_duplicates.VALUES), dtype=np.uint16)
    second = first.copy()
    for row in second:
        # The lowest bits differ as well, which is the worst case for a sketch.
        row[draw.permutation(near_duplicates.VALUES)[:23]] ^= 3
    assert near_duplicates.alike(near_duplicates.sketches(first), near_duplicates.sketches(second)).all()
    second[:] = first ^ np.uint16(1)
    assert not near_duplicates.alike(near_duplicates.sketches(first), near_duplicates.sketches(second)).any()


def test_two_signatures_at_the_greatest_distance_meet(spark):
    """23 values apart: one chunk holds one difference, eleven hold two."""
    draw = np.random.default_rng(6)
    first = draw.integers(0, 1 << 16, (12, 5), dtype=np.uint16)
    second = first.copy()
    second[:, 0] ^= 1
    second[1:, 1] ^= 1
    assert (first != second).sum() == 23
    rows = [(1, first.tobytes()), (2, second.tobytes())]
    sets = spark.createDataFrame([(i, bytearray(x)) for i, x in rows], "rep long, signature binary")
    dealt = sets.mapInArrow(near_duplicates._keys(4), "bucket int, entries binary").repartition(4, "bucket")
    assert {tuple(r) for r in dealt.mapInArrow(near_duplicates._meet, "a long, b long").collect()} == {(1, 2)}


@pytest.mark.parametrize("most", [0, 40, word_pairs.COMMON_WORDS])
def test_word_perplexity_is_the_same_however_many_words_are_common(spark, monkeypatch, most):
    draw = np.random.default_rng(8)
    texts = [None, "", "one", "two words"] + [" ".join(f"w{int(x)}" for x in draw.zipf(1.3, 80) % 500) for _ in range(60)]
    rows = [(i, "en" if i % 3 else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "row long, lang string, text string").repartition(3)
    monkeypatch.setattr(word_pairs, "common_words", lambda d, find=word_pairs.common_words: find(d, most))
    found = {r["row"]: r["log_word_perplexity"] for r in word_pairs.word_perplexity(docs).collect()}

    words = [(t or "").split() for t in texts]
    for i, own in enumerate(words):
        others = [w for j, w in enumerate(words) if j != i and rows[j][1] == rows[i][1]]
        pairs = [p for w in others for p in zip(w, w[1:])]
        firsts = [p[0] for p in pairs]
        terms = [
            np.log((pairs.count(p) + word_pairs.PRIOR / word_pairs.VOCABULARY) / (firsts.count(p[0]) + word_pairs.PRIOR))
            for p in zip(own, own[1:])
        ]
        assert found[i] == (pytest.approx(-np.mean(terms), abs=1e-4) if terms else None)
