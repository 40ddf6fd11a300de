"""Suffix arrays and the removal of repeated bytes, against brute force on made-up rows."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meteoloom.llm.byte_repeats import without_repeated_bytes
from meteoloom.llm.suffix_arrays import repeated_windows, suffix_array
from tests.llm import plain

STRINGS = st.one_of(st.binary(max_size=60), st.text("ab", max_size=60).map(str.encode), st.text("abc", max_size=15).map(lambda s: s.encode() * 4))


@settings(max_examples=300, deadline=None)
@given(STRINGS, st.integers(1, 9))
def test_suffix_array_and_repeats_equal_brute_force(data, size):
    array = np.frombuffer(data, np.uint8)
    assert suffix_array(array).tolist() == sorted(range(len(data) + 1), key=lambda i: data[i:])
    windows = [data[i : i + size] for i in range(len(data))]
    assert repeated_windows(array, size).tolist() == [len(w) == size and windows.count(w) > 1 for w in windows]


def passages() -> dict[int, str | None]:
    """Copies, shared passages of lengths around the window, and texts that repeat within themselves."""
    draw = random.Random(3)

    def noise(n: int) -> str:
        return "".join(draw.choice("abcdefgh é\n") for _ in range(n))

    shared = [noise(n) for n in (150, 199, 201, 260, 900)]
    texts: list[str | None] = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "d" * 5000, "ab" * 700, noise(90) * 3, noise(110) * 2, noise(170) * 5]
    texts += [noise(draw.randrange(400)) + draw.choice(shared) + noise(draw.randrange(400)) + draw.choice(shared) for _ in range(60)]
    texts += [noise(700)] * 3 + [noise(230)] * 2 + [noise(1200) for _ in range(5)]
    return dict(enumerate(texts))


def test_repeated_bytes_equal_brute_force(spark):
    texts = passages()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, block string").repartition(3)
    rows = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in without_repeated_bytes(docs).collect()}
    assert rows == plain.without_repeated_bytes(texts)
    assert without_repeated_bytes(docs.limit(0)).count() == 0


def test_rows_with_one_id_or_none_are_documents_of_their_own(spark):
    text = "".join(map(str, range(100)))[:180]
    docs = spark.createDataFrame([(1, text + "x" * 30), (1, text + "x" * 30), (None, text), (None, None)], "doc_id int, text string")
    assert sorted(r["n_removed"] for r in without_repeated_bytes(docs).collect()) == [0, 0, 210, 210]
