"""Exact duplicates against plain Python, on rows made up here."""

import random

import pytest
from pyspark.sql import functions as F

from meteoloom.llm.exact_duplicates import exact_duplicates, sha256
from tests.llm import plain


def rows(n: int = 900) -> list[tuple]:
    draw = random.Random(2)
    texts = [None, "", " ", "é", "E", "e", "x" * 100_000, *(f"text {i}" for i in range(40))]
    weights = [1, 1, 1, 1, 1, 1, 1, 300, *[1] * 39]
    out = [(i, draw.choices(texts, weights)[0], i, "clash") for i in range(n)]
    draw.shuffle(out)
    return out


SCHEMA = "doc_id long, text string, row long, digest string"


# A digest that says nothing must not change a result, because the texts themselves are compared.
@pytest.mark.parametrize("digest", [sha256, lambda text: bytes([len(text) % 2])])
def test_groups_equal_plain_python(spark, digest):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(7)
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows():
        groups.setdefault(text or "", []).append(doc_id)
    found = {r["doc_id"]: r for r in exact_duplicates(docs, digest=digest).collect()}
    assert len(found) == len(rows())
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(ids), len(ids), i == max(ids))
            assert digest is not sha256 or r["text_sha256"] == plain.sha(text)


def test_texts_are_compared_after_normalising(spark):
    docs = spark.createDataFrame([(1, "A b"), (2, " a B "), (3, "ab")], "doc_id long, text string")
    found = exact_duplicates(docs, lambda text: F.trim(F.lower(text))).orderBy("doc_id").collect()
    assert [(r["keep_id"], r["text_sha256"]) for r in found] == [(2, plain.sha("a b"))] * 2 + [(3, plain.sha("ab"))]


def test_null_and_repeated_ids_keep_one_row_a_group(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (5, "b"), (5, "b"), (None, "b"), (5, "c")], "doc_id long, text string")
    found = exact_duplicates(docs).collect()
    kept = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"]) for r in found if r["kept"])
    assert len(found) == 6 and kept == [(0, 0, 2), (5, 5, 1), (5, 5, 3)]
    assert exact_duplicates(docs.limit(0)).count() == 0
