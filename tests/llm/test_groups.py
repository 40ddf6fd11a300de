"""Near duplicates and the whole pipeline on rows made up here."""

import random

import pytest

import corpus_pipeline
from meteoloom.llm import exchange, jobs
from meteoloom.llm import near_duplicates as near_duplicates_module
from meteoloom.llm.near_duplicates import near_duplicates
from meteoloom.llm.repeats import without_repeats
from tests.llm import plain


def copies() -> dict[int, str | None]:
    draw = random.Random(9)
    texts: list[str | None] = [None, "", "one", "One", "two words", "two\twords", "\n"]
    for length in (12, 60, 300):
        for _ in range(4):
            base = [f"w{draw.randrange(4000)}" for _ in range(length)]
            for _ in range(25):
                copy = [f"x{draw.randrange(9000)}" if draw.random() < 0.06 else w for w in base]
                texts.append(" ".join(copy))
            texts.append(" ".join(base).upper())
    draw.shuffle(texts)
    return dict(enumerate(texts))


def test_groups_equal_all_pairs(spark):
    texts = copies()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, component_id string").repartition(3)
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert rows == plain.near_duplicates(texts)
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1, 5, 40])
def test_groups_larger_than_a_block_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", block)
    texts = copies()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()} == plain.near_duplicates(texts)


def test_scattered_edits_link_by_two_words_but_stay_in_the_pipeline(spark):
    words = [f"w{i}" for i in range(200)]
    edited = [f"x{i}" if i % 25 == 12 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words[:199]))], "doc_id long, text string")
    assert {r["doc_id"] for r in near_duplicates(docs).where("kept").collect()} == {1}
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {1, 2}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in exchange.components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("table", ["sf0.001"])
def test_pipeline_keeps_clean_documents_once(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    docs = jobs.read(spark, folder)
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(tokens) < docs.count()
    assert len({r["doc_id"] for r in tokens}) == len(tokens)
    masked = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert masked.schema.names == docs.schema.names and masked.count() == docs.count()


def test_repeated_passages_equal_plain_python(spark):
    draw = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = copies() | {1000 + i: " ".join([f"é{draw.randrange(99)}" for _ in range(20)] + [passage] * (i % 3)) + "\n " * (i % 2) for i in range(40)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, block int").repartition(3)
    rows = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in without_repeats(docs).collect()}
    assert rows == plain.without_repeats(texts)
    assert without_repeats(docs.limit(0)).count() == 0
