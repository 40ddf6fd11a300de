"""Clean a documents table for training: quality, near copies, benchmark text, secrets, then tokens.

Every stage takes the documents its predecessor kept and returns documents
with the same columns; the last returns their tokens. ``run`` stores each
stage's result before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm.byte_bpe import encode_and_decode
from meteoloom.llm.decontamination import benchmark_hits, contaminated
from meteoloom.llm.exchange import stored
from meteoloom.llm.near_duplicates import near_duplicates
from meteoloom.llm.quality import quality_rules
from meteoloom.llm.secrets import redact_secrets


#: Longer shingles than a plain duplicate search takes: texts that differ in scattered words are both worth keeping.
SHINGLE_WORDS = 5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents that are not among the rejected ids, by a merge join at every size."""
    return docs.join(rejected.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, quality_rules(docs).where("NOT kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, near_duplicates(docs, SHINGLE_WORDS).where("NOT kept"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with at least one word in twenty inside benchmark text."""
    return _without(docs, benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where(contaminated()))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; a column ``n_chars``, if there is one, follows the new length."""
    clean = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents left, with digests that prove the ids decode to the text."""
    return encode_and_decode(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken", keep_ids=True)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", mask_secrets),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``folder``'s documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
