"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoloom.llm import alignment, byte_bpe, byte_repeats, collocations, decontamination, exact_duplicates, licenses, near_duplicates, personal_data, quality, repeats, secrets, token_files
from meteoloom.llm.spans import as_text, count_of, of_kinds


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: counts by kind, a digest of the general kinds, and all spans."""
    found = secrets.secret_spans(read(spark, folder))
    return found.select(
        "doc_id",
        *(count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS),
        F.sha2(as_text(of_kinds(F.col("spans"), secrets.BASE_KINDS)), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers per document: counts and digest of the undisguised ones, and all spans."""
    found = personal_data.personal_data(read(spark, folder))
    return found.select(
        "doc_id",
        *(count_of(F.col("plain"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(as_text(F.col("plain")), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures per document and whether it is kept."""
    return quality.quality_rules(read(spark, folder))


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text per document: words hit, a digest of the items found, and the verdict."""
    hits = decontamination.benchmark_hits(read(spark, folder), read(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids written to seekable files, and each document's place, length and checksum read back from them."""
    return token_files.token_table(read(spark, folder), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def byte_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens by byte-level BPE, with digests of the ids and of the text decoded from them."""
    return byte_bpe.encode_and_decode(read(spark, folder), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements per document: places of the fixed phrases, all labels, and a score."""
    found = licenses.license_statements(read(spark, folder))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read(spark, folder))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that an earlier one holds: word counts and a digest of the rest."""
    return repeats.without_repeats(read(spark, folder))


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the byte strings that the corpus holds more than once: counts and a digest of the rest."""
    return byte_repeats.without_repeated_bytes(read(spark, folder))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one to keep."""
    return exact_duplicates.exact_duplicates(read(spark, folder))


def aligned_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens by two public tokenizers match, weighed by the whole corpus."""
    files = os.environ["TOKENIZER_DIR"]
    return alignment.aligned_tokens(read(spark, folder), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words of each language."""
    return collocations.collocations(read(spark, folder))
