"""Quality rules: repetition and length figures, and perplexity limits per language from two models of the corpus.

The word model (``word_pairs``) tells ordinary words in a senseless order from
text. It only sets an upper limit, because copies of a document make its words
look likely. The spelling model counts runs of three text symbols over every document of a
language in Spark, smooths them by modified Kneser-Ney, and keeps each order
as an array of n-gram codes in ascending order with their probabilities. A
document is rejected when its perplexity lies outside its language's band,
which is set by the quartiles of all documents of that language.

Symbols are 64 classes of UTF-8 bytes (letters without case, digits as one
class, common punctuation, and 32 classes for bytes beyond ASCII), and every language
has a model of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom.llm.arrays import NON_SPACE, Texts, Words, byte_set, chunks, covered, hash_bytes, repeated
from meteoloom.llm.exchange import stored, tasks, with_columns
from meteoloom.llm.word_pairs import word_perplexity

SYMBOLS = 64
ORDER = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BAND_WIDTH = 6.0
MIN_SPREAD = 0.1

_MARKS = byte_set(b"#*$%&|<>")


def _symbol_table() -> np.ndarray:
    """Class of every byte: 0 other, 1-26 letters, 27 digits, 28-31 space, line end, stop, comma, 32-63 beyond ASCII."""
    table = np.zeros(256, np.int64)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    table[ord("0") : ord("9") + 1] = 27
    table[[ord(c) for c in " \n.,"]] = np.arange(28, 32)
    table[128:] = 32 + np.arange(128) % 32
    return table


_SYMBOL = _symbol_table()


def _languages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The languages of a batch, and the place of each text's among them; null reads as the empty string."""
    return np.unique(np.array([x or "" for x in batch.column("lang").to_pylist()], object), return_inverse=True)


def _codes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code of every symbol run inside one text, and the text that holds it."""
    symbols = _SYMBOL[texts.data]
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    text_of = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    inside = text_of[:-2] == text_of[2:]
    return codes[inside], text_of[:-2][inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in chunks(batches):
        codes, text_of = _codes(Texts(batch.column("text")))
        langs, place = _languages(batch)
        for i, lang in enumerate(langs):
            totals[lang] = totals.get(lang, 0) + np.bincount(codes[place[text_of] == i], minlength=SYMBOLS**ORDER)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(seen), pa.string()), "code": seen.astype(np.int32), "n": counts[seen].astype(np.int64)
        })


def _smooth(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Modified Kneser-Ney probabilities of ``counts[..., symbol]`` and each context's weight for the lower order."""
    n = np.bincount(np.minimum(counts, 5).ravel().astype(np.int64), minlength=6)[1:5].astype(float)
    share = n[0] / max(n[0] + 2 * n[1], 1)
    discount = np.array([0.0, *(k - (k + 1) * share * n[k] / n[k - 1] if n[k - 1] else 0.5 for k in (1, 2, 3))])
    discount[1:] = np.clip(discount[1:], 0.1, [1, 2, 3])
    taken = np.minimum(discount[np.minimum(counts, 3).astype(np.int64)], counts)
    total = counts.sum(-1, keepdims=True)
    weight = np.where(total > 0, taken.sum(-1, keepdims=True) / np.maximum(total, 1), 1.0)
    return (counts - taken) / np.maximum(total, 1) + weight * lower, weight[..., 0]


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """One language's model: per order, ascending n-gram codes, their log probabilities, and log context weights."""
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    counts[rows["code"]] = rows["n"]
    orders = [counts.reshape((SYMBOLS,) * ORDER)]
    for _ in range(ORDER - 1):
        orders.insert(0, np.count_nonzero(orders[0], axis=0))
    lower, out = np.full(SYMBOLS, 1 / SYMBOLS), []
    for order, table in enumerate(orders, 1):
        lower, weight = _smooth(table, lower)
        codes = np.flatnonzero(table) if order > 1 else np.arange(SYMBOLS)
        out.append((
            rows["lang"].iloc[0], order, codes.astype(np.int32).tobytes(),
            np.log(lower.ravel()[codes]).astype(np.float32).tobytes(), np.log(np.atleast_1d(weight)).astype(np.float32).tobytes(),
        ))
    return pd.DataFrame(out, columns=["lang", "order", "codes", "logs", "weights"])


def language_models(docs: DataFrame) -> DataFrame:
    """Fit one model per language over every text of ``docs`` (columns ``text``, ``lang``)."""
    counts = docs.select("text", "lang").mapInArrow(_count, "lang string, code int, n long")
    totals = counts.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    return totals.groupBy("lang").applyInPandas(_fit, "lang string, order int, codes binary, logs binary, weights binary")


def _lookup(orders: list) -> np.ndarray:
    """Log probability of every code, from the stored arrays and backing off where a code was never seen."""
    table = np.zeros(SYMBOLS, np.float32)
    for row in sorted(orders, key=lambda r: r["order"]):
        weights = np.frombuffer(row["weights"], np.float32)
        table = (weights.reshape(-1, SYMBOLS if row["order"] > 2 else 1)[..., None] + table.reshape(-1, SYMBOLS)).ravel() if row["order"] > 1 else table
        table[np.frombuffer(row["codes"], np.int32)] = np.frombuffer(row["logs"], np.float32)
    return table


def figures(docs: DataFrame) -> DataFrame:
    """Every document's length, repetition and perplexity figures.

    ``row`` is carried along. Null text counts as empty. Texts under three bytes have no perplexity.
    """
    models = docs.sparkSession.sparkContext.broadcast([r.asDict() for r in language_models(docs).collect()])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, list] = {}
        for row in models.value:
            by_lang.setdefault(row["lang"], []).append(row)
        tables = {lang: _lookup(rows) for lang, rows in by_lang.items()}
        for batch in chunks(batches):
            texts = Texts(batch.column("text"))
            words = Words(texts, NON_SPACE)
            n = len(texts)

            first, hashes = words.windows(words.hashes(), 3)
            again = first[repeated(hashes + words.text_of[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))]
            in_repeat = covered(len(words), again, again + 3)

            breaks = np.flatnonzero(texts.data == 10)
            starts = np.sort(np.concatenate([breaks + 1, texts.offsets[:-1]]))
            ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]))
            filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
            starts, ends = starts[filled], ends[filled]
            text_of = np.searchsorted(texts.offsets, starts, "right") - 1
            lines = hash_bytes(texts.data, starts, ends) + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

            codes, code_text = _codes(texts)
            langs, place = _languages(batch)
            logs = np.zeros(len(codes), np.float32)
            of = place[code_text]
            for i in np.unique(of):
                logs[of == i] = tables[langs[i]][codes[of == i]]
            runs = np.bincount(code_text, minlength=n)
            mean = -np.bincount(code_text, logs, minlength=n) / np.maximum(runs, 1)

            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("row"), batch.column("lang"),
                pa.array(words.counts.astype(np.int64)),
                pa.array(texts.per_text(np.flatnonzero(words.inside & (texts.data & 0xC0 != 0x80))).astype(np.int64)),
                pa.array(texts.per_text(np.flatnonzero(_MARKS[texts.data])).astype(np.int64)),
                pa.array(np.bincount(text_of[repeated(lines, later_only=True)], minlength=n).astype(np.int64)),
                pa.array(np.bincount(words.text_of[in_repeat], minlength=n).astype(np.int64)),
                pa.array(mean, mask=runs == 0),
            ], names=schema.names)

    schema = with_columns(
        docs, ("row", "long"), ("lang", "string"), ("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"),
        ("n_dup_lines", "long"), ("n_repeat_words", "long"), ("log_perplexity", "double"),
    )
    return docs.select("doc_id", "row", "lang", "text").mapInArrow(measure, schema)


def quality_rules(docs: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """One row per document with its figures and whether it is kept.

    ``base_failed`` marks documents under 50 words or with over half their
    words in repeated three-word windows. ``kept`` is false for those, and
    for documents whose log perplexity lies more than ``band_width`` times
    the quartile distance from their language's median, or whose word perplexity
    exceeds the median by more than ``band_width`` times its distance to the upper quartile. The bands are repeated
    per part, so that a language with most documents spreads over all tasks.
    """
    docs = docs.withColumn("row", F.xxhash64("doc_id", "lang", "text"))  # equal rows have equal figures
    words = word_perplexity(docs).groupBy("row").agg(F.max("log_word_perplexity").alias("log_word_perplexity"))
    rows = stored(figures(docs).join(words, "row", "left"), "quality").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    )
    quartiles = rows.where(~F.col("base_failed")).groupBy(F.coalesce("lang", F.lit("")).alias("band")).agg(
        F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10000).alias("q"),
        F.percentile_approx("log_word_perplexity", [0.5, 0.75], 10000).alias("w"),
    )
    most = F.col("w")[0] + band_width * F.greatest(F.col("w")[1] - F.col("w")[0], F.lit(MIN_SPREAD))
    reach = band_width * F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(MIN_SPREAD))
    inside = F.coalesce(F.abs(F.col("log_perplexity") - F.col("q")[1]) <= reach, F.lit(True))
    in_order = F.coalesce(F.col("log_word_perplexity") <= most, F.lit(True))
    parts = tasks(docs.sparkSession)
    rows = rows.withColumns({"band": F.coalesce("lang", F.lit("")), "part": F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")})
    spread = quartiles.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.join(spread, ["band", "part"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside & in_order).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(F.col("q")[1] - reach).alias("lower_band"), F.exp(F.col("q")[1] + reach).alias("upper_band"),
        F.exp("log_word_perplexity").alias("word_perplexity"), F.exp(most).alias("most_word_perplexity"),
    )
