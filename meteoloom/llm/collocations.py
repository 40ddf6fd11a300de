"""Phrases of two and three words that occur together more often than their parts suggest.

Every block of documents becomes a sequence of word numbers with an FM-index
in both directions. The index keeps, for each phrase, the rows that start with
it and the rows of the reversed sequence that end with it. One step extends
all phrases of a block by every word that stands before them (or behind them),
with the counts. Counts of blocks are summed over the corpus. Phrases of three
words are only looked for where both phrases of two words inside them are
frequent in the corpus, because no phrase is more frequent than its parts.

Words and phrases are told apart across blocks by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoloom.llm.arrays import BLOCK_BYTES, Texts, Words, byte_set, chunks, hash_bytes, mix
from meteoloom.llm.exchange import stored, tasks
from meteoloom.llm.pretokens import gather
from meteoloom.llm.tallies import pack, pack_keys, read_replies, totals, unpack

MIN_COUNT = 10
MOST_PHRASES = 2000
INSIDE_PERCENT = 50
UNKNOWN = "und"

_STOPS = byte_set(b".,;:!?\n\x0b\x0c\r")
_WORD = byte_set(b" \t.,;:!?\n\x0b\x0c\r", inverse=True)


class Phrases:
    """Phrases of a block: their words' numbers, their first row in either direction, and how often they occur."""

    def __init__(self, words: tuple[np.ndarray, ...], ahead: np.ndarray, back: np.ndarray, counts: np.ndarray):
        self.words, self.ahead, self.back, self.counts = words, ahead, back, counts

    def where(self, mask: np.ndarray) -> Phrases:
        return Phrases(tuple(w[mask] for w in self.words), self.ahead[mask], self.back[mask], self.counts[mask])


class Index:
    """FM-index of a sequence of word numbers in both directions. Zero parts the pieces, and stands at both ends.

    Rows are sorted by three words, which is all that phrases of up to three need.
    """

    def __init__(self, sequence: np.ndarray):
        self.sequence = sequence.astype(np.uint64)
        self.directions = [self._sort(self.sequence), self._sort(self.sequence[::-1])]

    @staticmethod
    def _sort(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word before each row's, and the row that starts with that word."""
        order = np.lexsort((np.roll(s, -2), s << np.uint64(32) | np.roll(s, -1)))
        before = s[order - 1]
        rows = np.empty(len(s), np.int64)
        rows[np.argsort(before, kind="stable")] = np.arange(len(s))
        return before.astype(np.int64), rows

    def words(self) -> Phrases:
        counts = np.bincount(self.sequence.astype(np.int64))
        first = np.cumsum(counts) - counts
        return Phrases((np.arange(1, len(counts)),), first[1:], first[1:], counts[1:])

    def extended(self, phrases: Phrases, left: bool) -> Phrases:
        """All phrases that are one word longer, on the left or on the right."""
        before, rows = self.directions[not left]
        here, other = (phrases.ahead, phrases.back) if left else (phrases.back, phrases.ahead)
        ends = np.cumsum(phrases.counts)
        parent = np.repeat(np.arange(len(ends)), phrases.counts)
        at = np.arange(len(parent)) + (here - ends + phrases.counts)[parent]
        word = before[at]
        order = np.argsort(parent << 32 | word, kind="stable")
        word, at = word[order], at[order]
        new = np.flatnonzero(np.diff(word, prepend=-1).astype(bool) | np.diff(parent, prepend=-1).astype(bool))
        counts, of = np.diff(np.append(new, len(word))), parent[new]
        # In the other direction the longer phrases lie within the shorter one's rows, in the order of the added word.
        here, other, word = rows[at[new]], other[of] + new - (ends - phrases.counts)[of], word[new]
        kept = tuple(w[of] for w in phrases.words)
        found = Phrases((word, *kept), here, other, counts) if left else Phrases((*kept, word), other, here, counts)
        return found.where(word > 0)


def _hashes(texts: list[str]) -> np.ndarray:
    view = Texts(pa.array(texts, pa.string()))
    return hash_bytes(view.data, view.offsets[:-1], view.offsets[1:]) | np.uint64(1)


def _word_keys(hashes: np.ndarray, langs: list[str], lang_of: np.ndarray) -> np.ndarray:
    """Keys of words, given their hashes, that differ between languages."""
    return mix(hashes ^ mix(_hashes(langs))[lang_of])


def phrase_keys(word_keys: np.ndarray, *words: np.ndarray) -> np.ndarray:
    key = word_keys[words[0] - 1]
    for w in words[1:]:
        key = mix(key * np.uint64(3) + word_keys[w - 1])
    return key


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of each block."""
    block = TaskContext.get().partitionId() << 32
    for batch in chunks(batches, size=BLOCK_BYTES):
        texts, langs = Texts(batch.column("text")), batch.column("lang").fill_null(UNKNOWN)
        words = Words(texts, _WORD, fold=True)
        names, lang = np.unique(langs.to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
        lang_of = lang[words.text_of]
        _, at, number = np.unique(_word_keys(words.hashes(), names, lang_of), return_index=True, return_inverse=True)

        stops = np.concatenate([[0], np.cumsum(_STOPS[texts.data])])[words.starts]
        opens = np.diff(stops, prepend=-1).astype(bool) | np.diff(words.text_of, prepend=-1).astype(bool)
        sequence = np.zeros(len(words) + opens.sum() + 1, np.int64)
        sequence[np.arange(len(words)) + np.cumsum(opens)] = number + 1

        lengths = (words.ends - words.starts)[at]
        spelled = pa.StringArray.from_buffers(
            len(at), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.py_buffer(gather(words.data, words.starts[at], lengths))
        )
        yield pa.RecordBatch.from_arrays([
            pa.array([block]), *(pa.array([x], pa.binary()) for x in (pack(sequence), pack(lang_of[at]))),
            pc.binary_join(pa.ListArray.from_arrays([0, len(at)], spelled), " "),
            pa.array([[{"lang": n, "n": c} for n, c in zip(names, np.bincount(lang_of, minlength=len(names)).tolist())]], pa.list_(_LANG)),
        ], names=["block", "sequence", "word_langs", "words", "langs"])
        block += 1


_INDEXED = "block long, sequence binary, word_langs binary, words string, langs array<struct<lang: string, n: long>>"
_LANG = pa.struct([("lang", pa.string()), ("n", pa.int64())])
_PHRASE = "lang string, phrase string, a long, l1 long, r1 long, l2 long, r2 long"
_NAMES = [column.split()[0] for column in _PHRASE.split(", ")]


class Block:
    """A block's words and index, and the sorted keys of its words and phrases of two words."""

    def __init__(self, row: dict):
        words, langs = row["words"].split(" ") if row["words"] else [], [x["lang"] for x in row["langs"]]
        self.words, self.langs, self.lang_of = np.array(words, object), np.array(langs, object), unpack(row["word_langs"]).astype(np.int64)
        self.word_keys = _word_keys(_hashes(words), langs, self.lang_of)
        self.index = Index(unpack(row["sequence"]).astype(np.int64))
        self.single = self.index.words()
        self.double = self.index.extended(self.single, left=True)
        keys = np.concatenate([self.word_keys, phrase_keys(self.word_keys, *self.double.words)])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def spelled(self, words: tuple[np.ndarray, ...]) -> list[np.ndarray]:
        """Each phrase's language and text."""
        return [self.langs[self.lang_of[words[0] - 1]], self.text(words)]

    def text(self, words: tuple[np.ndarray, ...]) -> np.ndarray:
        return sum((" " + self.words[w - 1] for w in words[1:]), self.words[words[0] - 1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each block's words and phrases of two words."""
    for batch in batches:
        for row in batch.to_pylist():
            own = Block(row)
            counts = np.concatenate([own.single.counts, own.double.counts])[own.order]
            yield pa.RecordBatch.from_pydict({"block": [row["block"]], "keys": [pack_keys(own.keys)], "counts": [pack(counts)]})


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Report frequent phrases of two words, and count those of three words that are made of such."""
    for batch in batches:
        for row in batch.to_pylist():
            own = Block(row)
            place = np.argsort(own.order)
            sums, chosen = (x[place] for x in read_replies(row["replies"]))
            single, sums, chosen = sums[: len(own.word_keys)], sums[len(own.word_keys) :], chosen[len(own.word_keys) :]
            double, chosen, sums = own.double.where(sums > 0), chosen[sums > 0], sums[sums > 0]
            first, second = (w[chosen] for w in double.words)
            pairs = [*own.spelled((first, second)), sums[chosen], single[first - 1], single[second - 1]]

            codes = double.words[0] << 32 | double.words[1]
            order = np.argsort(codes)
            codes, sums = np.append(codes[order], -1), sums[order]
            triple = own.index.extended(double, left=False)
            inner = np.searchsorted(codes[:-1], triple.words[1] << 32 | triple.words[2])
            both = codes[inner] == triple.words[1] << 32 | triple.words[2]
            triple, inner = triple.where(both), inner[both]
            outer = np.searchsorted(codes[:-1], triple.words[0] << 32 | triple.words[1])
            # Neighbours share their first words, which keeps the columns small; the keys' places lead from the replies to them.
            order = np.lexsort(triple.words[::-1])
            triple, inner, outer = triple.where(order), inner[order], outer[order]
            keys = phrase_keys(own.word_keys, *triple.words)
            order = np.argsort(keys)
            parts = [np.argsort(order), own.lang_of[triple.words[0] - 1], single[triple.words[0] - 1], sums[inner], sums[outer], single[triple.words[2] - 1]]
            yield pa.RecordBatch.from_pydict({
                "block": [row["block"]], "keys": [pack_keys(keys[order])], "counts": [pack(triple.counts[order])],
                "pairs": pa.array([[dict(zip(_NAMES, p)) for p in zip(*(x.tolist() for x in pairs))]], pa.list_(_PAIR)),
                "langs": [own.langs.tolist()], "triples": [zstandard.compress("\n".join(own.text(triple.words)).encode())],
                "parts": [[pack(p) for p in parts]],
            })


_PAIR = pa.struct([(name, pa.string() if name in ("lang", "phrase") else pa.int64()) for name in _NAMES])
_EXTENDED = f"""block long, keys binary, counts binary, pairs array<struct<{_PHRASE.replace(" ", ": ").replace(",: ", ", ")}>>,
                langs array<string>, triples binary, parts array<binary>"""


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of three words that occur often enough, each from one of its blocks."""
    for batch in batches:
        for row in batch.to_pylist():
            sums, chosen = read_replies(row["replies"])
            place, *parts = (unpack(p).astype(np.int64) for p in row["parts"])
            wanted = chosen[place]
            sums, (lang, *parts) = sums[place][wanted], [p[wanted] for p in parts]
            text = np.array(zstandard.decompress(row["triples"]).decode().split("\n"), object)[wanted]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.array(row["langs"], object)[lang], pa.string()), pa.array(text, pa.string()), *map(pa.array, (sums, *parts))
            ], names=_NAMES)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases with ``min_count`` occurrences or more, and the number of words ``n`` of each ``lang``.

    ``a`` counts the phrase; ``l1`` and ``r1`` its parts when cut after the
    first word, ``l2`` and ``r2`` when cut after the second.
    """
    indexed = stored(docs.select("text", "lang").mapInArrow(_index, _INDEXED), "phrase-index")

    def frequent(keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.where(sums >= min_count, sums, 0)

    answers = totals(indexed.mapInArrow(_count, "block long, keys binary, counts binary"), frequent)
    extended = stored(indexed.join(answers.hint("merge"), "block").mapInArrow(_extend, _EXTENDED), "phrase-counts")
    triples = extended.select("block", "langs", "triples", "parts").join(totals(extended, frequent).hint("merge"), "block").mapInArrow(_frequent, _PHRASE)
    sizes = indexed.select(F.explode("langs").alias("x")).groupBy("x.lang").agg(F.sum("x.n").alias("n"))
    return extended.select(F.inline("pairs")).union(triples), sizes


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, most: int = MOST_PHRASES, inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """The ``most`` strongest phrases of every ``lang``, ranked.

    Texts are split at ``.,;:!?`` and line ends, and into words at spaces and
    tabs; A-Z count as a-z. A phrase of two or three words occurring ``a``
    times whose parts occur ``l`` and ``r`` times scores a * a / (l * r) in
    millionths, rounded down, at its weakest cut (the first of equals). A
    phrase is left out when a frequent longer one accounts for
    ``inside_percent`` of its occurrences or more. Equal scores rank by
    ``a``, then by the phrase's bytes. A null ``lang`` reads as ``und``; null
    and empty texts have no words, and repeated rows count each time.
    """
    phrases, sizes = phrase_counts(docs, min_count)
    phrases = stored(phrases, "phrases")
    parts = F.split("phrase", " ")
    longer = phrases.where("l2 IS NOT NULL").select("lang", "a", F.explode(F.array(
        F.concat_ws(" ", parts[0], parts[1]), F.concat_ws(" ", parts[1], parts[2])
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))

    def cut(k: int) -> str:
        # 38 digits hold the exact products for counts up to 10**16.
        a, l, r = (f"CAST({c} AS DECIMAL(19, 0))" for c in ("a", f"l{k}", f"r{k}"))
        return f"IF(l{k} IS NULL, NULL, STRUCT((1000000 * {a} * {a}) DIV ({l} * {r}) AS score, {k} AS k, l{k} AS l, r{k} AS r))"

    scored = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {inside_percent} * a").select(
        "lang", "phrase", "a", F.expr(f"array_min(filter(array({cut(1)}, {cut(2)}), x -> x IS NOT NULL))").alias("cut")
    )
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(tasks(docs.sparkSession)))
    # The strongest of each part come first, so that no task sorts all phrases of a language.
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
