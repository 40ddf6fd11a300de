"""Collocations against plain Python, on rows made up here."""

import random
import re
from collections import Counter

import pytest

from meteoloom.llm.collocations import collocations
from tests.llm.plain import LOWER

WORDS = ["new", "York", "city", "of", "the", "é", "Straße", "high", "school", "a-b", "\x1c", *(f"w{i}" for i in range(30))]
ENDS = [" ", "  ", "\t", " ", " ", " ", " ", ". ", ",", "\n", "!"]


def rows(n: int = 500) -> list[tuple]:
    draw = random.Random(7)

    def text() -> str:
        out = []
        for _ in range(draw.randint(0, 40)):
            out += [draw.choice(["new york city", "High school", draw.choice(WORDS), draw.choice(WORDS)]), draw.choice(ENDS)]
        return "".join(out)

    made = [(draw.choice(["en", "en", "en", "fr", None, "und", ""]), text()) for _ in range(n)]
    return made + [("en", None), ("de", ""), ("en", "so so so so " * 300), ("tied", "b a. c b. " * 10)] + made[:40]


def plain(texts: list[tuple], least: int, most: int) -> list[tuple]:
    counts, sizes = {}, Counter()
    for lang, text in texts:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            sizes["und" if lang is None else lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    inside[part] = max(inside[part], a)
        scored = []
        for p, a in candidates.items():
            if not (inside[p] and 100 * inside[p] >= 50 * a):
                score, _, left, right = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("most", [2000, 7])
def test_phrases_equal_plain_python(spark, most):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows()], "lang string, text string, rank int").repartition(6)
    found = sorted(map(tuple, collocations(docs, most=most).collect()))
    assert found == plain(rows(), 10, most) and found


def test_empty_tables_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("", "en"), (" .", "en")], "text string, lang string").repartition(3)).count() == 0
