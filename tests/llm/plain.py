"""Plain Python versions of the corpus operators, one text at a time, for comparison on small inputs."""

import hashlib
import re
from collections import Counter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile("[^\x20\x09-\x0d]+")
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def spans_digest(spans: list) -> str:
    return sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans))


def secrets(text: str | None) -> dict:
    text = text or ""
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    n = Counter(s[2] for s in spans)
    return {"n_assign": n["assign"], "n_access": n["access"], "n_hex": n["hex"],
            "base_sha256": spans_digest([(k, a, b) for a, _, k, b in sorted(spans)])}


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
    return total % 10 == 0


def personal(text: str | None) -> dict:
    text = text or ""

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    n = Counter(s[0] for s in spans)
    return {**{f"n_{k}": n[k] for k in ("email", "ip", "card", "phone")}, "base_sha256": spans_digest(spans)}


def quality(text: str | None) -> dict:
    text = text or ""
    words = SPACED.findall(text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if SPACED.search(line):
            dup += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeat = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall("[#*$%&|<>]", text)),
            "n_dup_lines": dup, "n_repeat_words": len(repeat), "base_failed": len(words) < 50 or 100 * len(repeat) > 50 * len(words)}


def decontamination(text: str | None, items: list[tuple]) -> dict:
    words = ALNUM.findall((text or "").translate(LOWER))
    joined, hit, found = words, set(), set()
    for item, body in items:
        own = ALNUM.findall((body or "").translate(LOWER))
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(joined) - size + 1) if windows else ():
            if tuple(joined[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return {"n_words": len(words), "n_hit": len(hit), "n_items": len(found), "items_sha256": sha(",".join(sorted(found))),
            "contaminated": len(hit) > 0 and 20 * len(hit) >= len(words)}


def licenses(text: str | None) -> dict:
    words = ALNUM.findall((text or "").translate(LOWER))
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return {"n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted({label for _, label in places}))}


def near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Shingle count and component of every document, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = SPACED.findall((text or "").translate(LOWER))
        sets[i] = set(zip(words, words[1:])) if len(words) != 1 else {tuple(words)}
    component = {i: i for i in texts}

    def top(i: int) -> int:
        while component[i] != i:
            i = component[i]
        return i

    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in texts}


def without_repeats(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Words, removed words and digest of the rest of every document."""
    words = {i: SPACED.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at : at + 13]), i)
    out = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < i for k in range(13)}
        out[i] = (len(own), len(gone), sha(" ".join(w for at, w in enumerate(own) if at not in gone)))
    return out


def without_repeated_bytes(texts: dict[int, str | None], size: int = 200) -> dict[int, tuple]:
    """Bytes, removed bytes, removed runs and digest of the rest of every document."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(d[at : at + size] for d in data.values() for at in range(len(d) - size + 1))
    out = {}
    for i, own in data.items():
        gone = bytearray(len(own))
        for at in range(len(own) - size + 1):
            if count[own[at : at + size]] > 1:
                gone[at : at + size] = b"\1" * size
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(own), sum(gone), spans, sha(bytes(b for b, g in zip(own, gone) if not g)))
    return out
