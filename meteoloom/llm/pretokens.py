"""Split texts the way byte-level BPE vocabularies expect, and encode each distinct piece once.

The pieces are the matches of
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``,
found for a whole batch from the character classes of neighbouring characters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from meteoloom.llm.arrays import Texts, hash_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
MOST_CACHED = 1 << 20


@lru_cache(1)
def classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[_SPACES] = SPACE
    return table


def pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts of all pieces, closed by the end of the data; and each text's first piece, closed likewise."""
    data = texts.data
    if not len(data):
        return np.zeros(1, np.int64), np.zeros(len(texts) + 1, np.int64)
    lead = np.flatnonzero(data & 0xC0 != 0x80)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = classes()[chars]
    first = np.zeros(len(chars) + 3, bool)
    first[np.searchsorted(lead, texts.offsets[:-1][np.diff(texts.offsets) > 0])] = True
    opens = first.copy()
    opens[1 : len(chars)] |= kind[1:] != kind[:-1]

    after_space = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1 : len(chars)]) + 1
    opens[after_space - 1] = True
    opens[after_space] = chars[after_space - 1] != ord(" ")

    padded = np.concatenate([chars, np.zeros(3, np.uint32)])
    quote = np.flatnonzero((chars == ord("'")) & opens[: len(chars)])
    quote = quote[~first[quote + 1]]
    one, two = padded[quote + 1], np.where(first[quote + 2], 0, padded[quote + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one * 0x10000 + two, [ord(a) * 0x10000 + ord(b) for a, b in ("re", "ve", "ll")])
    opens[quote[short | long] + 1] = False
    opens[quote[short] + 2] = True
    opens[quote[long] + 3] = True

    starts = np.append(lead[np.flatnonzero(opens[: len(chars)])], len(data))
    return starts, np.searchsorted(starts, texts.offsets)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]`` end to end."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes batches of texts, cut by ``split``, with ``encode(list of pieces) -> (ids, ids per piece)``.

    Ids of pieces already seen are reused, also by later tasks of the same
    worker process. The store starts anew when it is full, which costs time
    and changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], split: Callable = pieces):
        self.encode, self.split = encode, split
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.lengths, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids start, closed by their number."""
        starts, bounds = self.split(texts)
        distinct, at, of = np.unique(hash_bytes(texts.data, starts[:-1], starts[1:]), return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > MOST_CACHED:
            self._forget()
        place = np.searchsorted(self.keys, distinct)
        new = np.append(self.keys, np.uint64(0))[place] != distinct
        if new.any():
            data, fresh, place = texts.data.tobytes(), at[new], place[new]
            ids, lengths = self.encode([data[a:b] for a, b in zip(starts[fresh].tolist(), starts[fresh + 1].tolist())])
            self.keys = np.insert(self.keys, place, distinct[new])
            self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, place, lengths)
            self.ids = np.concatenate([self.ids, ids])
        row = np.searchsorted(self.keys, distinct)[of]
        counts = self.lengths[row]
        return gather(self.ids, self.starts[row], counts), np.concatenate([[0], np.cumsum(counts)])[bounds]
