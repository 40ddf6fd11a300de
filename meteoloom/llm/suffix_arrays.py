"""Suffix arrays by induced sorting, and the repeats that permuted common prefixes show.

Suffixes are smaller or larger than their right neighbour. The order of the
leftmost smaller ones induces the order of all others in two passes over the
buckets of first characters; each step places whole arrays of suffixes.
"""

from __future__ import annotations

import numpy as np

from meteoloom.llm.arrays import hash_slices, mix

SYMBOLS = 257


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given the leftmost smaller ones in order within their first character."""
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    seed_ends = np.searchsorted(text[seeds], np.arange(SYMBOLS + 1))
    counts = np.bincount(text, minlength=SYMBOLS)
    ends = np.cumsum(counts)
    begins = ends - counts
    found = np.zeros(len(text), np.int32)

    def before(at: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Left neighbours of one kind by first character, their number per character, and their rank in it."""
        left = at[at > 0] - 1
        left = left[smaller[left] == kind]
        first = text[left]
        number = np.bincount(first, minlength=SYMBOLS)
        rank = np.arange(len(left)) - np.repeat(np.cumsum(number) - number, number)
        return left[np.argsort(first, kind="stable")], number, rank

    heads = begins.copy()

    def larger_from(at: np.ndarray) -> None:
        left, number, rank = before(at, False)
        found[np.repeat(heads, number) + rank] = left
        np.add(heads, number, out=heads)

    for c in np.flatnonzero(counts):
        done = begins[c]
        while done < heads[c]:
            at, done = found[done : heads[c]], int(heads[c])
            larger_from(at)
        larger_from(seeds[seed_ends[c] : seed_ends[c + 1]])

    tails = ends.copy()

    def smaller_from(at: np.ndarray) -> None:
        left, number, rank = before(at[::-1], True)
        found[np.repeat(tails, number) - 1 - rank] = left
        np.subtract(tails, number, out=tails)

    for c in np.flatnonzero(counts)[::-1]:
        done = ends[c]
        while tails[c] < done:
            at, done = found[tails[c] : done], int(tails[c])
            smaller_from(at)
        smaller_from(found[begins[c] : heads[c]])
    found[0] = len(text) - 1
    return found


def _order_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names: ties are sorted again by what follows, twice as far each time."""
    order = np.argsort(names, kind="stable")
    rank = np.empty(len(names), np.int64)
    rank[order] = np.searchsorted(names[order], names[order])
    result, tied, reach = order.copy(), order, 1
    while True:
        own = rank[tied]
        alone = np.ones(len(tied) + 1, bool)
        alone[1:-1] = own[1:] != own[:-1]
        tied = tied[~(alone[:-1] & alone[1:])]
        if not len(tied):
            return result
        own = rank[tied]
        follows = np.where(tied + reach < len(names), rank[np.minimum(tied + reach, len(names) - 1)], -1)
        again = np.lexsort((follows, own))
        tied, own, follows = tied[again], own[again], follows[again]
        group = np.concatenate([[True], own[1:] != own[:-1]])
        new = group | np.concatenate([[True], follows[1:] != follows[:-1]])
        at = np.arange(len(tied))
        since = np.maximum.accumulate(np.where(group, at, 0))
        result[own + at - since] = tied
        rank[tied] = own + np.maximum.accumulate(np.where(new, at, 0)) - since
        reach *= 2


def _ended(data: np.ndarray) -> np.ndarray:
    """Bytes as symbols from 1, closed by a 0 that is smaller than all of them."""
    return np.append(data.astype(np.int16) + 1, np.int16(0))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of the bytes in ascending order; the empty suffix comes first."""
    text = _ended(data)
    if len(text) == 1:
        return np.zeros(1, np.int32)
    change = np.where(text[:-1] != text[1:], np.arange(len(data)), len(data))
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = np.append(text[change] < text[change + 1], True)
    leftmost = smaller.copy()
    leftmost[0] = False
    leftmost[1:] &= ~smaller[:-1]
    seeds = np.flatnonzero(leftmost).astype(np.int32)

    rough = _induce(text, smaller, seeds)
    rough = rough[leftmost[rough]]
    place = np.searchsorted(seeds, rough)
    values = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))[text] | np.uint64(1)
    pieces = hash_slices(values, seeds, np.append(seeds[1:] + 1, len(text)))[place]
    names = np.empty(len(seeds), np.int64)
    names[place] = np.cumsum(np.concatenate([[0], pieces[1:] != pieces[:-1]]))
    return _induce(text, smaller, seeds[_order_names(names)])


def repeated_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Mask of the positions whose next ``size`` bytes also start at another position.

    Common prefixes are taken in text order. One whose left neighbours agree
    is the previous one less a byte, so only the others are compared.
    """
    text, order = _ended(data), suffix_array(data)
    previous = np.zeros(len(text), np.int32)
    previous[order[1:]] = order[:-1]
    at = np.arange(len(text))
    compared = (at % size == 0) | (previous == 0) | (text[at - 1] == 0) | (text[at - 1] != text[previous - 1])
    left = np.flatnonzero(compared[:-1])
    common = np.zeros(len(text), np.int64)
    for length in range(2 * size):
        left = left[text[left + length] == text[previous[left] + length]]
        if not len(left):
            break
        common[left] = length + 1
    since = np.maximum.accumulate(np.where(compared, at, 0))
    long = (common[since] - (at - since) >= size)[:-1]
    mask = long.copy()
    mask[previous[:-1][long]] = True
    return mask
