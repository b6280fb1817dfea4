"""Suffix arrays by induced sorting, and permuted common prefixes, in whole-array steps."""

from __future__ import annotations

import numpy as np


def _induce(symbols: np.ndarray, wanted: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """The seeds and all wanted suffixes in order.

    Each sorted suffix places the one that starts a symbol earlier, if wanted,
    at the next free slot of its first symbol's bucket; seeds stand at the end
    of their bucket. The slots up to the first free one are final, so they are
    worked off together.
    """
    free, taken = np.bincount(symbols[wanted], minlength=size), np.bincount(symbols[seeds], minlength=size)
    head = np.cumsum(free + taken) - free - taken
    order = np.full(int(free.sum() + taken.sum()), -1, np.int64)
    first = symbols[seeds]
    order[(head + free)[first] + np.arange(len(seeds)) - (np.cumsum(taken) - taken)[first]] = seeds
    at, step = 0, 1024
    while at < len(order):
        ahead = order[at : at + step]
        gaps = ahead < 0
        stop = int(gaps.argmax()) if gaps.any() else len(ahead)
        before = ahead[:stop] - 1
        before = before[(before >= 0) & wanted[before]]
        at, step = at + stop, max(1024, 2 * stop)
        if len(before):
            bucket = symbols[before]
            sort = np.argsort(bucket, kind="stable")
            bucket = bucket[sort]
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            counts = np.diff(np.r_[starts, len(bucket)])
            order[head[bucket] + np.arange(len(bucket)) - np.repeat(starts, counts)] = before[sort]
            head[bucket[starts]] += counts
    return order


def _induce_both(symbols: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    larger = ~smaller
    order = _induce(symbols, larger, seeds, size)
    rest = smaller.copy()
    rest[-1] = False
    down = np.r_[order[larger[order]][::-1], len(symbols) - 1]
    return _induce((size - 1 - symbols).astype(symbols.dtype), rest, down, size)[::-1]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order. The last symbol must be 0 and the only 0."""
    n, size = len(symbols), int(symbols.max()) + 1
    if np.bincount(symbols).max() == 1:
        return np.argsort(symbols)
    # A suffix is smaller if it is less than the next one; equal symbols go by what follows them.
    symbols = symbols.astype(np.uint16 if size <= 1 << 16 else np.int64)
    step = (symbols[1:] > symbols[:-1]).astype(np.int8) - (symbols[1:] < symbols[:-1])
    decided = np.where(step != 0, np.arange(n - 1), n - 1)
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    smaller = np.r_[np.r_[step, 1][decided] > 0, True]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce_both(symbols, smaller, leftmost, size)

    order = _induce_both(symbols, smaller, leftmost[np.argsort(symbols[leftmost], kind="stable")], size)
    number = np.full(n, -1)
    number[leftmost] = np.arange(len(leftmost))
    order = order[number[order] >= 0]
    lengths = np.r_[np.diff(leftmost) + 1, 1][number[order]]
    same = lengths[1:] == lengths[:-1]
    open_, offset = np.flatnonzero(same), 0
    while len(open_):
        differ = symbols[order[open_] + offset] != symbols[order[open_ + 1] + offset]
        same[open_[differ]] = False
        offset += 1
        open_ = open_[~differ & (lengths[open_] > offset)]
    names = np.empty(len(leftmost), np.int64)
    names[number[order]] = np.cumsum(np.r_[0, ~same])
    return _induce_both(symbols, smaller, leftmost[suffix_array(names)], size)


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before it in order (-1: none) and the length of their common prefix.

    In text order the length falls by one from each position to the next, except
    where the symbols before the two suffixes differ. Only there is it counted.
    """
    n = len(symbols)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    counted = (before < 0) | (before == 0) | (np.arange(n) == 0)
    counted[1:] |= symbols[:-1] != symbols[before[1:] - 1]
    starts = np.flatnonzero(counted)
    lengths, reach = np.zeros(n, np.int64), np.arange(16)
    active = starts[before[starts] >= 0]
    while len(active):
        a, b = active + lengths[active], before[active] + lengths[active]
        equal = symbols.take(a[:, None] + reach, mode="clip") == symbols.take(b[:, None] + reach, mode="clip")
        run = np.where(equal.all(axis=1), 16, equal.argmin(axis=1))
        lengths[active] += run
        active = active[run == 16]
    last = np.maximum.accumulate(np.where(counted, np.arange(n), 0))
    return before, lengths[last] - (np.arange(n) - last)


def repeated_windows(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text, at which starts its ``width`` bytes occur a second time in any of the texts."""
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\0".join(texts) + b"\0\0", np.uint8).astype(np.int64) + 2
    ends = np.cumsum(sizes + 1) - 1
    joined[ends] = 1
    joined[-1] = 0
    order = suffix_array(joined)
    before, length = common_prefixes(joined, order)
    room = np.repeat(ends, sizes + 1) - np.arange(len(joined) - 1) >= width
    found = np.flatnonzero((length[:-1] >= width) & room)
    again = np.zeros(len(joined), bool)
    again[found] = again[before[found]] = True
    return [np.flatnonzero(again[end - size : end]) for end, size in zip(ends, sizes, strict=True)]
