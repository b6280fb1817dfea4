"""Which tokens of two tokenizations of the same bytes overlap, by products of sparse matrices."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STRETCH = 1 << 20  # bytes whose incidence matrices are built at a time


@dataclass
class Rows:
    """A sparse matrix of ones by rows: row ``i`` has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def product_sizes(left: Rows, right: Rows) -> np.ndarray:
    """How many terms each row of ``left @ right`` adds up: the sizes of the right rows that it points to."""
    terms = np.r_[0, np.cumsum(np.diff(right.starts)[left.columns])]
    return np.diff(terms[left.starts])


def product(left: Rows, right: Rows) -> Rows:
    """Where ``left @ right`` is not zero, by Gustavson's method: each row merges the right rows that it points to."""
    at = ragged(right.starts[left.columns], np.diff(right.starts)[left.columns])
    row, column = np.repeat(np.arange(len(left.starts) - 1), product_sizes(left, right)), right.columns[at]
    if np.any((row[1:] == row[:-1]) & (column[1:] < column[:-1])):
        order = np.lexsort((column, row))
        row, column = row[order], column[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    return Rows(np.r_[0, np.cumsum(np.bincount(row[new], minlength=len(left.starts) - 1))], column[new])


def covering(ends: np.ndarray) -> Rows:
    """Tokens by bytes: every token has the bytes it is made of; ``ends`` tells where tokens end."""
    return Rows(np.r_[0, ends], np.arange(int(ends[-1])))


def covered(ends: np.ndarray) -> Rows:
    """Bytes by tokens: every byte has the token that it lies in."""
    return Rows(np.arange(int(ends[-1]) + 1), np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)))


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share a byte, as two arrays, ordered by the first.

    Both tokenizations cover the same bytes and both end at each of the
    ``cuts``. The matrices are built for one stretch between cuts at a time.
    """
    stops = cuts[np.unique(np.searchsorted(cuts, np.arange(STRETCH, int(cuts[-1]), STRETCH)))] if len(cuts) else cuts
    found_a, found_b, a, b, start = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0, 0, 0
    for stop in np.unique(np.r_[stops, cuts[-1:]]):
        next_a, next_b = np.searchsorted(ends_a, stop, side="right"), np.searchsorted(ends_b, stop, side="right")
        links = product(covering(ends_a[a:next_a] - start), covered(ends_b[b:next_b] - start))
        found_a.append(np.repeat(np.arange(a, next_a), np.diff(links.starts)))
        found_b.append(links.columns + b)
        a, b, start = next_a, next_b, stop
    return np.concatenate(found_a), np.concatenate(found_b)


def shared_groups(group_a: np.ndarray, group_b: np.ndarray, groups: int) -> np.ndarray:
    """With how many tokens of ``b`` each token of ``a`` shares its group.

    That is the product of the two group-incidence matrices. Only its sizes are
    worked out: a group of many tokens has all pairs of them.
    """
    members = Rows(np.r_[0, np.cumsum(np.bincount(group_b, minlength=groups))], np.arange(len(group_b)))
    return product_sizes(Rows(np.arange(len(group_a) + 1), group_a), members)
