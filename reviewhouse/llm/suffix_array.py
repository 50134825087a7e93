"""Suffix arrays of byte strings by induced sorting, with the common prefixes of neighbours."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes) in sorted order.

    A suffix is smaller (S) or larger (L) than the one after it.  Only the
    leftmost S suffixes of each run need sorting: first the substrings between
    them, then, by their names, whole suffixes.  The order of all others is
    induced from them, bucket by bucket of first bytes.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    text = np.ascontiguousarray(text, np.uint8)
    # a run of equal bytes has the type of its last one
    change = np.flatnonzero(text[1:] != text[:-1])
    next_change = np.searchsorted(change, np.arange(n))
    rises = np.append(text[change + 1] > text[change], False)
    smaller = rises[next_change]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        induced = _induce(text, smaller, leftmost)
        order = _sort_by_names(text, leftmost, induced[is_leftmost[induced]])
        leftmost = leftmost[order]
    return _induce(text, smaller, leftmost)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given that of the leftmost S suffixes.

    Each step handles all suffixes known so far in one bucket at once.
    """
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.empty(len(text), np.int64)
    bytes_used = np.flatnonzero(counts)

    firsts = text[leftmost]
    leftmost = leftmost[np.argsort(firsts, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(firsts, minlength=256))])

    heads = starts.copy()

    def place_larger(known: np.ndarray) -> None:
        before = known - 1
        before = before[(before >= 0) & ~smaller[before]]
        if len(before):
            first = text[before]
            by_byte = np.argsort(first, kind="stable")
            added = np.bincount(first, minlength=256)
            first = first[by_byte]
            order[heads[first] + np.arange(len(first)) - (np.cumsum(added) - added)[first]] = before[by_byte]
            heads[:] += added

    place_larger(np.array([len(text)]))  # the empty suffix comes first
    for byte in bytes_used:
        at = starts[byte]
        while at < heads[byte]:
            known, at = order[at:heads[byte]], heads[byte]
            place_larger(known)
        place_larger(leftmost[bounds[byte]:bounds[byte + 1]])

    tails = ends.copy()

    def place_smaller(known: np.ndarray) -> None:
        before = known - 1
        before = before[(before >= 0) & smaller[before]]
        if len(before):
            first = text[before]
            by_byte = np.argsort(first, kind="stable")
            added = np.bincount(first, minlength=256)
            first = first[by_byte]
            order[tails[first] - 1 - np.arange(len(first)) + (np.cumsum(added) - added)[first]] = before[by_byte]
            tails[:] -= added

    for byte in bytes_used[::-1]:
        at = ends[byte]
        while tails[byte] < at:
            known, at = order[tails[byte]:at][::-1], tails[byte]
            place_smaller(known)
        place_smaller(order[starts[byte]:heads[byte]][::-1])
    return order


def _sort_by_names(text: np.ndarray, leftmost: np.ndarray, by_substring: np.ndarray) -> np.ndarray:
    """Order of the leftmost S suffixes, given the order of the substrings between them.

    Equal substrings get the same name.  Suffixes are then sorted as strings of
    names, each round by twice as many names as the one before.
    """
    length = np.append(np.diff(leftmost), len(text) - leftmost[-1]) + 1
    nth = np.searchsorted(leftmost, by_substring)
    same = length[nth[1:]] == length[nth[:-1]]
    same[(nth[1:] == len(leftmost) - 1) | (nth[:-1] == len(leftmost) - 1)] = False  # the last one reaches the end
    open_pairs, offset = np.flatnonzero(same), 0
    while len(open_pairs):
        equal = text[by_substring[open_pairs + 1] + offset] == text[by_substring[open_pairs] + offset]
        same[open_pairs[~equal]] = False
        offset += 1
        open_pairs = open_pairs[equal & (length[nth[open_pairs]] > offset)]
    names = np.empty(len(leftmost), np.int64)
    names[nth] = np.cumsum(np.append(True, ~same))
    step, top = 1, int(names.max())
    while top < len(names):
        later = np.zeros_like(names)
        later[:-step] = names[step:]
        pairs = names * (len(names) + 1) + later
        order = np.argsort(pairs, kind="stable")
        ordered = pairs[order]
        names[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        step, top = 2 * step, int(names.max())
    return np.argsort(names, kind="stable")


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, borders: np.ndarray) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in ``order``.

    Stepping one position to the right shortens the shared prefix by one byte,
    unless the bytes to the left differ.  So only positions where they differ,
    and those that ``borders`` marks, are compared byte by byte, up to ``most``
    bytes; the result is right up to ``most`` less the distance to the last such position.
    """
    n = len(text)
    previous = np.full(n, -1)
    previous[order[1:]] = order[:-1]
    own = np.arange(n)
    start = borders | (previous <= 0) | (own == 0)
    start |= text[own - 1] != text[previous - 1]
    compared = np.flatnonzero(start)
    shared = np.zeros(n, np.int64)
    active = compared[previous[compared] >= 0]
    for offset in range(most):
        active = active[np.maximum(active, previous[active]) + offset < n]
        active = active[text[active + offset] == text[previous[active] + offset]]
        if not len(active):
            break
        shared[active] += 1
    last = np.maximum.accumulate(np.where(start, own, 0))
    return np.maximum(shared[last] - (own - last), 0)
