"""Suffix arrays by induced sorting, and their permuted common prefixes.

The scans of induced sorting run over blocks of the array: a block ends before
the first slot that one of its own suffixes fills, so all its entries are final
and NumPy can place what they induce in one step.
"""

from __future__ import annotations

import numpy as np

#: Slots looked at together, and how few suffixes are placed by binary search.
_LEAST, _MOST, _SMALL = 256, 1 << 17, 4096
_NUMBERS = np.arange(_MOST)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an array of integers from 0 up, in their order.

    A suffix that is a prefix of another comes first. Linear in the length of
    the text, however often it repeats itself.
    """
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    sizes = np.bincount(text)
    heads = np.concatenate(([0], np.cumsum(sizes)))
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost, heads)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = _induce(text, smaller, leftmost, heads)
    order = order[is_leftmost[order]]
    names, distinct = _name(text, leftmost, order)
    if distinct < len(leftmost):
        ranks = suffix_array(names)
    else:
        ranks = np.empty(len(names), np.int32)
        ranks[names] = np.arange(len(names), dtype=np.int32)
    return _induce(text, smaller, leftmost[ranks], heads)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts right after it."""
    last = np.flatnonzero(np.append(text[:-1] != text[1:], True))  # of each run of equal values
    rises = np.append(text[last[:-1]] < text[last[:-1] + 1], False)
    return np.repeat(rises, np.diff(last, prepend=-1))


def _name(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, int]:
    """Ranks of the leftmost-smaller substrings, in text order, and how many differ."""
    at = np.empty(len(text), np.int32)
    at[leftmost] = np.arange(len(leftmost), dtype=np.int32)
    lengths = np.append(np.diff(leftmost) + 1, 0)  # the last one ends at the end of the text and equals no other
    a, b = order[:-1], order[1:]
    size = lengths[at[a]]
    same = (size == lengths[at[b]]) & (size > 0)
    open_, step = np.flatnonzero(same), 0
    while len(open_):
        equal = text[a[open_] + step] == text[b[open_] + step]
        same[open_[~equal]] = False
        step += 1
        open_ = open_[equal & (size[open_] > step)]
    ranks = np.concatenate(([0], np.cumsum(~same)))
    names = np.empty(len(leftmost), np.int64)
    names[at[order]] = ranks
    return names, int(ranks[-1]) + 1


def _place(found: np.ndarray, chars: np.ndarray, suffixes: np.ndarray, free: np.ndarray, step: int) -> None:
    """Puts suffixes into the next free slots of their characters' buckets, in order."""
    by = chars.argsort(kind="stable")
    chars = chars[by]
    if len(chars) < _SMALL:
        first = chars.searchsorted(chars)
    else:
        new = np.flatnonzero(chars[1:] != chars[:-1]) + 1
        first = np.repeat(np.append(0, new), np.diff(new, prepend=0, append=len(chars)))
    slots = free[chars] + step * (_NUMBERS[: len(chars)] - first if len(chars) <= len(_NUMBERS) else np.arange(len(chars)) - first)
    found[slots] = suffixes[by]
    free[chars] = slots + step  # of equal characters the last one counts


def _scan(text: np.ndarray, found: np.ndarray, takes: np.ndarray, free: np.ndarray, step: int) -> None:
    """Lets every suffix, in order, place the one that starts before it, if ``takes`` has that one.

    With ``step`` 1 buckets fill from their heads and the scan goes up; with -1
    both go the other way.
    """
    n = len(text)
    at, block = 0, _LEAST  # slots are counted in the direction of the scan
    while at < n:
        end = min(n, at + block)
        here = found[at:end] if step > 0 else found[n - end : n - at][::-1]
        slots = (here > 0).nonzero()[0]
        before = here[slots] - 1
        fits = takes[before].nonzero()[0]
        if len(fits):
            slots, before = slots[fits], before[fits]
            chars = text[before]
            filled = int(free[chars].min()) if step > 0 else n - 1 - int(free[chars].max())
            if filled < end:  # what comes from there on isn't final yet
                end = filled
                keep = slots.searchsorted(end - at)
                before, chars = before[:keep], chars[:keep]
            if len(before):
                _place(found, chars, before, free, step)
        block = min(_MOST, max(_LEAST, 2 * (end - at)))
        at = end


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the given order of the leftmost-smaller ones."""
    found = np.full(len(text), -1, np.int32)
    if len(leftmost):
        back = leftmost[::-1]
        _place(found, text[back], back, heads[1:] - 1, -1)
    free = heads[:-1].copy()
    found[free[text[-1]]] = len(text) - 1
    free[text[-1]] += 1
    _scan(text, found, ~smaller, free, 1)
    found[(found >= 0) & smaller[found]] = -1
    _scan(text, found, smaller, heads[1:] - 1, -1)
    return found


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the length it shares with the one before it in ``order``.

    Where the characters before the two are equal too, the length is one less
    than that of the suffix one to the left, so only the others are compared.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    other = np.empty(n, np.int64)
    other[order[0]] = -1
    other[order[1:]] = order[:-1]
    starts = np.arange(n)
    compared = (starts == 0) | (other <= 0)
    compared[1:] |= text[:-1] != text[other[1:] - 1]
    compared[1:] |= other[:-1] < 0
    heads = np.flatnonzero(compared)
    lengths = np.zeros(len(heads), np.int64)
    open_ = np.flatnonzero(other[heads] >= 0)
    a, b, step = heads[open_], other[heads[open_]], 0
    while len(open_):
        inside = np.maximum(a, b) + step < n
        equal = inside.copy()
        equal[inside] = text[a[inside] + step] == text[b[inside] + step]
        lengths[open_[~equal]] = step
        open_, a, b = open_[equal], a[equal], b[equal]
        step += 1
    last = np.cumsum(compared) - 1
    return lengths[last] - (starts - heads[last])
