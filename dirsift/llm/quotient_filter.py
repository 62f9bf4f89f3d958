"""Counting quotient filters for n-grams of numbered words.

An n-gram is packed into one key of ``2 * half`` bits and permuted, which
spreads keys evenly and can be undone.  The leading bits of a permuted key, its
quotient, are implied by the place in the filter; only the remainder is stored,
in whole bytes, with a count.  So a filter is compact and loses nothing.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BIG = 255


class Filter(NamedTuple):
    """Counts of the keys of one range."""

    runs: bytes  # keys for each quotient, 32 bits each
    remainders: bytes
    counts: bytes  # 8 bits each
    large: bytes  # counts that do not fit, 64 bits each; BIG marks their places


class Layout(NamedTuple):
    """How keys are cut: words of a key (2 or 4), bits of a word number, of the range and of the quotient within a range."""

    words: int
    word: int
    range: int
    quotient: int

    @property
    def half(self) -> int:
        return self.words // 2 * self.word

    @property
    def width(self) -> int:
        """Bytes of a remainder."""
        return -(-(2 * self.half - self.range - self.quotient) // 8)


def layout_for(longest: int, numbers: int, keys: int, per_range: int = 1 << 20) -> Layout:
    """A layout for up to ``longest`` words numbered up to ``numbers``, and about ``keys`` keys in ranges of ``per_range`` or fewer."""
    words, word = (2 if longest <= 2 else 4), max(8, int(numbers).bit_length())
    if word > 32:
        raise ValueError("more than four billion frequent words")
    half = words // 2 * word
    ranges = min(max(0, (int(keys) - 1) // per_range).bit_length(), 24, half - 4)
    return Layout(words, word, ranges, min(12, half - ranges))


def _mixed(values: np.ndarray, turn: int, half: int) -> np.ndarray:
    mixed = (values + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed >> np.uint64(64 - half)


def permute(left: np.ndarray, right: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Four turns that change one half of every key by the other."""
    for turn in (1, 2):
        right = right ^ _mixed(left, turn, half)
        left = left ^ _mixed(right, turn, half)
    return left, right


def restore(left: np.ndarray, right: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo :func:`permute`."""
    for turn in (2, 1):
        left = left ^ _mixed(right, turn, half)
        right = right ^ _mixed(left, turn, half)
    return left, right


def pack_ngrams(words: np.ndarray, n: int, layout: Layout, pairs: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Permuted keys of all runs of ``n`` words without a zero; words are numbered from 1.

    ``pairs`` says for each word whether it may stand together with the next one.
    """
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    parts = [words[i:i + size] for i in range(n)]
    whole = np.logical_and.reduce([p > 0 for p in parts] + ([pairs[i:i + size] for i in range(n - 1)] if pairs is not None else []))
    parts = [p[whole].astype(np.uint64) for p in parts] + [np.zeros(int(whole.sum()), np.uint64)] * (layout.words - n)
    if layout.words == 2:
        return permute(*parts, layout.half)
    shift = np.uint64(layout.word)
    return permute((parts[0] << shift) | parts[1], (parts[2] << shift) | parts[3], layout.half)


def unpack_ngrams(left: np.ndarray, right: np.ndarray, layout: Layout) -> np.ndarray:
    """The words of permuted keys, one row each, zero where an n-gram is shorter."""
    left, right = restore(left, right, layout.half)
    if layout.words == 2:
        return np.stack([left, right], axis=1).astype(np.int64)
    shift, mask = np.uint64(layout.word), np.uint64((1 << layout.word) - 1)
    return np.stack([left >> shift, left & mask, right >> shift, right & mask], axis=1).astype(np.int64)


def summed(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts (each key once if not given)."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[:len(left)])
    if counts is None:
        total = np.diff(first, append=len(left))
    else:
        total = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
    return left[first], right[first], total.astype(np.int64)


def build_filters(left: np.ndarray, right: np.ndarray, counts: np.ndarray, layout: Layout) -> dict[int, Filter]:
    """A filter for every range that has keys; ``left`` and ``right`` are distinct keys in order."""
    half, low = layout.half, layout.half - layout.range - layout.quotient
    quotients = left >> np.uint64(low)
    ends = np.searchsorted(quotients, np.arange(1, (1 << layout.range) + 1, dtype=np.uint64) << np.uint64(layout.quotient))
    rest = _remainders(left & np.uint64((1 << low) - 1), right, half, layout.width)
    found, start = {}, 0
    for number, end in enumerate(ends.tolist()):
        if end > start:
            within = (quotients[start:end] & np.uint64((1 << layout.quotient) - 1)).astype(np.int64)
            runs = np.bincount(within, minlength=1 << layout.quotient).astype(np.uint32)
            own = counts[start:end]
            found[number] = Filter(runs.tobytes(), rest[start:end].tobytes(), np.minimum(own, BIG).astype(np.uint8).tobytes(),
                                   own[own >= BIG].tobytes())
        start = end
    return found


def _remainders(low: np.ndarray, right: np.ndarray, half: int, width: int) -> np.ndarray:
    """The last ``width`` bytes of each key, as one row of bytes."""
    wide = np.zeros((len(low), 2), dtype=">u8")
    if half < 64:
        wide[:, 1] = (low << np.uint64(half)) | right
        wide[:, 0] = low >> np.uint64(64 - half)
    else:
        wide[:, 0], wide[:, 1] = low, right
    return wide.view(np.uint8).reshape(-1, 16)[:, 16 - width:]


def read_filter(number: int, stored: Filter, layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The permuted keys of a filter, in order, and their counts."""
    runs = np.frombuffer(stored.runs, np.uint32)
    counts = np.frombuffer(stored.counts, np.uint8).astype(np.int64)
    counts[counts == BIG] = np.frombuffer(stored.large, np.int64)
    wide = np.zeros((len(counts), 16), np.uint8)
    wide[:, 16 - layout.width:] = np.frombuffer(stored.remainders, np.uint8).reshape(-1, layout.width)
    high, right = wide.view(">u8").astype(np.uint64).T
    half = layout.half
    if half < 64:
        high = (high << np.uint64(64 - half)) | (right >> np.uint64(half))
        right = right & np.uint64((1 << half) - 1)
    quotient = np.repeat(np.arange(len(runs), dtype=np.uint64) + np.uint64(number << layout.quotient), runs)
    return (quotient << np.uint64(half - layout.range - layout.quotient)) | high, right, counts


def merge_filters(number: int, filters: list[Filter], layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of several filters of one range, in order, with the sums of their counts."""
    left, right, counts = map(np.concatenate, zip(*(read_filter(number, f, layout) for f in filters), strict=True))
    return summed(left, right, counts)
