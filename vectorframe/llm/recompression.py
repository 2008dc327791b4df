"""Consistent names for stretches of text: rounds that merge runs of equal symbols and pairs of symbols.

The words of a text are its first symbols.  A run round replaces each run of
equal symbols by one; a pair round splits all symbols into left and right ones
by a hash and replaces each left symbol followed by a right one by one.  A new
name is the hash of what it replaces, so all tasks agree on it without talking
to each other.  Symbols longer than LONGEST words are left as they are.

Whether a symbol is merged depends on its neighbours only, so two equal
stretches of words get the same symbols except near their ends.  `inner` tells
which symbols of a window are certain: those that every copy of it must have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vectorframe.llm.words import mix

LONGEST = 4
ROUNDS = ("run", "pair", "pair", "pair", "pair", "pair")


@dataclass
class Symbols:
    """Symbols over a row of texts: names, first word, and the certain range low[i] to high[i] of window i."""

    names: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def rename(words: np.ndarray, ends: np.ndarray, begin: np.ndarray, size: int) -> Symbols:
    """Symbols after all rounds.

    words: hashes of the words of consecutive texts.  ends: index after the last
    word of each word's text.  begin: first word of each window of `size` words.
    """
    names, start, length = words, np.arange(len(words)), np.ones(len(words), np.int64)
    low, high = begin, begin + size
    for turn, kind in enumerate(ROUNDS):
        short = length <= LONGEST
        open_ = np.append(start[1:] < ends[start[:-1]], False) & short & np.append(short[1:], False)
        if kind == "run":
            joined = open_ & np.append(names[1:] == names[:-1], False)
            # A short symbol at the edge may continue a run that lies outside.
            loose_first = loose_last = short
        else:
            right = mix(names + np.uint64(turn)) >> np.uint64(63) == 1
            joined = open_ & ~right & np.append(right[1:], False)
            loose_first, loose_last = short & right, short & ~right
        head = np.append(True, ~joined[:-1]) if len(names) else np.zeros(0, bool)
        where = np.append(np.cumsum(head), head.sum() + 1) - 1
        edge = np.append(head, True)
        # Drop the uncertain symbol at either edge, and with it the run that it belongs to.
        heads = np.flatnonzero(edge)
        first = low + np.append(loose_first, False)[low]
        first = np.where(edge[first], where[first], where[first] + 1)
        last = np.maximum(high - loose_last[high - 1], 0)
        last = where[last]
        low, high = first, np.maximum(last, 0)
        start, length = start[head], np.add.reduceat(length, heads[:-1]) if len(names) else length
        merged = np.diff(heads)
        fresh = names[head]
        if kind == "run":
            fresh = np.where(merged > 1, mix(fresh + merged.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), fresh)
        else:
            two = merged == 2
            fresh[two] = mix(fresh[two] * np.uint64(3) + names[heads[:-1][two] + 1] * np.uint64(0xC2B2AE3D27D4EB4F))
        names = fresh
        high = np.maximum(high, low)
    return Symbols(names, start, low, high)
