"""Encode text word by word, each distinct word once per Python worker.

Byte-pair encoders cut a text into small pieces first and merge inside each
piece only. A *unit* here is a span that such a cut never crosses: a word with
the space before it, a run of punctuation after a letter, or white space.
The ids of a text are the ids of its units in order. Distinct units are encoded
once and kept in a table that numpy searches for a whole slice of text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from lakeloom.llm.byte_hashes import SpanHashes

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_QUOTE = ord("'")


def unit_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """First bytes of the units of a buffer of texts; a text always starts one.

    White space counts as the ASCII kind only; texts with other white space
    need an encoder that sees the whole text.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    space = _SPACE[data]
    before = np.empty_like(space)
    before[0], before[1:] = False, space[:-1]
    after = np.empty_like(space)
    after[-1], after[:-1] = True, space[1:]
    # A text's last byte has no next word, whatever the next text begins with.
    after[text_starts[text_starts > 0] - 1] = True
    previous = np.empty_like(data)
    previous[0], previous[1:] = 32, data[:-1]
    cut = space & (~before | ~after)
    cut |= ~space & before & (previous != 32)
    cut |= _MARK[data] & _LETTER[previous]
    cut |= _LETTER[data] & _MARK[previous] & (previous != _QUOTE)
    cut[text_starts[text_starts < len(data)]] = True
    return np.flatnonzero(cut)


class UnitTable:
    """Open-addressing table from the hash of a unit to its ids."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], bits: int = 22):
        """``encode`` gives the ids of all units in one array, and each unit's number of ids."""
        self.encode = encode
        self.bits = bits
        self.room = (1 << bits) * 2 // 5
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.slots = np.zeros(1 << self.bits, np.int32)
        self.firsts = np.zeros(self.room + 1, np.int64)
        self.counts = np.zeros(self.room, np.int32)
        self.ids = np.zeros(4 * self.room, np.uint32)
        self.held = 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Slots of the hashes; -1 for those not held."""
        mask = (1 << self.bits) - 1
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        found = self.keys[at]
        result = np.where(found == hashes, self.slots[at], -1)
        open_ = np.flatnonzero((found != hashes) & (found != 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & mask
            found = self.keys[at[open_]]
            hit = found == hashes[open_]
            result[open_[hit]] = self.slots[at[open_[hit]]]
            open_ = open_[~hit & (found != 0)]
        return result

    def _add(self, hashes: np.ndarray, flat: np.ndarray, counts: np.ndarray) -> None:
        """Hold new distinct hashes with their ids."""
        first = int(self.firsts[self.held])
        if first + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(flat), np.uint32)])
        self.ids[first : first + len(flat)] = flat
        slots = np.arange(self.held, self.held + len(hashes), dtype=np.int32)
        self.counts[slots] = counts
        self.firsts[slots + 1] = first + np.cumsum(counts)
        self.held += len(hashes)
        mask = (1 << self.bits) - 1
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self.keys[at[left]] == 0]
            _, one = np.unique(at[free], return_index=True)
            put = free[one]
            self.keys[at[put]] = hashes[put]
            self.slots[at[put]] = slots[put]
            left = np.setdiff1d(left, put, assume_unique=True)
            at[left] = (at[left] + 1) & mask

    def ids_of(
        self, data: np.ndarray, hashes: SpanHashes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in one array, and the number of ids of each unit."""
        keys = hashes.spans(starts, ends)
        keys[keys == 0] = 1
        slots = self._find(keys)
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new, one = np.unique(keys[missing], return_index=True)
            if self.held + len(new) > self.room:
                self._clear()
                new, one = np.unique(keys, return_index=True)
                missing = np.arange(len(keys))
            if len(new) > self.room:
                middle = len(keys) // 2
                parts = [self.ids_of(data, hashes, starts[p], ends[p]) for p in (slice(middle), slice(middle, None))]
                return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            raw = data.tobytes()
            one = missing[one]
            self._add(new, *self.encode([raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())]))
            slots[missing] = self._find(keys[missing])
        counts = self.counts[slots]
        total = int(counts.sum())
        before = np.cumsum(counts) - counts
        at = np.repeat(self.firsts[slots] - before, counts)
        at += np.arange(total)
        return self.ids[at], counts
