"""Words and their hashes for a block of texts at once, in numpy.

Tasks that must look at every word of a corpus do so on blocks of a few
megabytes: all texts of a block lie in one byte array, and words, shingles
and hashes are computed for the whole array instead of text by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are looked at together; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20


@cache
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


def _byte_set(values: list[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[values] = True
    return table


#: What separates words: ASCII white space.
WHITE_SPACE = _byte_set([0x20, *range(0x09, 0x0E)])
#: What separates bare words: every ASCII character that is no letter.
NO_LETTER = _byte_set([b for b in range(128) if not chr(b).isalpha()])


_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2^64, and their inverses."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size - 1, b, np.uint64))])
                      for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Block:
    """Some texts in one array: text i is ``data[offsets[i]:offsets[i + 1]]``. A null text is empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self, fold_case: bool = False) -> np.ndarray:
        """``s`` such that bytes a to b hash to ``(s[b] - s[a]) * inverse_power[a]``."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_byte_codes(fold_case)[self.data] * powers(len(self.data))[0], out=sums[1:])
        return sums

    def words(self, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each text the index of its first word (one more at the end)."""
        word = ~between[self.data]
        if not len(word):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(self.offsets), np.int64)
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(word))]
        starts[inner] = word[inner]
        ends[inner - 1] = word[inner - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        sums = self.prefix_hashes(fold_case)
        return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def blocks(texts: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``most`` bytes."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2], np.uint8) if chunk.buffers()[2] else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield Block(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], at)
            at = to
