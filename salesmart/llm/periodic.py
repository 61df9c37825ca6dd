"""Periodic runs: stretches of a text that repeat the same words over and over.

A run with period q is a stretch of at least 12 and at least 2q consecutive
words in which words q apart are the same, and which no neighbouring word
extends. Texts that a crawler or a model repeated in a loop consist of them.

Periods are searched by octaves (8 to 15, 16 to 31, ...), each on a grid of
boundaries as far apart as its smallest period, since every run then holds a
boundary. A text is cut into tiles of neighbouring boundaries. In a tile, each
boundary has its Z-values: how far the words after it, and before it, agree
with those one period on. They reach into the next tiles, so that a run that
crosses tiles leaves overlapping fragments. These are shuffled by text and
period and stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import row_key, stored
from salesmart.llm.dropwords import drop_words
from salesmart.llm.textblocks import Block, blocks, mix, powers

#: Words that a run has at least.
SHORTEST = 12
#: Pairs of a boundary and a period that are looked at together: the size of a tile.
TILE_PAIRS = 1 << 17
#: Bytes of text that are looked at together. Each takes some 60 bytes of memory.
BLOCK_BYTES = 1 << 18


class Words:
    """The words of a block as one array of hashes, with a value that occurs once between texts."""

    def __init__(self, block: Block):
        starts, ends, first = block.words()
        self.n = np.diff(first)
        longest = int(self.n.max(initial=0))
        # Room on both sides, so that comparisons near an end need no care. They reach two and a half times
        # the smallest period of an octave past a text, and that period is at most half the longest text.
        room = longest + longest // 4 + 2 * SHORTEST
        self.base = first[:-1] + np.arange(len(block)) + room
        self.hashes = np.zeros(len(starts) + len(block) + 2 * room, np.uint64)
        text = np.repeat(np.arange(len(block)), self.n)
        self.hashes[np.arange(len(starts)) + text + room] = block.word_hashes(starts, ends)
        self.hashes[self.base + self.n] = mix(np.arange(1, len(block) + 1, dtype=np.uint64))
        power, self.inverse = powers(len(self.hashes) + 1)
        self.sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * power[:-1], out=self.sums[1:])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]

    def agree(self, a: np.ndarray, b: np.ndarray, reach: int, step: int) -> np.ndarray:
        """How many words from a on agree with those from b on, forwards (step 1) or backwards (-1), up to 2 * reach - 1."""
        length = np.zeros(len(a), np.int64)
        while reach:
            x, y = a + step * length, b + step * length
            same = self.hash(x, x + reach) == self.hash(y, y + reach) if step > 0 else self.hash(x - reach, x) == self.hash(y - reach, y)
            length += same * reach
            reach //= 2
        return length


def octaves(longest: int) -> Iterator[tuple[int, int, int, int]]:
    """Smallest period, first period of the next octave, distance of boundaries, and reach of Z-values."""
    if longest >= SHORTEST:
        # Words one period apart agree at least SHORTEST - period times in a run.
        yield 1, 8, 6, 8
    low = 8
    while 2 * low <= longest:
        yield low, 2 * low, low, low
        low *= 2


def fragments(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Tile by tile: text, period, and first and last place from which on words agree with those one period on."""
    for low, high, apart, reach in octaves(int(words.n.max(initial=0))):
        texts = np.flatnonzero(words.n >= max(SHORTEST, 2 * low))
        first, last = -(-words.base[texts] // apart), (words.base[texts] + words.n[texts]) // apart
        count = last - first + 1
        text = np.repeat(texts, count)
        bound = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)) * apart
        # A run agrees over at least half the distance of boundaries, before or after one of them.
        half = apart // 2
        pieces = (words.sums[half:] - words.sums[:-half]) * words.inverse[:len(words.sums) - half]
        shifted = np.lib.stride_tricks.sliding_window_view(pieces, high - low)
        step = max(1, TILE_PAIRS // (high - low))
        for at in range(0, len(bound), step):
            c, t = bound[at:at + step], text[at:at + step]
            i, q = np.nonzero((shifted[c + low] == pieces[c][:, None]) | (shifted[c + low - half] == pieces[c - half][:, None]))
            c, t, q = c[i], t[i], q + low
            inside = c + q <= words.base[t] + words.n[t]
            c, t, q = c[inside], t[inside], q[inside]
            start, stop = c - words.agree(c, c + q, reach, -1), c + words.agree(c, c + q, reach, 1)
            long = stop - start >= np.maximum(q, SHORTEST - q)
            t, q, start, stop = t[long], q[long], start[long], stop[long]
            # Fragments of one run overlap; within the tile they become one.
            order = np.lexsort((start, q, t))
            t, q, start, stop = t[order], q[order], start[order], stop[order]
            new = np.ones(len(t), bool)
            new[1:] = (t[1:] != t[:-1]) | (q[1:] != q[:-1]) | (start[1:] > stop[:-1])
            new = np.flatnonzero(new)
            if len(new):
                yield t[new], q[new], start[new] - words.base[t[new]], stop[np.append(new[1:], len(t)) - 1] - words.base[t[new]]


def _fragment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["row"].to_numpy()
        for block in blocks(batch["text"], BLOCK_BYTES):
            found = list(fragments(Words(block)))
            if found:
                text, *places = (np.concatenate(column) for column in zip(*found))
                yield pa.record_batch([keys[block.first + text], *places], ["row", "period", "start", "stop"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``row`` (a key of the row, see :func:`row_key`) and ``runs`` (start, length, period) of each text that has any.

    Runs are in order of start and period; places count words from 0. A run is
    listed once, with its smallest period.
    """
    found = stored(docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), "text").mapInArrow(
        _fragment_rows, "row long, period long, start long, stop long"), "run-fragments")
    along = Window.partitionBy("row", "period").orderBy("start", "stop")
    before = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    stitched = (found.withColumn("new", F.when(F.col("start") <= before, 0).otherwise(1))
                .withColumn("run", F.sum("new").over(along))
                .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    # What repeats with a period also repeats with its multiples.
    length = F.col("stop") + F.col("period") - F.col("start")
    runs = stitched.groupBy("row", "start", length.alias("length")).agg(F.min("period").alias("period"))
    in_order = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    named = F.transform(in_order, lambda r: F.struct(r.start.alias("start"), r.length.alias("length"), r.period.alias("period")))
    return runs.groupBy("row").agg(named.alias("runs"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, runs and text of every row of ``docs`` (doc_id, text), runs cut to their first period.

    ``text`` is what stays, words joined by one space: a word goes if it lies
    in a run, but not in the run's first period. A null or empty text has no
    words and no runs, and becomes empty. Repeated rows get equal answers, ids
    may be null, an empty table gives an empty result, and other columns are
    ignored. A text of any length is worked off in tiles of bounded size.
    """
    runs = stored(periodic_runs(docs), "runs")
    repeats = F.transform("runs", lambda r: F.struct((r.start + r.period).alias("start"), (r.start + r.length).alias("stop")))
    return drop_words(docs, runs.select("row", repeats.alias("spans"), "runs"), "runs")
