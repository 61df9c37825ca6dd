"""Remove passages of 13 words or more that an earlier document holds already.

Grouping every window of 13 words costs several times the corpus. Two things
keep the exact work small:

- A count-min sketch, merged from all tasks, tells which windows can be
  repeated at all. A window counts as often as its leading six words: those
  with the smallest hash among the eight runs of six words in it. They occur
  at least as often as the window, so no repeated window is lost.
- Neighbouring windows mostly have the same leading words. They are grouped as
  one stretch first, which settles whole copied passages. Only where a stretch
  is new and its leading words occur in another one, too, are windows grouped
  one by one.

Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import row_key, stored
from salesmart.llm.dropwords import drop_words
from salesmart.llm.sketch import count_keys, text_bytes
from salesmart.llm.textblocks import Block, blocks, mix, powers

#: Words of a window, and of its leading run.
WINDOW, LEAD = 13, 6
#: Bytes of text for each cell in a row of the sketch: about five cells for each stretch.
BYTES_PER_CELL = 7

_PLACE = np.uint64((1 << 30) - 1)


class Stretches:
    """Neighbouring windows with the same leading words: the text, first and last window, and hashes."""

    def __init__(self, block: Block):
        starts, ends, first = block.words()
        text_end = np.repeat(first[1:], np.diff(first))
        inside = np.flatnonzero(np.arange(len(starts)) + WINDOW <= text_end)
        self.lead = np.zeros(0, np.uint64)
        if not len(inside):
            return
        words = block.word_hashes(starts, ends)
        power, inverse = powers(len(words) + 1)
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * power[:-1], out=sums[1:])
        leads = mix((sums[LEAD:] - sums[:-LEAD]) * inverse[:len(sums) - LEAD])
        # The upper bits order by hash, the lower ones by place: of equal runs in a window, the first one leads.
        order = (leads & ~_PLACE) | np.arange(len(leads), dtype=np.uint64)
        width = WINDOW - LEAD + 1
        least = order[:len(order) - width + 1].copy()
        for i in range(1, width):
            np.minimum(least, order[i:len(order) - width + 1 + i], out=least)
        at = (least[inside] & _PLACE).astype(np.int64)
        new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
        self.low, self.high = inside[new], inside[np.append(new[1:], len(inside)) - 1]
        self.lead, self.text = leads[at[new]], np.searchsorted(first, self.low, "right") - 1
        self.first, self.sums, self.inverse = first, sums, inverse
        # Stretches are equal if all their words are, and the same windows of them belong together.
        shape = ((at[new] - self.low) * WINDOW + self.high - self.low).astype(np.uint64)
        self.hashes = self.of(self.low, self.high + WINDOW) + mix(shape)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])


def _leads(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for block in blocks(batch["text"]):
        yield Stretches(block).lead


def _repeated_stretches(sketch: Broadcast):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs = batch["row"].to_numpy(), batch["doc"].to_numpy()
            for block in blocks(batch["text"]):
                found = Stretches(block)
                seen = np.flatnonzero(sketch.value.frequent(found.lead))
                if len(seen):
                    low, text = found.low[seen], found.text[seen]
                    yield pa.record_batch(
                        [keys[block.first + text], docs[block.first + text], found.lead[seen].view(np.int64), found.hashes[seen].view(np.int64),
                         (low - found.first[text]).astype(np.int32), (found.high[seen] - low + 1).astype(np.int32)],
                        ["row", "doc", "lead", "stretch", "start", "n"])
    return find


def _of_row(rows: np.ndarray, leads: np.ndarray) -> np.ndarray:
    return mix(rows.view(np.uint64) * np.uint64(3) + leads.view(np.uint64))


def _open_stretches(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield _of_row(batch["row"].to_numpy(), batch["lead"].to_numpy())


def _single_windows(sketch: Broadcast):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs = batch["row"].to_numpy(), batch["doc"].to_numpy()
            for block in blocks(batch["text"]):
                found = Stretches(block)
                if not len(found.lead):
                    continue
                open_ = np.flatnonzero(sketch.value.frequent(_of_row(keys[block.first + found.text], found.lead)))
                low, count = found.low[open_], (found.high - found.low + 1)[open_]
                text = np.repeat(found.text[open_], count)
                window = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
                yield pa.record_batch([keys[block.first + text], docs[block.first + text], found.of(window, window + WINDOW).view(np.int64),
                                       (window - found.first[text]).astype(np.int32)], ["row", "doc", "window", "start"])
    return find


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``row`` (a key of the row, see :func:`row_key`) and ``spans`` (start, stop) of words that windows seen in earlier documents cover.

    Documents are in order of doc_id, with null last. Rows with the same id
    take nothing from each other.
    """
    texts = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"),
                        F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long").alias("doc"), "text")
    sketch = count_keys(texts.select("text"), _leads, 2, text_bytes(docs) / BYTES_PER_CELL, depth=2)
    found = stored(texts.mapInArrow(_repeated_stretches(sketch), "row long, doc long, lead long, stretch long, start int, n int"), "stretches")
    sketch.destroy()
    kinds = stored(found.groupBy("lead", "stretch").agg(F.min("doc").alias("first"), F.max("doc").alias("last")), "stretch-kinds")
    copied = (found.join(kinds.filter("first < last").select("stretch", "first"), "stretch").filter("doc > first")
              .select("row", "start", (F.col("start") + F.col("n") + WINDOW - 1).alias("stop")))

    # Of each kind of stretch, the first document stands for all when windows are compared one by one. A sketch of
    # these stretches goes to the texts. Windows of other stretches that seem to be among them change no result.
    shared = kinds.groupBy("lead").count().filter("count > 1").select("lead")
    open_ = kinds.join(shared, "lead", "left_semi").select("stretch", F.col("first").alias("doc"))
    open_ = stored(found.join(open_, ["stretch", "doc"], "left_semi").select("row", "lead"), "open-stretches")
    again = count_keys(open_, _open_stretches, 1, 8 * open_.count(), depth=2)
    windows = stored(texts.mapInArrow(_single_windows(again), "row long, doc long, window long, start int"), "windows")
    again.destroy()
    firsts = windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    single = (windows.join(firsts.select("window", "first"), "window").filter("doc > first")
              .select("row", "start", (F.col("start") + WINDOW).alias("stop")))
    spans = F.collect_list(F.struct(F.col("start").cast("long").alias("start"), F.col("stop").cast("long").alias("stop")))
    return copied.unionByName(single).groupBy("row").agg(spans.alias("spans"))


def without_repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and text of every row of ``docs`` (doc_id, text), without words that earlier documents have in the same passage.

    A word goes if a window of 13 words covers it that also starts in a
    document with a smaller doc_id. The words that stay are joined by one
    space. A null or empty text has no words and becomes empty; texts under 13
    words lose nothing. Repeated rows get equal answers. An empty table gives
    an empty result. Other columns are ignored.
    """
    return drop_words(docs, stored(repeated_windows(docs), "repeated-windows"))


def documents_without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """How many words repeated passages take from every document, and the digest of the rest."""
    found = without_repeated_windows(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
