"""Exact removal of long strings that occur more than once in a corpus.

A suffix array of the whole corpus finds such strings, but it needs a tuple
for every byte, many times the corpus itself. Here, only sampled suffixes are
kept, as in induced sorting, and the rest follows from them:

1. Every window of 400 bytes has one anchor, the 32 bytes in it with the
   smallest hash. Equal windows have equal anchors, so only anchors that
   occur twice matter: one in about 185 bytes, and few of those.
2. Around such an anchor, windows form families by where the anchor lies in
   them. All windows of a family share a core, and together they span a
   stretch. If the stretch occurs elsewhere, every window of the family does.
   If the core doesn't, none does.
3. What is left is split into smaller families, down to single windows.

Each level is one aggregation over hashes, so a passage that a third of the
corpus shares is counted where it is read and never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import row_key, stored
from salesmart.llm.textblocks import Block, blocks, mix, powers
from salesmart.operators.joins import bounded

#: Bytes of a repeated string, and of an anchor.
LENGTH, ANCHOR = 400, 32
#: Windows of a family on each level; the last must be 1.
FAMILIES = (LENGTH, 48, 6, 1)

_POSITION = np.uint64((1 << 30) - 1)


def anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of every anchor, and the first and last start of the windows that it stands for."""
    n, width = len(block.data), LENGTH - ANCHOR + 1
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    starts = np.flatnonzero(np.arange(LENGTH, n + LENGTH) <= ends)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    sums = block.prefix_hashes()
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(n + 1)[1][:n - ANCHOR + 1])
    # The upper bits order by hash, the lower ones by place: of equal strings in a window, the first is its anchor.
    order = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    tiles = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max)
    tiles[:len(order)] = order
    tiles = tiles.reshape(-1, width)
    # The smallest in any stretch: from its start to the end of that tile, and from the next tile's begin to its end.
    ahead = np.minimum.accumulate(tiles, axis=1).ravel()
    behind = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(behind[starts], ahead[starts + width - 1]) & _POSITION).astype(np.int64)
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    return hashes[at[new]].view(np.int64), at[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["row"].to_numpy()
        for block in blocks(batch["text"]):
            hashes, at, low, high = anchors(block)
            text = np.searchsorted(block.offsets, at, "right") - 1
            # Families go by how far the anchor lies behind a window's start.
            yield pa.record_batch([keys[block.first + text], hashes, *(v.astype(np.int32) for v in (at - block.offsets[text], at - high, at - low))],
                                  ["row", "anchor", "at", "low", "high"])


def _families(width: int):
    """Split each stretch of windows into families of ``width``, with hashes of core and span."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lists = batch["row"].to_numpy(), batch["spots"]
            cuts = lists.offsets.to_numpy()
            at, low, high = (lists.values.field(i).to_numpy() for i in range(3))
            for block in blocks(batch["text"]):
                a, b = cuts[block.first], cuts[block.first + len(block)]
                text = np.repeat(np.arange(len(block)), np.diff(cuts[block.first:block.first + len(block) + 1]))
                first, last = low[a:b] // width, high[a:b] // width
                count = last - first + 1
                spot = np.repeat(np.arange(b - a), count)
                family = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[spot]
                place, text = at[a:b][spot].astype(np.int64), text[spot]
                anchor = place + block.offsets[text]
                # The windows of a family start from `begin` to `end`.
                end = anchor - family * width
                begin = np.maximum(end - width + 1, anchor - (LENGTH - ANCHOR))
                sums, inverse = block.prefix_hashes(), powers(len(block.data) + 1)[1]
                tag = family.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
                core = mix((sums[begin + LENGTH] - sums[end]) * inverse[end] + tag)
                inside = (begin >= block.offsets[text]) & (end + LENGTH <= block.offsets[text + 1])
                begin_, end_ = np.where(inside, begin, 0), np.where(inside, end + LENGTH, 0)
                span = mix((sums[end_] - sums[begin_]) * inverse[begin_] + tag)
                yield pa.record_batch(
                    [keys[block.first + text], place.astype(np.int32), np.maximum(anchor - end, low[a:b][spot]).astype(np.int32),
                     np.minimum(anchor - begin, high[a:b][spot]).astype(np.int32), core.view(np.int64), pa.array(span.view(np.int64), mask=~inside)],
                    ["row", "at", "low", "high", "core", "span"])
    return split


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row, text, spots in zip(batch["row"].to_pylist(), batch["text"], batch["spots"]):
            data = text.as_buffer().to_pybytes()
            low, high = (spots.values.field(i).to_numpy() for i in range(2))
            order = np.argsort(low, kind="stable")
            low, high = low[order], np.maximum.accumulate(high[order])
            new = np.flatnonzero(np.append(True, low[1:] > high[:-1]))
            low, high = low[new].tolist(), high[np.append(new[1:], len(high)) - 1].tolist()
            rest = b"".join(data[a:b] for a, b in zip([0, *high], [*low, len(data)]))
            out.append((row, len(data) - len(rest), hashlib.sha256(rest).hexdigest(), [{"start": a, "end": b} for a, b in zip(low, high)]))
        rows = list(zip(*out)) or [[], [], [], []]
        yield pa.record_batch([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.string()),
                               pa.array(rows[3], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                              ["row", "n_removed", "kept_sha256", "spans"])


def _twice(rows: DataFrame, key: str) -> DataFrame:
    return rows.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and spans of every row of ``docs`` (doc_id, text).

    ``spans`` are the stretches, in bytes, that 400-byte strings cover which
    also start elsewhere in the corpus, the same text included. All copies go,
    the first one too. ``kept_sha256`` is the digest of the other bytes.

    A null text is empty; texts under 400 bytes lose nothing. Repeated rows
    are copies of each other. An empty table gives an empty result. Other
    columns are ignored.
    """
    rows = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = stored(rows.filter(F.octet_length("text") >= LENGTH).select("row", "text").mapInArrow(
        _anchor_rows, "row long, anchor long, at int, low int, high int"), "anchors")
    open_ = stored(found.join(_twice(found, "anchor"), "anchor", "left_semi").select("row", "at", "low", "high"), "windows")
    wanted = stored(open_.select("row").distinct(), "repeat-rows")
    texts = stored(rows.select("row", "text").join(bounded(wanted), "row", "left_semi"), "repeat-texts")

    covered = []
    for width in FAMILIES:
        spots = open_.groupBy("row").agg(F.collect_list(F.struct("at", "low", "high")).alias("spots"))
        families = stored(texts.join(spots, "row").select("row", "text", "spots").mapInArrow(
            _families(width), "row long, at int, low int, high int, core long, span long"), "families")
        whole = _twice(families, "span").withColumn("whole", F.lit(True))
        judged = stored(families.join(whole, "span", "left").select("row", "at", "low", "high", "core", "span", "whole"), "judged")
        covered.append(judged.filter("whole").select("row", (F.col("at") - F.col("high")).alias("low"),
                                                     (F.col("at") - F.col("low") + LENGTH).alias("high")))
        if width == 1:
            break
        # Families go on where a core occurs twice and some windows are still open. One of each kind that is settled
        # stays with them, because an open one may share single windows with it.
        cores = judged.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("whole").isNull(), 1)).alias("open")) \
            .filter("n > 1 and open > 0").select("core")
        rest = judged.join(cores, "core", "left_semi")
        settled = rest.filter("whole").groupBy("core", "span").agg(F.min(F.struct("row", "at", "low", "high")).alias("one"))
        open_ = stored(rest.filter("whole is null").select("row", "at", "low", "high").unionByName(settled.select("one.*")), "windows")

    spans = covered[0]
    for more in covered[1:]:
        spans = spans.unionByName(more)
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("spots"))
    cut = texts.join(spans, "row").select("row", "text", "spots").mapInArrow(
        _cut, "row long, n_removed long, kept_sha256 string, spans array<struct<start: long, end: long>>").dropDuplicates(["row"])
    sizes = rows.select("doc_id", "row", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256"))
    return sizes.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"), "spans")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings of 400 bytes or more take from every document."""
    return repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
