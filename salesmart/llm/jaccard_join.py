"""Exact groups of near-duplicate texts: a size-aware join on word shingles.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. Linked texts are found by keys they must share:

* Small sets: all subsets of the sizes that an intersection can have. Two
  linked sets share their intersection.
* Large sets: shingles are dealt into more parts, by hash, than two linked
  sets can have differences. One part at least is equal in both, and an
  inverted list of parts finds it. A set is listed under its rarest parts
  only, one more than it can have differences, so that passages which many
  texts quote fill no lists.

The boundary between the two is where enumerating subsets starts to cost
more than scanning lists. Copies count once, so they form no pairs. Within a
list, every set is first compared with one hub. Most lists hold versions of
one text and are settled by that. What is left of short lists is compared
pair by pair. The sets of long lists, which are little else than common
passages, go through a prefix filter with exact shingle frequencies.

Which parts are common, and which keys no other set can have, is read from
count-min sketches. They decide how much is compared, but lose no link.

All candidates are verified on whole sets. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from itertools import combinations
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.llm.components import components
from salesmart.llm.sketch import MOST_BITS, Sketch, count_keys, text_bytes
from salesmart.llm.textblocks import blocks, mix
from salesmart.operators.joins import bounded

WORDS = 5
#: Sizes of linked sets differ by this factor at most.
RATIO = 1.25
#: What an entry scanned in a list costs, beside a subset that is enumerated.
SCAN_COST = 4
#: Lists up to this length are compared pair by pair.
SHORT_LIST = 16
#: Bytes of text for each part, for each cell of the sketch of common parts, and for each cell of the sketch of keys.
BYTES_PER_PART, BYTES_PER_COMMON, BYTES_PER_KEY = 7, 14, 8

_WORD_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_LOW = RATIO ** np.arange(160.0)


def differences(n: int, m: float) -> int:
    """The most shingles that are in one only of two linked sets of sizes ``n`` and ``m``."""
    return int((n + m) / 9 + 1e-9)


def subset_limit() -> int:
    """The largest set whose subsets are enumerated."""
    n = 1
    while sum(comb(n + 1, k) for k in range((n + 1) // 5 + 1)) <= SCAN_COST * 2 * (differences(n + 1, RATIO * (n + 1)) + 1):
        n += 1
    return n


SMALL = subset_limit()


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles."""
    for block in blocks(texts):
        starts, ends, first = block.words()
        words = block.word_hashes(starts, ends, fold_case=True)
        n = max(0, len(words) - WORDS + 1)
        shingles = np.zeros(n, np.uint64)
        for k in range(WORDS):
            shingles += words[k:k + n] * _WORD_FACTORS[k]
        shingles = mix(shingles)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= WORDS:
                yield np.unique(shingles[a:b - WORDS + 1])
            elif b > a:
                yield mix((words[a:b] * _WORD_FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield shingles[:0]


def _set_id(s: np.ndarray) -> int:
    return int((mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(s))).astype(np.int64)) if len(s) else 0


def _sketch(s: np.ndarray) -> bytes:
    """Parities of shingle counts in twice as many cells as there are shingles, rounded up to a power of two.

    Two sketches differ in no more cells than the sets have differences.
    """
    cells = 1 << max(6, (2 * len(s) - 1).bit_length())
    return np.packbits(np.bincount((s >> np.uint64(20)).astype(np.int64) & (cells - 1), minlength=cells) & 1, bitorder="little").tobytes()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), _set_id(s), _sketch(s)) for s in shingle_sets(batch["text"])]
        n, ids, sketches = zip(*sets) if sets else ((), (), ())
        yield pa.record_batch([batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary())],
                              ["doc_id", "n", "set", "sketch"])


def _families(s: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Keys of a set, and how many of them it takes to share one with every set that it is linked to."""
    n = len(s)
    if 0 < n <= SMALL:
        whole = mix(s)
        total = whole.sum(keepdims=True)
        subsets = np.concatenate([total - whole[list(gone)].sum(keepdims=True) + np.uint64(n - len(gone))
                                  for k in range(n // 5 + 1) for gone in combinations(range(n), k)])
        yield mix(subsets), len(subsets)
    if n * RATIO > SMALL:
        top = int(np.searchsorted(_LOW, n, "right"))
        for interval in (top - 1, top - 2):
            # All sets of sizes from _LOW[interval] to _LOW[interval + 2] deal their shingles alike. There are so
            # many parts that a set fills more than it can have differences, with odds like those of a hash collision.
            limit = _LOW[interval + 2] if interval >= 0 else RATIO
            parts = int(0.34 * limit) + 64 if limit < 100 else int(0.36 * limit) + 8
            part = ((s >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            begins = np.flatnonzero(np.diff(part, prepend=-1))
            sums = np.add.reduceat(mix(s), begins)
            yield (mix(sums + part[begins].astype(np.uint64) * _WORD_FACTORS[0] + np.uint64((interval + 2) * 1_000_003)),
                   differences(n, min(RATIO * n, limit)) + 1)


def _set_keys(s: np.ndarray, common: Sketch) -> np.ndarray:
    """The keys under which a set finds every set that it is linked to.

    All sets put rare parts before common ones, and else keep the parts'
    order. The first part that two linked sets share comes after no more than
    their differences in both, so it is among the keys of both.
    """
    found = [keys if enough >= len(keys) else keys[np.argsort(common.frequent(keys), kind="stable")[:enough]] for keys, enough in _families(s)]
    return np.concatenate(found) if found else s[:0]


def _gathered(batch: pa.RecordBatch, keys_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of all sets in a batch, with the ids of their sets, in arrays of a good size."""
    ids, keys, size = [], [], 0
    for s in shingle_sets(batch["text"]):
        keys.append(keys_of(s))
        ids.append(np.full(len(keys[-1]), _set_id(s), np.int64))
        size += len(keys[-1])
        if size > 200_000:
            yield np.concatenate(keys), np.concatenate(ids)
            ids, keys, size = [], [], 0
    if keys:
        yield np.concatenate(keys), np.concatenate(ids)


def _parts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """All keys among which a set can choose."""
    def choice(s: np.ndarray) -> np.ndarray:
        return np.concatenate([s[:0], *(keys for keys, enough in _families(s) if enough < len(keys))])
    return (keys for keys, _ in _gathered(batch, choice))


def _chosen(common: Broadcast):
    return lambda batch: (keys for keys, _ in _gathered(batch, lambda s: _set_keys(s, common.value)))


def _keys(common: Broadcast, shared: Broadcast):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, ids in _gathered(batch, lambda s: _set_keys(s, common.value)):
                seen = shared.value.frequent(keys)
                yield pa.record_batch([keys[seen].view(np.int64), ids[seen]], ["key", "set"])
    return find


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"]))
        yield pa.record_batch([pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                              ["set", "shingles"])


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose sketches differ in more cells than linked sets can."""
    for batch in batches:
        keep = []
        for n, m, x, y in zip(*(batch[c].to_pylist() for c in ("n", "m", "x", "y"))):
            x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
            y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
            keep.append(int(np.bitwise_count(x ^ y).sum()) <= differences(n, m))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= 80 * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


class _Join:
    """The steps of one join; all tables that they share."""

    def __init__(self, docs: DataFrame):
        self.docs = docs.select("doc_id", "text")
        self.summary = stored(self.docs.mapInArrow(_summaries, "doc_id long, n long, set long, sketch binary"), "shingle-summary")
        # One document stands for all with the same set.
        self.sets = stored(self.summary.filter("n > 0").groupBy("set").agg(
            F.min("doc_id").alias("doc_id"), F.first("n").alias("n")), "shingle-sets")

    def texts(self, sets: DataFrame) -> DataFrame:
        """The texts of one document for each of ``sets``."""
        ids = stored(self.sets.join(sets, "set", "left_semi").select("doc_id"), "shingle-ids")
        return self.docs.join(bounded(ids), "doc_id", "left_semi")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The linked ones among pairs (a, b)."""
        sketches = self.summary.join(self.sets.select("doc_id"), "doc_id", "left_semi").select("set", "n", "sketch")
        near = pairs.join(sketches.toDF("a", "n", "x"), "a").join(sketches.toDF("b", "m", "y"), "b").filter("4 * n <= 5 * m and 4 * m <= 5 * n")
        near = stored(near.select("a", "b", "n", "m", "x", "y").mapInArrow(_may_link, "a long, b long"), "shingle-pairs")
        wanted = near.select(F.col("a").alias("set")).unionByName(near.select(F.col("b").alias("set"))).distinct()
        whole = stored(self.texts(wanted).mapInArrow(_whole_sets, "set long, shingles binary"), "shingles")
        both = near.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b")
        return stored(both.select("a", "b", "x", "y").mapInArrow(_linked, "a long, b long"), "shingle-links")

    def common_passages(self, sets: DataFrame, label: DataFrame) -> DataFrame:
        """Pairs that may be linked among sets in long lists, by a prefix filter.

        Shingles are ordered from rare to common. Of two linked sets, the
        first common shingle comes early in both, at places that add up to no
        more than their possible differences. So one of the two has it within
        its first ninth; only such entries start a pair.
        """
        whole = self.texts(sets).mapInArrow(_exploded, "set long, n long, shingle long")
        whole = stored(whole, "shingle-rows")
        often = whole.groupBy("shingle").count().filter("count > 1")
        shared = whole.join(often, "shingle")
        # Shingles of one set only come first in the order; they need no rows to be counted.
        order = Window.partitionBy("set").orderBy("count", "shingle")
        alone = F.col("n") - F.count(F.lit(1)).over(Window.partitionBy("set"))
        placed = shared.select("set", "n", "shingle", (alone + F.row_number().over(order) - 1).alias("at")).filter("5 * at <= n")
        placed = stored(placed.join(label, "set"), "shingle-prefixes")
        early = placed.filter("9 * at <= n").toDF(*[f"{c}_a" for c in placed.columns])
        late = placed.toDF(*[f"{c}_b" for c in placed.columns])
        return early.join(late, (F.col("shingle_a") == F.col("shingle_b")) & (F.col("label_a") != F.col("label_b"))
                          & (4 * F.col("n_a") <= 5 * F.col("n_b")) & (4 * F.col("n_b") <= 5 * F.col("n_a"))
                          & (9 * (F.col("at_a") + F.col("at_b")) <= F.col("n_a") + F.col("n_b"))).select(
            F.least("set_a", "set_b").alias("a"), F.greatest("set_a", "set_b").alias("b")).distinct()

    def keys(self) -> DataFrame:
        """The sets under each key that more than one of them may have."""
        texts = self.texts(self.sets.select("set")).select("text")
        size = text_bytes(texts)
        cells = min(size / BYTES_PER_COMMON, 1 << MOST_BITS)
        # A part is common if it stands out from what falls into a cell by chance.
        chance = size / BYTES_PER_PART / max(cells, 1)
        often = min(255, int(2 + chance + 2 * chance ** 0.5))
        common = count_keys(texts, _parts, often, cells)
        shared = count_keys(texts, _chosen(common), 2, size / BYTES_PER_KEY, depth=2)
        keys = stored(texts.mapInArrow(_keys(common, shared), "key long, set long"), "shingle-keys")
        common.destroy()
        shared.destroy()
        return keys

    def links(self) -> DataFrame:
        keys = self.keys()
        family = Window.partitionBy("key")
        members = keys.withColumn("hub", F.min("set").over(family)).withColumn("last", F.max("set").over(family)) \
            .filter("hub != last").select("key", "set", "hub")
        members = stored(members, "shingle-lists")
        links = self.verified(members.filter("set != hub").select(F.col("hub").alias("a"), F.col("set").alias("b")).distinct())

        label = members.select("set").distinct().join(components(links).withColumnRenamed("node", "set"), "set", "left").select(
            "set", F.coalesce("component", "set").alias("label"))
        label = stored(label, "shingle-labels")
        open_lists = members.join(label, "set").groupBy("key").agg(
            F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("size")).filter("low != high")
        rest = stored(members.join(open_lists.select("key", "size"), "key").join(label, "set").select("key", "set", "label", "size"), "shingle-rest")
        short = rest.filter(F.col("size") <= SHORT_LIST)
        pairs = short.toDF("key", "a", "label_a", "size_a").join(short.toDF("key", "b", "label_b", "size_b"), "key").filter(
            "a < b and label_a != label_b").select("a", "b")
        long = rest.filter(F.col("size") > SHORT_LIST).select("set").distinct()
        more = self.verified(pairs.unionByName(self.common_passages(long, label)).distinct())
        return links.unionByName(more)


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in shingle_sets(batch["text"]):
            yield pa.record_batch([np.full(len(s), _set_id(s), np.int64), np.full(len(s), len(s), np.int64), s.view(np.int64)],
                                  ["set", "n", "shingle"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Words are runs of characters other than ASCII white space, and A to Z
    count as a to z. A text of fewer than five words is one shingle. A null
    text, or one without words, has an empty set and is linked with nothing.
    Repeated rows are returned as often as they are given. An empty table
    gives an empty result. Columns other than doc_id and text are ignored.
    """
    join = _Join(docs)
    label = components(join.links()).withColumnRenamed("node", "set")
    groups = join.sets.join(label, "set", "left").select("set", F.coalesce("component", "set").alias("group"), "doc_id")
    smallest = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    member = groups.join(smallest, "group").select("set", "component_id")
    return join.summary.join(member, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
