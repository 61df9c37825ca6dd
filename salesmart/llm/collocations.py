"""Phrases whose words stand together far more often than chance allows.

Every word starts one window: itself and up to four words after it, padded
with null where its piece of text ends. Only these longest windows are
counted. ROLLUP then sums them over ever shorter prefixes, which gives the
count of every phrase of one to five words at once.

Most windows of a large corpus occur once. A phrase that is common enough
begins with common phrases only, so count-min sketches come first: one of
pairs, and one of the words and longer phrases that common pairs form. A window
ends where its words so far are too rare a phrase, and a word that forms no
common pair counts for the total of its language only. No count of a common
phrase, or of a part of one, changes by that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.llm.sketch import Sketch, count_keys, text_bytes
from salesmart.llm.textblocks import Block, blocks, mix
from salesmart.operators.joins import bounded
from salesmart.operators.ranking import top_k_per_group

#: Words of a phrase at most, and how often it has to occur.
LONGEST, LEAST = 5, 100
#: Phrases that are reported for each language.
BEST = 2000
#: Bytes of text for each cell of the sketch: a cell may take a few dozen rare words and pairs.
BYTES_PER_CELL = 50
#: Texts are looked at together up to this size.
COUNTED_BYTES = 4 << 20
#: Different windows that a task holds, to count them over all its texts.
HELD_WINDOWS = 1 << 19

_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _among(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


#: What ends a piece of text, and what separates words.
PIECE_ENDS = _among(".,;:!?\n\x0b\x0c\r")
BETWEEN_WORDS = PIECE_ENDS | _among(" \t")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Pieces:
    """Words of a block, lower-cased, with keys for each word and for each pair of neighbours in a piece."""

    def __init__(self, block: Block, langs: np.ndarray):
        self.data = block.data
        self.starts, self.ends, first = block.words(BETWEEN_WORDS)
        self.text = np.repeat(np.arange(len(block)), np.diff(first))
        self.hashes = block.word_hashes(self.starts, self.ends, fold_case=True) + langs[self.text]
        ends = np.concatenate([[0], np.cumsum(PIECE_ENDS[block.data])])
        joined = (self.text[1:] == self.text[:-1]) & (ends[self.starts[1:]] == ends[self.ends[:-1]])
        self.joined = np.append(joined, False)[:len(self.starts)]

    def phrases(self, follows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For two to five words from each word on: whether each of them ``follows`` the one before, and a key of the phrase."""
        whole, key = follows, self.hashes
        for more in range(1, LONGEST):
            key = mix(key * np.uint64(3) + np.roll(self.hashes, -more))
            yield whole, key
            whole = whole & np.append(follows[more:], np.zeros(min(more, len(follows)), bool))

    def common_pairs(self, sketch: Sketch) -> np.ndarray:
        """Whether the word after each word is in the same piece, and the pair common."""
        joined, key = next(self.phrases(self.joined))
        return joined & sketch.frequent(key)

    def strings(self, words: np.ndarray, missing: np.ndarray) -> pa.Array:
        """The text of some words; null where ``missing``."""
        starts = np.where(missing, 0, self.starts[np.where(missing, 0, words)])
        length = np.where(missing, 0, self.ends[np.where(missing, 0, words)] - starts)
        offsets = np.concatenate([[0], np.cumsum(length)])
        places = np.repeat(starts - offsets[:-1], length) + np.arange(offsets[-1])
        valid = np.packbits(~missing, bitorder="little")
        return pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_LOWER[self.data[places]]),
                                           pa.py_buffer(valid), int(missing.sum()))


def _blocks_with_languages(batch: pa.RecordBatch) -> Iterator[tuple[Block, np.ndarray, pa.Array]]:
    langs = batch["lang"].dictionary_encode()
    keys = np.array([hash_of(name) for name in langs.dictionary.to_pylist()], np.uint64)
    codes = langs.indices.to_numpy(zero_copy_only=False)
    for block in blocks(batch["text"], COUNTED_BYTES):
        here = codes[block.first:block.first + len(block)]
        yield block, keys[here], langs.dictionary.take(pa.array(here))


def hash_of(name: str) -> int:
    """A 64-bit number for a name, the same in every process."""
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest())


def _pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for block, keys, _ in _blocks_with_languages(batch):
        pieces = Pieces(block, keys)
        joined, key = next(pieces.phrases(pieces.joined))
        yield key[joined]


def _longer_phrases(pairs: Broadcast):
    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block, keys, _ in _blocks_with_languages(batch):
            pieces = Pieces(block, keys)
            follows = pieces.common_pairs(pairs.value)
            yield pieces.hashes[follows]
            yield np.roll(pieces.hashes, -1)[follows]
            for whole, key in islice(pieces.phrases(follows), 1, None):
                yield key[whole]
    return keys_of


def _summed(counted: list[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Keys, counts and texts of windows, each window once."""
    keys, at, where = np.unique(np.concatenate([c[0] for c in counted]), return_index=True, return_inverse=True)
    n = np.zeros(len(keys), np.int64)
    np.add.at(n, where, np.concatenate([c[1] for c in counted]))
    texts = pa.Table.from_batches([c[2] for c in counted]).take(pa.array(at)).combine_chunks()
    return keys, n, texts.to_batches()[0]


def _windows(pairs: Broadcast, longer: Broadcast):
    def of_block(block: Block, keys: np.ndarray, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
        pieces = Pieces(block, keys)
        common = longer.value.frequent(pieces.hashes)
        length, window = common.astype(np.int64), np.where(common, pieces.hashes, keys[pieces.text])
        for words, (whole, key) in enumerate(pieces.phrases(pieces.common_pairs(pairs.value)), 2):
            common = common & whole
            if words > 2:
                common[common] = longer.value.frequent(key[common])
            length += common
            window = np.where(common, key, window)
        # Windows are equal if their language, length and words are.
        found, at, n = np.unique(mix(window) + length.astype(np.uint64), return_index=True, return_counts=True)
        columns = [pieces.strings(np.minimum(at + i, len(pieces.starts) - 1), length[at] <= i) for i in range(LONGEST)]
        return found, n, pa.record_batch([langs.take(pa.array(pieces.text[at])), *columns], ["lang", *_WORDS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, pa.RecordBatch]] = []
        for batch in batches:
            for block, keys, langs in _blocks_with_languages(batch):
                held.append(of_block(block, keys, langs))
                if sum(len(h[0]) for h in held) > HELD_WINDOWS:
                    held = [_summed(held)]
                    if len(held[0][0]) > HELD_WINDOWS // 2:
                        yield held[0][2].append_column("n", pa.array(held[0][1]))
                        held = []
        if sum(len(h[0]) for h in held):
            _, n, texts = _summed(held)
            yield texts.append_column("n", pa.array(n))
    return count


def phrase_counts(docs: DataFrame) -> DataFrame:
    """lang, words (a list) and n of all phrases of two to five words that occur 100 times, and of their parts; no words: all of the language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    cells = text_bytes(docs) / BYTES_PER_CELL
    pairs = count_keys(texts, _pairs, LEAST, cells)
    longer = count_keys(texts, _longer_phrases(pairs), LEAST, cells)
    windows = texts.mapInArrow(_windows(pairs, longer), f"lang string, {', '.join(f'{w} string' for w in _WORDS)}, n long")
    # Each window once for the whole corpus, before ROLLUP repeats it for its prefixes.
    windows = windows.groupBy("lang", *_WORDS).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("over"))
    # `over` has a bit for each column that is summed over; all of them is the total of all languages.
    k = F.lit(LONGEST) - F.bit_count("over")
    counts = (sums.filter(F.col("over") < 1 << LONGEST).select("lang", F.array_compact(F.slice(F.array(*_WORDS), 1, k)).alias("words"), "n", k.alias("k"))
            # A prefix that ends in padding is a shorter phrase, and counted there.
            .filter((F.size("words") == F.col("k")) & ((F.col("k") == 0) | (F.col("n") >= LEAST)))
            .select("lang", "words", "n"))
    counts = stored(counts, "phrase-counts")
    pairs.destroy()
    longer.destroy()
    return counts


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def _parts(counts: DataFrame, part: str, n: str) -> DataFrame:
    return counts.select("lang", _phrase(F.col("words")).alias(part), F.col("n").alias(n))


def collocations(docs: DataFrame, best: int = BEST) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the ``best`` phrases of each language of ``docs`` (text, lang).

    Texts are lower-cased (A to Z) and split at punctuation and line ends;
    phrases don't cross these. A phrase of two to five words counts if it
    occurs at least 100 times (``a``). Cut in two parts that occur ``l`` and
    ``r`` times, it scores 1000 * a * n / (l * r), rounded down, where ``n`` is
    the number of words of the language: how many thousandths of the times
    expected by chance it occurs. The cut with the lowest score counts, of
    equal ones the first. A phrase that only occurs within one longer phrase
    is left out.

    Ties in score go by ``a``, then by the phrase's bytes. A null language is
    ``und``, null and empty texts have no words, repeated rows each count, an
    empty table gives an empty result, and other columns are ignored.
    """
    counts = phrase_counts(docs)
    words, size = F.col("words"), F.size("words")
    candidates = counts.filter(size >= 2).withColumnRenamed("n", "a")
    cuts = candidates.select("lang", _phrase(words).alias("phrase"), "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _phrase(F.slice(words, 1, F.col("k"))).alias("head"),
        _phrase(F.slice(words, F.col("k") + 1, size)).alias("tail"))
    parts = counts.filter(size >= 1)
    total = bounded(counts.filter(size == 0).select("lang", "n"))
    # Products pass 64 bits, so they are decimals; div cuts the fraction off.
    score = F.expr("(cast(1000 * a as decimal(20, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = (cuts.join(_parts(parts, "head", "l"), ["lang", "head"]).join(_parts(parts, "tail", "r"), ["lang", "tail"]).join(total, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    within = candidates.filter(size >= 3).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("k")).select(
        "lang", "a", "words", "k", F.explode(F.sequence(F.lit(1), size - F.col("k") + 1)).alias("at"))
    longer = within.groupBy("lang", _phrase(F.slice("words", F.col("at"), F.col("k"))).alias("phrase")).agg(F.max("a").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce("longer", F.lit(0)) < F.col("a"))
    named = own.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = top_k_per_group(named, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], best)
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that mark each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
