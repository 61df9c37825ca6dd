"""Documents that hold benchmark items, verbatim or reworded, found by latent semantic retrieval.

Passages and items become TF-IDF vectors over the benchmark's words. A
randomised singular value decomposition over all passages of the corpus gives
a small space in which words that occur together lie close. Passages near an
item there are candidates; the longest common subsequence of words, and a
look for the item's answer, decide.

Only words of the benchmark can match, so each text is reduced to their
numbers once, and all passes read that. The benchmark is the query set and
must fit in memory; the corpus is scanned in blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.llm.textblocks import NO_LETTER, blocks

#: Words of half a passage; passages overlap by half.
HALF = 32
#: Dimensions of the latent space, and passes that sharpen it.
DIMENSIONS, POWER_PASSES = 128, 1
#: An item is told by its words that are in at most this share of passages, and by its rarest ones if those are fewer than so many.
COMMON, FEWEST = 0.002, 8
#: Passages from this cosine on, or with this share of an item's vector, are compared word by word.
NEAR = 0.4
#: Share of an item's telling words that a passage near it must have to be compared word by word.
TELLING = 0.3
#: Share of an item's words, in order, that make a verbatim copy, and a reworded one if the answer is there too.
VERBATIM, REWORDED, ANSWER = 0.8, 0.6, 0.6


@dataclass
class Benchmark:
    ids: list[int]
    #: Hashes of all words, sorted; a word's number is its place here.
    words: np.ndarray
    #: Each item as word numbers, and where its answer begins.
    items: list[np.ndarray]
    answers: list[int]


def _numbers(column: pa.Array, words: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Each text's words as hashes, or as places in ``words``, -1 for others."""
    flags = None if words is None else np.bincount((words & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16) > 0
    for block in blocks(column):
        starts, ends, first = block.words(NO_LETTER)
        found = block.word_hashes(starts, ends, fold_case=True)
        if words is not None:
            some = np.flatnonzero(flags[(found & np.uint64(0xFFFF)).astype(np.int64)])
            at = np.minimum(np.searchsorted(words, found[some]), len(words) - 1)
            numbers = np.full(len(found), -1, np.int32)
            numbers[some] = np.where(words[at] == found[some], at, -1)
            found = numbers
        yield from np.split(found, first[1:-1])


def read_benchmark(items: DataFrame) -> Benchmark:
    """Items that have words. The answer is what follows the last question mark, or else the last sentence."""
    rows = [r for r in items.select("item_id", "text").filter("text is not null").distinct().orderBy("item_id", "text").collect()]
    hashes = list(_numbers(pa.array([r.text for r in rows], pa.large_string())))
    before = [re.match(r"(?s)(.*\?)(?=.*\w)|(.*[.!\n])(?=.*\w)|", r.text.rstrip(" .!?\n"))[0] for r in rows]
    begins = [len(h) for h in _numbers(pa.array(before, pa.large_string()))]
    kept = [i for i, h in enumerate(hashes) if len(h)]
    words = np.unique(np.concatenate([hashes[i] for i in kept])) if kept else np.zeros(0, np.uint64)
    return Benchmark([rows[i].item_id for i in kept], words, [np.searchsorted(words, hashes[i]).astype(np.int32) for i in kept],
                     [min(begins[i], len(hashes[i]) - 1) for i in kept])


def _halves(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Known words of some texts, the half passage that each is in, and the first half passage of each text."""
    sizes = np.array([-(-len(t) // HALF) + 1 for t in texts])  # one more, empty, keeps texts apart
    first = np.cumsum(sizes) - sizes
    words = np.concatenate(texts)
    half = np.concatenate([np.arange(len(t)) // HALF + f for t, f in zip(texts, first)])
    known = words >= 0
    return words[known], half[known], np.append(first, sizes.sum())


def _sums(matrix: np.ndarray, rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``matrix`` summed by ``at``, which need not be sorted."""
    out = np.zeros((size, matrix.shape[1]), np.float32)
    if len(at):
        order = np.argsort(at, kind="stable")
        begins = np.flatnonzero(np.diff(at[order], prepend=-1))
        out[at[order][begins]] = np.add.reduceat(matrix[rows[order]], begins, axis=0)
    return out


def _batches(batches: Iterator[pa.RecordBatch], most: int = 500_000) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for i, t in zip(batch["doc_id"].to_pylist(), batch["words"]):
            ids.append(i)
            texts.append(np.frombuffer(t.as_buffer(), np.int32))
            size += len(texts[-1])
            if size > most:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def _distinct_passages(texts: DataFrame) -> DataFrame:
    """The known words of every half passage that has some, once however often it is copied."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, some in _batches(batches):
            words, half, _ = _halves(some)
            ends = np.append(np.flatnonzero(np.diff(half, prepend=-1)), len(words)).astype(np.int32) * 4
            parts = [None, pa.py_buffer(ends), pa.py_buffer(words.astype(np.int32))]
            yield pa.record_batch([pa.Array.from_buffers(pa.binary(), len(ends) - 1, parts)], ["words"])

    return texts.mapInArrow(cut, "words binary").distinct()


def _passage_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All words of a batch of half passages, and the half passage that each is in."""
    sizes = pc.binary_length(batch["words"]).to_numpy(zero_copy_only=False) // 4
    return np.frombuffer(b"".join(batch["words"].to_pylist()), np.int32), np.repeat(np.arange(len(sizes)), sizes)


def _frequencies(passages: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """In how many half passages each word is, and how many there are (as word -1)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(size, np.int64), 0
        for batch in batches:
            words, half = _passage_words(batch)
            total += np.bincount(np.unique(half * size + words) % size, minlength=size)
            n += len(batch)
        yield pa.record_batch([np.append(np.arange(size), -1), np.append(total, n)], ["word", "n"])

    rows = passages.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r.word: r.n for r in rows}
    return np.array([found.get(i, 0) for i in range(size)]), found.get(-1, 0)


def _gram(passages: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'A times ``basis`` for the TF-IDF matrix A of all half passages.

    Every task sums its own part; the parts are added up by Spark, a slice of
    words at a time.
    """
    weighted = (basis * weights[:, None]).astype(np.float32)
    step = 512

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape, np.float32)
        for batch in batches:
            words, half = _passage_words(batch)
            use = weights[words] > 0
            words, half = words[use], half[use]
            total += _sums(_sums(weighted, words, half, len(batch)), half, words, len(total))
        total *= weights[:, None]
        parts = [total[a:a + step].tobytes() for a in range(0, len(total), step)]
        yield pa.record_batch([np.arange(len(parts)), pa.array(parts, pa.binary())], ["slice", "part"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p.as_buffer(), np.float32).astype(np.float64) for p in parts["part"])
        return pa.table({"slice": parts["slice"][:1], "part": pa.array([total.tobytes()], pa.binary())})

    kind = "slice long, part binary"
    rows = passages.mapInArrow(multiply, kind).groupBy("slice").applyInArrow(add, kind).collect()
    if not rows:
        return np.zeros_like(basis)
    return np.frombuffer(b"".join(bytes(r.part) for r in sorted(rows, key=lambda r: r.slice)), np.float64).reshape(basis.shape)


def telling_words(items: list[np.ndarray], often: np.ndarray, passages: int) -> list[np.ndarray]:
    """The distinct words that tell each item from other text.

    An item of everyday words, or one that much of the corpus quotes, has few
    rare words or none. Its rarest ones tell it then.
    """
    sets = [np.unique(i) for i in items]
    sets = [s[np.argsort(often[s], kind="stable")] for s in sets]
    return [s[:max(FEWEST, int((often[s] <= max(COMMON * passages, 5)).sum()))] for s in sets]


def latent_words(passages: DataFrame, weights: np.ndarray) -> np.ndarray:
    """A vector for each benchmark word: its weight times its place in the latent space."""
    basis = np.random.default_rng(3).normal(size=(len(weights), min(DIMENSIONS, len(weights))))
    for _ in range(1 + POWER_PASSES):
        basis = np.linalg.qr(_gram(passages, weights, basis) + 1e-9 * basis)[0]
    return (basis * weights[:, None]).astype(np.float32)


def query_passages(items: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The items cut to the length of a passage, and the item that each piece is from. The last piece of a long item is full too."""
    length = 2 * HALF
    begins = [[*range(0, len(i) - length, length), max(0, len(i) - length)] for i in items]
    return ([i[b:b + length] for i, some in zip(items, begins) for b in some],
            np.repeat(np.arange(len(items)), [len(some) for some in begins]))


class _Telling:
    """Which queries each word tells."""

    def __init__(self, sets: list[np.ndarray], size: int):
        self.sizes = np.array([len(s) for s in sets])
        words, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(words, kind="stable")
        self.owners, self.begins = owners[order], np.searchsorted(words[order], np.arange(size + 1))

    def counts(self, words: np.ndarray, half: np.ndarray):
        """A function that tells how many distinct words a half passage shares with an item."""
        n, at = len(self.sizes), np.unique(half * (len(self.begins) - 1) + words)
        half, words = np.divmod(at, len(self.begins) - 1)
        many = self.begins[words + 1] - self.begins[words]
        places = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(self.begins[words], many)
        pairs, shared = np.unique(np.repeat(half, many) * n + self.owners[places], return_counts=True)
        pairs, shared = np.append(pairs, np.iinfo(np.int64).max), np.append(shared, 0)

        def look_up(half: np.ndarray, item: np.ndarray) -> np.ndarray:
            found = np.searchsorted(pairs, half * n + item)
            return np.where(pairs[found] == half * n + item, shared[found], 0)

        return look_up


def common_subsequence(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each length of ``item``'s beginning, its longest common subsequence with ``text``.

    The table is kept as bits of one integer, a row at a time.
    """
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in text.tolist():
        if hit := places.get(w, 0) & row:
            row = (row + hit | row & ~hit) & full
    return np.cumsum([not row >> i & 1 for i in range(len(item))])


def _best_match(item: np.ndarray, answer: int, text: np.ndarray) -> tuple[float, float]:
    """Shares of the item's words, and of its answer's, that stand in order in some stretch of the text as long as the item."""
    length, best = len(item) + len(item) // 4, (0.0, 0.0)
    for a in range(0, max(1, len(text) - length // 2), max(1, length // 4)):
        near = text[a:a + length]
        share = common_subsequence(item, near)[-1] / len(item)
        if share > best[0]:
            best = share, common_subsequence(item[answer:], near)[-1] / (len(item) - answer)
    return best


def _stretches(spots: set[int], length: int) -> list[list[int]]:
    """Where an item of this length can lie that has a part in one of these passages; what overlaps is one stretch."""
    found: list[list[int]] = []
    for s in sorted(spots):
        begin, end = max(0, s * HALF - length), (s + 2) * HALF + length
        if found and begin <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([begin, end])
    return found


def find_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine, matched and answered for every document that holds a benchmark item.

    ``matched`` and ``answered`` are the shares of the item's words and of its
    answer's words that the document has in order. Null and empty texts hold
    nothing, and items without words are in no document. Copies of a document
    are all returned; a repeated row gives one. Empty tables give an empty
    result. Columns other than doc_id and text are ignored.
    """
    benchmark = read_benchmark(items)
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, item_id long, cosine double, matched double, answered double"
    if not benchmark.items:
        return docs.sparkSession.createDataFrame([], result)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.tobytes() for t in _numbers(batch["text"], benchmark.words)]
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "words"])

    texts = stored(docs.select("doc_id", "text").mapInArrow(reduce, f"doc_id {kind}, words binary"), "benchmark-words")
    passages = stored(_distinct_passages(texts), "benchmark-passages")
    often, n = _frequencies(passages, len(benchmark.words))
    pieces, owners = query_passages(benchmark.items)
    sets = telling_words(pieces, often, n)
    weighty = np.bincount(np.concatenate(sets), minlength=len(often)) > 0
    latent = latent_words(passages, np.where(weighty, np.log1p(n / (often + 1)), 0))
    queries = np.stack([latent[s].sum(axis=0) for s in sets])
    lengths = np.maximum(np.linalg.norm(queries, axis=1), 1e-9)
    queries /= lengths[:, None]
    telling = _Telling(sets, len(often))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, some in _batches(batches, 100_000):
            words, half, first = _halves(some)
            use = weighty[words]
            sums = _sums(latent, words[use], half[use], int(first[-1]))
            # A passage is two halves; the empty half behind each text keeps it apart from the next.
            # A single half is tried as well, for items that are short beside a passage.
            best: dict[tuple[int, int], float] = {}
            spots: dict[tuple[int, int], set[int]] = {}
            shared = telling.counts(words[use], half[use])
            for passage, width in ((sums, 1), (sums[:-1] + sums[1:], 2)):
                along, norms = passage @ queries.T, np.maximum(np.linalg.norm(passage, axis=1), 1e-9)
                # Other text in a passage lowers the cosine, but not the share of the item's vector.
                at, piece = np.nonzero(along >= NEAR * np.minimum(norms[:, None], lengths))
                enough = sum(shared(at + k, piece) for k in range(width)) >= TELLING * telling.sizes[piece]
                for p, k in zip(at[enough].tolist(), piece[enough].tolist()):
                    i, q = int(np.searchsorted(first, p, "right")) - 1, int(owners[k])
                    best[i, q] = max(best.get((i, q), 0.0), float(along[p, k] / norms[p]))
                    spots.setdefault((i, q), set()).add(int(p - first[i]))
            rows = []
            for (i, q), cosine in best.items():
                item, answer = benchmark.items[q], benchmark.answers[q]
                matched, answered = max(_best_match(item, answer, some[i][a:b]) for a, b in _stretches(spots[i, q], len(item)))
                if matched >= VERBATIM or matched >= REWORDED and answered >= ANSWER:
                    rows.append((ids[i], benchmark.ids[q], cosine, matched, answered))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["doc_id", "item_id", "cosine", "matched", "answered"])

    return texts.mapInArrow(search, result).distinct()


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
