"""Toxic spans and document scores by a linear-chain conditional random field.

Labels exist for documents only, so tokens are labelled first: word forms and
word beginnings that stand in toxic documents far more often than chance
allows mark a token as toxic. The field learns from these tokens, with the
word and its first letters as features, and tags tokens in context.
Forward-backward gives each token's probability; their sum, calibrated on the
labels, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.language import id_fold
from salesmart.llm.textblocks import NO_LETTER, Block, blocks, mix, powers

#: Features: the whole word, and its first bytes.
BEGINNINGS = (4, 5, 6)
#: Cells of a table that tells at once that a feature has no weight.
CELLS = 1 << 18
#: Training takes at most this many labelled documents, drawn by the hash of their text, and this many bytes of text in all.
TRAIN_DOCS, TRAIN_BYTES = 8000, 10 << 20
#: A line is tagged as one sequence, and longer ones in pieces of this many tokens.
SEQUENCE = 512
EPOCHS, RATE = 40, 0.5
#: Tokens less likely to be toxic than this don't add up, however many there are.
BACKGROUND = 0.1
#: Texts are near-copies from this share of equal minima on, of which so many are taken over their runs of three words.
COPY, MINIMA = 0.4, 63
#: From this score on a document counts as toxic.
THRESHOLD = 0.3


class Tokens:
    """The tokens of a block: where they are, their features, and which follow each other in a line."""

    def __init__(self, block: Block):
        self.starts, self.ends, self.first = block.words(NO_LETTER)
        sums, inverse = block.prefix_hashes(fold_case=True), powers(len(block.data) + 1)[1]
        at, size = self.starts, self.ends - self.starts
        hashes = [mix((sums[self.ends] - sums[at]) * inverse[at])]
        for n in BEGINNINGS:
            hashes.append(mix((sums[np.minimum(at + n, self.ends)] - sums[at]) * inverse[at] + np.uint64(n)))
            hashes[-1][size < n] = hashes[0][size < n]
        self.features = np.stack(hashes, axis=1) & ~np.uint64(1)  # training keeps a label in the lowest bit
        lines = np.flatnonzero(block.data == 10)
        text = np.repeat(np.arange(len(block)), np.diff(self.first))
        line = np.searchsorted(lines, self.starts) + text
        begins = np.flatnonzero(np.diff(line, prepend=-1))
        place = np.arange(len(line)) - np.repeat(begins, np.diff(np.append(begins, len(line))))
        self.sequences = np.flatnonzero(place % SEQUENCE == 0)


class Field:
    """Two tags, clean and toxic. ``moves[i, j]`` scores tag j after tag i; ``weights`` score a token as toxic."""

    def __init__(self, names: np.ndarray) -> None:
        self.names = np.sort(names)
        self.weights = np.zeros(len(names) + 1)  # the last one is for all other features and stays 0
        self.flags = np.zeros(CELLS, bool)
        self.flags[(names % np.uint64(CELLS)).astype(np.int64)] = True
        self.bias = -4.0
        self.moves = np.zeros((2, 2))
        self.base, self.slope = -4.0, 0.0

    def find(self, features: np.ndarray) -> np.ndarray:
        """The weight that belongs to each feature."""
        at = np.minimum(np.searchsorted(self.names, features), len(self.names) - 1)
        return np.where(self.names[at] == features, at, len(self.names))

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.full(len(features), self.bias)
        some = np.flatnonzero(self.flags[(features % np.uint64(CELLS)).astype(np.int64)].any(axis=1))
        scores[some] += self.weights[self.find(features[some])].sum(axis=1)
        return scores

    def messages(self, scores: np.ndarray, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of toxic at each token, from the tokens up to it and from those behind it.

        All sequences move one token at a time together; the longest come
        first, so those still running are always a slice.
        """
        move = np.exp(self.moves)
        lengths = np.diff(np.append(sequences, len(scores)))
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = sequences[order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(running)):
            at = begins[:running[t]] + t
            odds = np.exp(np.clip(ahead[at - 1], -30, 30))
            ahead[at] += np.log((move[0, 1] + move[1, 1] * odds) / (move[0, 0] + move[1, 0] * odds))
        for t in range(len(running) - 1, 0, -1):
            at = begins[:running[t]] + t
            odds = np.exp(np.clip(behind[at] + scores[at], -30, 30))
            behind[at - 1] = np.log((move[1, 0] + move[1, 1] * odds) / (move[0, 0] + move[0, 1] * odds))
        return ahead, behind

    def marginals(self, scores: np.ndarray, sequences: np.ndarray) -> np.ndarray:
        ahead, behind = self.messages(scores, sequences)
        toxic = 1 / (1 + np.exp(-np.clip(ahead + behind, -30, 30)))
        return np.where(toxic < BACKGROUND, 0, toxic)

    def fit(self, features: np.ndarray, sequences: np.ndarray, tags: np.ndarray) -> None:
        """Gradient ascent on the likelihood of the tags, with steps that shrink per weight."""
        cells, size = self.find(features), len(self.names)
        later = np.ones(len(tags), bool)
        later[sequences] = False
        later = np.flatnonzero(later)
        seen = np.zeros((2, 2))
        np.add.at(seen, (tags[later - 1], tags[later]), 1)
        past, past_moves, past_bias = np.full(size, 1e-6), np.full((2, 2), 1e-6), 1e-6
        for _ in range(EPOCHS):
            scores = self.weights[cells].sum(axis=1) + self.bias
            ahead, behind = self.messages(scores, sequences)
            error = tags - 1 / (1 + np.exp(-np.clip(ahead + behind, -30, 30)))
            grad = np.bincount(cells.ravel(), np.repeat(error, cells.shape[1]), size + 1)[:size] - 0.01 * self.weights[:size]
            # Expected moves: how likely each pair of tags is at neighbouring tokens.
            pairs = np.stack([self.moves[i, j] + i * ahead[later - 1] + j * (scores[later] + behind[later])
                              for i in (0, 1) for j in (0, 1)])
            pairs = np.exp(pairs - pairs.max(axis=0))
            moves = seen - (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)
            past += grad ** 2
            past_moves += moves ** 2
            past_bias += error.sum() ** 2
            self.weights[:size] += RATE * grad / np.sqrt(past)
            self.moves += 0.1 * RATE * moves / np.sqrt(past_moves)
            self.bias += RATE * error.sum() / np.sqrt(past_bias)

    def calibrate(self, totals: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression of the label on the number of toxic tokens to be expected (Newton's method)."""
        x = np.stack([np.ones(len(totals)), np.log1p(totals)], axis=1)
        w = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (labels - p) - 0.05 * w)
        self.base, self.slope = float(w[0]), float(w[1])

    def score(self, totals: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * np.log1p(totals), -30, 30)))


def _copy_groups(words: np.ndarray, docs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each text the number of its group: near-copies with the same label share one.

    Word i is in text ``docs[i]``. Texts with three equal minima in a row are
    compared by all of them.
    """
    group = np.arange(len(labels))
    runs = words.copy()
    for k in (1, 2):
        runs[:-k] = runs[:-k] * np.uint64(0x9E3779B97F4A7C15) + np.where(docs[k:] == docs[:-k], words[k:], np.uint64(0))
    runs = mix(runs)
    begins = np.flatnonzero(np.diff(docs, prepend=-1))
    texts = docs[begins]
    factors = np.random.default_rng(7).integers(0, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
    minima = np.stack([np.minimum.reduceat(runs * f, begins) for f in factors], axis=1)
    links = set()
    for a in range(0, MINIMA, 3):
        keys = mix(minima[:, a] + mix(minima[:, a + 1] + mix(minima[:, a + 2] + labels[texts].astype(np.uint64))))
        _, leader, own = np.unique(keys, return_index=True, return_inverse=True)
        other = leader[own]
        alike = np.flatnonzero((other != np.arange(len(texts))) & (labels[texts] == labels[texts[other]]))
        alike = alike[(minima[alike] == minima[other[alike]]).mean(axis=1) >= COPY]
        links.update(zip(texts[alike].tolist(), texts[other[alike]].tolist()))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i, j in links:
        i, j = root(i), root(j)
        group[max(i, j)] = min(i, j)
    return np.array([root(i) for i in range(len(group))])


def _toxic_features(features: np.ndarray, first: np.ndarray, labels: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Features whose documents are toxic too often for chance, and mostly toxic at that.

    Document i has the tokens from ``first[i]`` on. The documents of a group
    are copies and count as one. Each distinct feature of a group is one
    number with the label in its lowest bit, so a sort in place is all that
    counting takes.
    """
    order = np.argsort(groups, kind="stable")
    members = np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
    rate = np.mean([labels[m[0]] for m in members])
    if not 0 < rate < 1:
        return np.zeros(0, np.uint64)
    pairs, n = np.empty(features.size, np.uint64), 0
    for some in members:
        own = np.unique(np.concatenate([features[first[i]:first[i + 1]] for i in some]))
        pairs[n:n + len(own)] = own | np.uint64(labels[some[0]])
        n += len(own)
    pairs = pairs[:n]
    pairs.sort()
    begins = np.flatnonzero(np.append(True, (pairs[1:] ^ pairs[:-1]) > 1)) if n else np.zeros(0, np.int64)
    n = np.diff(np.append(begins, len(pairs)))
    bad = np.add.reduceat((pairs & np.uint64(1)).astype(np.int32), begins) if len(begins) else n
    share = bad / n
    # Log of the odds against so many toxic documents by chance (the Chernoff bound of a binomial).
    rest = np.where(share < 1, (1 - share) * np.log(np.maximum(1 - share, 1e-12) / (1 - rate)), 0)
    surprise = n * (share * np.log(np.maximum(share, 1e-12) / rate) + rest)
    return pairs[begins[(share > 0.8) & (surprise > np.log(10 * max(10, (n > 2).sum())))]] & ~np.uint64(1)


def _any_of(features: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which tokens have a feature among ``names``, which are sorted."""
    found = np.zeros(len(features), bool)
    for column in features.T if len(names) else ():
        found |= names[np.minimum(np.searchsorted(names, column), len(names) - 1)] == column
    return found


def train_toxicity_field(labelled: DataFrame) -> Field | None:
    """Fit a field to rows of (text, toxic), or none if they don't hold both kinds."""
    rows = (labelled.filter(F.col("text").isNotNull() & F.col("toxic").isNotNull()).select("text", "toxic")
            .orderBy(F.xxhash64("text"), "text", "toxic").limit(TRAIN_DOCS).toArrow().combine_chunks())
    if rows.num_rows > 1:  # copies of a text are neighbours, and the last one stays
        rows = rows.filter(pa.chunked_array([pc.fill_null(pc.not_equal(rows["text"][1:], rows["text"][:-1]).combine_chunks(), True),
                                             pa.array([True])]))
    labels = (rows["toxic"].to_numpy() > 0).astype(float)
    if not 0 < labels.sum() < len(labels):
        return None
    # Memory is taken only as the array fills; a token and the gap behind it are two bytes at least.
    features = np.empty((rows["text"].nbytes // 2 + len(labels), 1 + len(BEGINNINGS)), np.uint64)
    docs, sequences, at, doc = [], [], 0, 0
    for block in blocks(rows["text"]):
        tokens = Tokens(block)
        features[at:at + len(tokens.starts)] = tokens.features
        docs.append(np.repeat(np.arange(doc, doc + len(block)), np.diff(tokens.first)))
        sequences.append(tokens.sequences + at)
        at, doc = at + len(tokens.starts), doc + len(block)
    features, docs, sequences = features[:at], np.concatenate(docs), np.concatenate(sequences)
    if not len(docs):
        return None
    first = np.searchsorted(docs, np.arange(len(labels) + 1))
    # In copies of one toxic text, every word would look toxic.
    toxic = _any_of(features, _toxic_features(features, first, labels, _copy_groups(features[:, 0], docs, labels)))
    tags = (toxic & (labels[docs] > 0)).astype(np.int64)

    if not tags.any():
        return None

    # Lines with a toxic token, and about as many others, teach the field.
    lengths = np.diff(np.append(sequences, len(docs)))
    bad = np.add.reduceat(tags, sequences) > 0
    rng = np.random.default_rng(5)
    chosen = np.flatnonzero(bad | (rng.random(len(bad)) < max(500, 2 * bad.sum()) / len(bad)))
    rows_ = np.concatenate([np.arange(sequences[i], sequences[i] + lengths[i]) for i in chosen])
    field = Field(np.unique(features[tags > 0]))
    field.fit(features[rows_], np.cumsum(lengths[chosen]) - lengths[chosen], tags[rows_])
    scores = np.concatenate([field.emissions(features[a:a + 200_000]) for a in range(0, len(features), 200_000)])
    totals = np.bincount(docs, field.marginals(scores, sequences), len(labels))
    field.calibrate(totals, labels)
    return field


def tag_toxicity(docs: DataFrame, field: Field | None) -> DataFrame:
    """doc_id, score (0 to 1) and spans of every row of ``docs`` (doc_id, text).

    ``spans`` lists start and end, in characters, of each token that is more
    likely toxic than not. A null or empty text has no spans and the score
    that no toxic token gives. Without a field all scores are 0. Repeated
    rows get the same answer. Other columns are ignored.
    """
    span = "array<struct<start: int, end: int>>"

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for block in blocks(batch["text"]):
                tokens = Tokens(block)
                toxic = field.marginals(field.emissions(tokens.features), tokens.sequences)
                totals = np.concatenate([[0], np.cumsum(toxic)])[tokens.first]
                scores.append(field.score(np.diff(totals)))
                spans += [[] for _ in range(len(block))]
                found = np.flatnonzero(toxic > 0.5)
                if len(found):
                    chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                    texts = np.searchsorted(tokens.first, found, "right") - 1
                    for i, a, b in zip(texts, tokens.starts[found], tokens.ends[found]):
                        begin = chars[block.offsets[i]]
                        spans[len(spans) - len(block) + i].append({"start": int(chars[a] - begin), "end": int(chars[b] - begin)})
            yield pa.record_batch([batch["doc_id"], pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                                   pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                                  ["doc_id", "score", "spans"])

    if field is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.array().cast(span).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tag, f"doc_id {kind}, score double, spans {span}")


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and toxic of the labelled documents (doc_id, text; doc_id, toxic) that a field learns from.

    They are chosen by keys and sizes, each text once however many copies it
    has. Only the chosen texts are then read: no text is shuffled or sorted.
    """
    key, size = F.xxhash64("text").alias("key"), F.octet_length("text").alias("size")
    known = docs.filter(F.col("text").isNotNull()).select("doc_id", key, size).join(labels.filter(F.col("toxic").isNotNull()), "doc_id")
    texts = known.groupBy("key", "toxic").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"))
    drawn = texts.orderBy("key", "toxic").limit(TRAIN_DOCS)
    so_far = F.sum("size").over(Window.orderBy("key", "toxic"))
    chosen = drawn.withColumn("so_far", so_far).filter(F.col("so_far") <= TRAIN_BYTES).select("doc_id", "key", "toxic")
    return docs.join(F.broadcast(chosen), "doc_id").filter(F.xxhash64("text") == F.col("key")).select("text", "toxic")


def field_from_labels(docs: DataFrame, labels: DataFrame) -> Field | None:
    """A field trained on the labelled documents, without the fold that is held out for tests."""
    known = labels.select("doc_id", "toxic").filter(id_fold(4) != 2)
    return train_toxicity_field(training_texts(docs.select("doc_id", "text"), known))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether it is high enough to reject it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    field = field_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return tag_toxicity(docs, field).select("doc_id", (id_fold(4) == 2).alias("held_out"), "score",
                                            (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
