"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over a window of bytes; each reports its best
match in the window, and a softmax layer turns these into language
probabilities. The first layer is a table lookup for each byte of a filter, so
scoring is a few array operations for a whole block of texts. Every text is
cut into windows of fixed length and all of them count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.textblocks import blocks

#: Bytes of a window, filter widths, and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
#: Training takes at most this many texts of each language, and this many characters from the middle of each.
TEXTS_PER_LANGUAGE, SAMPLE_CHARS = 1500, 600
EPOCHS, BATCH, RATE = 12, 128, 0.01
#: The answer for texts without a letter.
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[:32] = _FOLD[48:58] = 32


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, padded with spaces, in one flat array; and the number of windows of each text."""
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    flat = np.full(counts.sum() * WINDOW + max(WIDTHS) - 1, 32, np.uint8)
    at = 0
    for a, b, n in zip(offsets[:-1], offsets[1:], counts):
        flat[at:at + b - a] = data[a:b]
        at += n * WINDOW
    return _FOLD[flat], counts


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def pooled(self, flat: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's best match in each window, and where it is."""
        n = (len(flat) - max(WIDTHS) + 1) // WINDOW
        best, where = [], []
        for table in self.filters:
            match = table[0].take(flat[:n * WINDOW], axis=0)
            for k in range(1, len(table)):
                match += table[k].take(flat[k:k + n * WINDOW], axis=0)
            if places:
                where.append(match.reshape(n, WINDOW, FILTERS).argmax(axis=1))
            match = match.reshape(n, WINDOW * FILTERS)
            while match.shape[1] > FILTERS:  # halves of a window against each other: whole rows at a time
                half = match.shape[1] // 2
                match = np.maximum(match[:, :half], match[:, half:])
            best.append(match)
        return np.maximum(np.concatenate(best, axis=1), 0), where

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.out[:-1] + self.out[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, texts: list[bytes], labels: np.ndarray) -> ByteNetwork:
        """Train on labelled texts by Adam; only the best match of a filter has a gradient."""
        flat, counts = _windows(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
        labels = np.repeat(labels, counts)
        tail = max(WIDTHS) - 1
        rng, params = np.random.default_rng(11), [*self.filters, self.out]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(labels))
            for a in range(0, len(order), BATCH):
                rows, step = order[a:a + BATCH], step + 1
                take = flat[(rows[:, None] * WINDOW + np.arange(WINDOW)).ravel()]
                take = np.concatenate([take, np.full(tail, 32, np.uint8)])
                pooled, where = self.pooled(take, places=True)
                error = self.probabilities(pooled)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out[:-1].T) * (pooled > 0)
                grads = []
                for i, at in enumerate(where):
                    grad = np.zeros_like(self.filters[i])
                    at = at + np.arange(len(rows))[:, None] * WINDOW
                    for k in range(len(grad)):
                        np.add.at(grad[k], (take[at + k], np.arange(FILTERS)), back[:, i * FILTERS:(i + 1) * FILTERS])
                    grads.append(grad)
                grads.append(np.vstack([pooled.T @ error, error.sum(axis=0)]))
                for p, g, (m, v) in zip(params, grads, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """The likeliest language of each text over all its windows, and the mean probability of it there."""
        names, scores = [], []
        for block in blocks(texts, 64 << 10):
            flat, counts = _windows(block.data, block.offsets)
            starts = np.cumsum(counts) - counts
            mean = np.add.reduceat(np.vstack([
                self.probabilities(self.pooled(flat[a:a + 64 * WINDOW + max(WIDTHS) - 1])[0])
                for a in range(0, counts.sum() * WINDOW, 64 * WINDOW)]), starts, axis=0) / counts[:, None]
            best = mean.argmax(axis=1)
            names += [self.languages[i] for i in best]
            scores += np.clip(mean[np.arange(len(best)), best], 0, 1).astype(float).tolist()
        return names, scores


def train_language_network(labelled: DataFrame) -> ByteNetwork | None:
    """Fit a network to rows of (text, lang), or none if no row has both.

    A bounded sample is enough for a few thousand parameters: at most
    ``TEXTS_PER_LANGUAGE`` texts of each language, drawn by hash.
    """
    # Cut first, then draw by halves of the hash range: small limits are applied in every task before the shuffle,
    # so a language with most of the corpus sends no more than the others.
    order = F.xxhash64("text")
    middle = F.greatest(F.lit(1), ((F.length("text") - SAMPLE_CHARS) / 2).cast("int"))
    pieces = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", F.substring("text", middle, F.lit(SAMPLE_CHARS)).alias("text"), order.alias("order"), (order < 0).alias("half"))
    draw = F.row_number().over(Window.partitionBy("lang", "half").orderBy("order"))
    rows = pieces.withColumn("draw", draw).filter(F.col("draw") <= TEXTS_PER_LANGUAGE // 2).select("lang", "text").collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    rows.sort(key=lambda r: (r.lang, r.text))
    return ByteNetwork(languages).fit([r.text.encode() for r in rows], np.array([languages.index(r.lang) for r in rows]))


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score, from 0 to 1, of every row of ``docs`` (doc_id, text).

    A text that is null or has no letter gets the language ``und`` and score
    0, and so does every text when there is no network. Repeated rows get the
    same answer. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = network.predict(batch["text"])
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()), batch["letters"]],
                                  ["doc_id", "lang_pred", "score", "letters"])

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if network is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, letters boolean")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def id_fold(folds: int) -> Column:
    """A fixed fold of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that has not seen one document in five."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    network = train_language_network(docs.filter(id_fold(5) != 0))
    return identify_languages(docs, network).select("doc_id", (id_fold(5) == 0).alias("held_out"), "lang_pred", "score")
