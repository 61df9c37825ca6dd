"""Cut stretches of words out of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import row_key
from salesmart.llm.sketch import count_keys


#: Rows that are cut together; their words are in memory twice.
CUT_ROWS = 1000


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(at, CUT_ROWS) for whole in batches for at in range(0, whole.num_rows, CUT_ROWS)):
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"]):
            # Without an argument, bytes are split at ASCII white space.
            words = (text.as_py() or b"").split()
            n_words.append(len(words))
            if spans.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, spans.values.field("start").to_numpy(), 1)
                np.add.at(edges, spans.values.field("stop").to_numpy(), -1)
                words = list(compress(words, np.cumsum(edges[:-1]) == 0))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        passed = [name for name in batch.schema.names if name not in ("text", "spans")]
        yield pa.record_batch([*(batch[name] for name in passed), *columns], [*passed, "n_words", "n_removed", "text"])


def _keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield batch["row"].to_numpy().view(np.uint64)


def _having(sketch: Broadcast, listed: bool, then: Callable = iter):
    """The rows whose key is in the sketch, or is not, handed on to ``then``."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return then(batch.filter(pa.array(sketch.value.frequent(next(_keys(batch))) == listed)) for batch in batches)
    return choose


def drop_words(docs: DataFrame, spans: DataFrame, *passed: str) -> DataFrame:
    """doc_id, n_words, n_removed and text of every document, without the words of its ``spans`` (start, stop), joined by one space.

    ``spans`` is a stored table with one row for each text that loses words,
    found by its ``row`` key. Only texts whose key seems to be there, by a
    sketch of all keys, are shuffled to meet their spans. ``passed`` names
    columns of ``spans`` that go on to the result.
    """
    texts = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row"), "text")
    sketch = count_keys(spans.select("row"), _keys, 1, 8 * spans.count(), depth=2)
    absent = texts.select("*", *[F.lit(None).cast(spans.schema[name].dataType).alias(name) for name in [*passed, "spans"]])
    given = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in absent.schema if f.name not in ("text", "spans"))
    result = f"{given}, n_words long, n_removed long, text string"
    met = texts.mapInArrow(_having(sketch, True), texts.schema).join(spans, "row", "left").select(*absent.columns)
    return met.mapInArrow(_cut, result).unionByName(absent.mapInArrow(_having(sketch, False, _cut), result)).drop("row")
