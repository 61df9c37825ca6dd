"""Count-min sketches over very many keys, built by Spark and small enough for every task.

Each task counts its own keys and writes the counts that are not 0, cut into
segments of cells. Segments are then merged, one at a time, and only one bit
remains of each cell: whether its count reaches the limit. A key never counts
less than it occurs, so no frequent key is missed; a rare one passes if all
its cells are shared with others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.textblocks import mix

#: Cells that are merged together, as a power of two.
SEGMENT_BITS = 18
#: Keys that a task holds before it counts them.
CHUNK = 1 << 21
#: Cells in a row of a sketch at most, as a power of two: 32 MB for each row.
MOST_BITS = 28

_SEED = np.uint64(0xD6E8FEB86659FD93)


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(keys + np.uint64(row + 1) * _SEED) >> np.uint64(64 - bits)).astype(np.uint32)


class Sketch:
    """Tells which keys occur at least as often as the limit, or seem to."""

    def __init__(self, rows: list[np.ndarray], bits: int):
        self.rows, self.bits = rows, bits

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for row, packed in enumerate(self.rows):
            cells = _cells(keys, row, self.bits)
            found &= (packed[cells >> np.uint32(3)] >> (7 - (cells & np.uint32(7))).astype(np.uint8)) & 1 == 1
        return found


def _counted(keys_of: Callable, bits: int, depth: int, limit: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segments(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
            for row in range(depth):
                cells, counts = np.unique(_cells(keys, row, bits), return_counts=True)
                counts = np.minimum(counts, limit).astype(np.uint8)
                names = cells >> np.uint32(SEGMENT_BITS)
                found, at = np.unique(names, return_index=True)
                packed = []
                for a, b in zip(at, [*at[1:], len(cells)]):
                    dense = np.zeros(1 << SEGMENT_BITS, np.uint8)
                    dense[cells[a:b] & np.uint32((1 << SEGMENT_BITS) - 1)] = counts[a:b]
                    packed.append(pa.compress(dense.tobytes(), "zstd", asbytes=True))
                yield pa.record_batch([pa.array(np.full(len(found), row, np.int32)), pa.array(found.astype(np.int32)),
                                       pa.array(packed, pa.binary())], ["row", "segment", "counts"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            for keys in keys_of(batch):
                waiting.append(keys)
                if sum(map(len, waiting)) >= CHUNK:
                    yield from segments(np.concatenate(waiting))
                    waiting = []
        if sum(map(len, waiting)):
            yield from segments(np.concatenate(waiting))
    return count


def _merged(limit: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits(name: tuple[int, int], total: np.ndarray) -> pa.RecordBatch:
            packed = pa.compress(np.packbits(total >= limit).tobytes(), "zstd", asbytes=True)
            return pa.record_batch([pa.array([name[0]], pa.int32()), pa.array([name[1]], pa.int32()), pa.array([packed], pa.binary())],
                                   ["row", "segment", "bits"])

        current, total = None, None
        for batch in batches:
            for row, segment, counts in zip(batch["row"].to_pylist(), batch["segment"].to_pylist(), batch["counts"]):
                if current != (row, segment):
                    if current is not None:
                        yield bits(current, total)
                    current, total = (row, segment), np.zeros(1 << SEGMENT_BITS, np.uint16)
                part = pa.decompress(counts.as_buffer(), 1 << SEGMENT_BITS, "zstd")
                total = np.minimum(total + np.frombuffer(part, np.uint8), limit).astype(np.uint16)
        if current is not None:
            yield bits(current, total)
    return merge


def count_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], limit: int, cells: float, depth: int = 1) -> Broadcast:
    """A sketch, sent to all executors, of the 64-bit keys that ``keys_of`` finds in batches of ``rows``.

    ``limit`` is 255 at most. A row of the sketch has about ``cells`` cells,
    but never more than 2^28. A corpus that outgrows them gets looser
    estimates: more keys pass, and none that should is lost. Once nothing reads
    the sketch any more, ``destroy()`` frees the memory that tasks hold it in.
    """
    bits = int(np.clip(np.ceil(np.log2(max(cells, 1))), SEGMENT_BITS, MOST_BITS))
    parts = rows.mapInArrow(_counted(keys_of, bits, depth, limit), "row int, segment int, counts binary")
    merged = parts.repartition("row", "segment").sortWithinPartitions("row", "segment").mapInArrow(
        _merged(limit), "row int, segment int, bits binary")
    sketch = [np.zeros((1 << bits) // 8, np.uint8) for _ in range(depth)]
    size = (1 << SEGMENT_BITS) // 8
    for r in merged.collect():
        sketch[r["row"]][r["segment"] * size:(r["segment"] + 1) * size] = np.frombuffer(pa.decompress(bytes(r["bits"]), size, "zstd"), np.uint8)
    return rows.sparkSession.sparkContext.broadcast(Sketch(sketch, bits))


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts together."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
