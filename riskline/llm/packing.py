"""Packing tokenized documents into training windows of near-equal length."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskline.llm.common import text_slices
from riskline.llm.tokens import default_tokenizer, encoder

PIECE = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
         "sequence_tokens long")


def difference(sizes: np.ndarray, parts: int) -> np.ndarray:
    """Deal sizes into parts of near-equal sums by multiway differencing (Karmarkar and Karp).

    Every size starts as a partial partition with one filled part. The two partial
    partitions with the widest spread are merged again and again, the fullest part
    of one with the emptiest of the other, so that their imbalances cancel out.
    Returns each size's part.
    """
    following = np.full(len(sizes), -1)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, first = np.zeros(parts, np.int64), np.full(parts, -1)
        sums[0], first[0] = size, i
        heap.append((-size if parts > 1 else 0, i, sums, first, first.copy()))
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, sums, first, last = heapq.heappop(heap)
        _, _, other, other_first, other_last = heapq.heappop(heap)
        sums, other_first, other_last = sums + other[::-1], other_first[::-1], other_last[::-1]
        linked = (first >= 0) & (other_first >= 0)
        following[last[linked]] = other_first[linked]
        first, last = np.where(first < 0, other_first, first), np.where(other_first < 0, last, other_last)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), serial, sums, first[order], last[order]))
        serial += 1
    out = np.zeros(len(sizes), np.int64)
    for part, at in enumerate(heap[0][3].tolist() if heap else []):
        while at >= 0:
            out[at] = part
            at = following[at]
    return out


def fill(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Windows for the given sizes: as few as their sum allows, one more whenever one overflows."""
    parts = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        own = difference(sizes, parts)
        if np.bincount(own, sizes).max() <= capacity:
            return own
        parts += 1


class Packer:
    """Packs the documents of one task, holding at most one group of pieces at a time."""

    def __init__(self, capacity: int, piece: int, windows: int, slack: float):
        self.capacity, self.piece = capacity, piece
        self.full = int(capacity * windows * (1 - slack))
        self.next_id = TaskContext.get().partitionId() << 33 if TaskContext.get() else 0
        self.waiting: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        """Whole windows of a long document leave at once; its rest waits in pieces."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield (doc_id, start, self.capacity, ids[start:start + self.capacity].tobytes(), len(ids),
                   self.next_id, 0, self.capacity)
            self.next_id += 1
        for start in range(whole, len(ids), self.piece):
            part = ids[start:start + self.piece]
            if self.tokens + len(part) > self.full:
                yield from self.flush()
            self.waiting.append((doc_id, start, len(part), part.tobytes(), len(ids)))
            self.tokens += len(part)

    def flush(self) -> Iterator[tuple]:
        if self.waiting:
            sizes = np.array([p[2] for p in self.waiting], np.int64)
            own = fill(sizes, self.capacity)
            totals, filled = np.bincount(own, sizes).astype(np.int64), np.zeros(own.max() + 1, np.int64)
            for piece, window in zip(self.waiting, own.tolist(), strict=True):
                yield (*piece, self.next_id + window, int(filled[window]), int(totals[window]))
                filled[window] += piece[2]
            self.next_id += len(totals)
        self.waiting, self.tokens = [], 0


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1,
                   piece: int = 256, windows: int = 64, slack: float = 0.004,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document's ids, closed by ``end_id``, into sequences of at most ``capacity``.

    A document fills whole sequences first; the rest is cut into pieces of up to
    ``piece`` ids, which are spread over about ``windows`` sequences at a time with
    near-equal sums. ``slack`` is the share left free for the remaining imbalance.

    Returns a row for each piece: the document's id, ``start`` (ids of the document
    before it), ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``sequence_tokens``. A null or
    empty text is one piece that holds only the end id. Repeated rows are packed
    each on their own. Each task packs what it reads, so nothing is shuffled and
    a task run again gives the same sequences.
    """
    path = tokenizer or default_tokenizer()
    schema = T.StructType([docs.schema[id_column], *T.StructType.fromDDL(PIECE)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, rows = Packer(capacity, piece, windows, slack), []

        def batch() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[] for _ in arrow]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

        for part in batches:
            texts = [t or "" for t in part.column(1).to_pylist()]
            doc_ids = part.column(0).to_pylist()
            for a, b in text_slices(texts):
                ids, sizes = encoder(path).gather(texts[a:b])
                ends = np.cumsum(sizes)
                for doc_id, start, end in zip(doc_ids[a:b], (ends - sizes).tolist(), ends.tolist(), strict=True):
                    rows += packer.add(doc_id, np.append(ids[start:end], end_id).astype("<u4"))
                yield batch()
                rows.clear()
        rows += packer.flush()
        yield batch()

    return docs.select(id_column, F.col(text_column).cast("string").alias("__text")).mapInArrow(run, schema)
