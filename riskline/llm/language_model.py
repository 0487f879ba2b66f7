"""Log-probabilities of texts under an n-gram model of the whole corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh64_intdigest

from riskline.llm.common import stored, text_slices

BEGIN, END = np.uint64(xxh64_intdigest(b" begin")), np.uint64(xxh64_intdigest(b" end"))
#: Characters of text whose n-grams are looked up together, and that a table of counts covers.
BLOCK, BUCKET = 8_000_000, 16_000_000


class Block:
    """The words of some texts by number, and from them their n-grams by hash."""

    def __init__(self, texts: Sequence[str]):
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        parts = []
        for text in texts:
            words = text.encode().lower().split()
            parts.append(np.fromiter(map(index.__getitem__, words), np.uint32, len(words)))
        self.words = np.fromiter(map(xxh64_intdigest, index), np.uint64, len(index))
        self.tokens = np.concatenate([*parts, np.zeros(0, np.uint32)])
        self.sizes = np.fromiter(map(len, parts), np.int64, len(parts))

    @classmethod
    def of(cls, words: bytes, tokens: bytes, sizes: bytes) -> Block:
        block = cls.__new__(cls)
        block.words, block.tokens = np.frombuffer(words, np.uint64), np.frombuffer(tokens, np.uint32)
        block.sizes = np.frombuffer(sizes, np.int64)
        return block

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``order``: the hash of the n-gram that ends at each token, and where there is one.

        Each text has a begin, its words and an end.
        """
        sizes = self.sizes + 2
        ends = np.cumsum(sizes)
        single = np.empty(int(sizes.sum()), np.uint64)
        inner = np.ones(len(single), bool)
        inner[ends - 1] = inner[ends - sizes] = False
        single[inner], single[ends - 1], single[ends - sizes] = self.words[self.tokens], END, BEGIN
        place = np.arange(len(single)) - np.repeat(ends - sizes, sizes)
        state = single
        for n in range(1, order + 1):
            if n > 1:
                longer = np.zeros_like(single)
                longer[1:] = (state[:-1] ^ np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) + single[1:]
                longer ^= longer >> np.uint64(31)
                state = longer * np.uint64(0xD6E8FEB86659FD93)
            yield state, place >= n - 1


def score_tokens(counts: Sequence[np.ndarray], tokens: int, types: int, weight: float) -> np.ndarray:
    """Log10 probability of each token, from the looked-up counts of the n-grams that end at it.

    Each length's share is smoothed with the probability under the next shorter
    context. ``counts[n]`` has the count of the (n+1)-gram that ends at each token, and
    that of the n-gram before it is the count of its context. All texts of a block
    are scored at once.
    """
    log_probability = np.log10((counts[0] + 0.1) / (tokens + 0.1 * (types + 1)))
    for shorter, own in zip(counts, counts[1:], strict=False):
        context = np.concatenate([[0], shorter[:-1]])
        seen = own > 0
        arc = np.log10((own + weight * 10**log_probability) / (context + weight))
        failure = np.where(context > 0, np.log10(weight / (context + weight)), 0)
        log_probability = np.where(seen, arc, failure + log_probability)
    return log_probability


def score_texts(docs: DataFrame, learn: Column, order: int = 2, weight: float = 2.0, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every whole text with an n-gram model of all documents that ``learn`` selects.

    Tokens are words parted by ASCII white space, with A-Z lowered, and one end per
    text. Probabilities of n-grams are smoothed with ``weight`` times those of the
    next shorter ones; single tokens have 0.1 added to their counts.

    The model is as large as the corpus, so it is never in one place: blocks of text
    send their distinct n-grams, by hash range, to tables that add up the counts, and
    get back the counts of just these. Each block is then scored on its own. Hashes
    have 64 bits. ``docs`` must be a stored table, as it is read once for counting and
    once for scoring.

    Returns one row per document: its id, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single tokens only) and ``score``, both
    log10. Null texts count as empty: just an end. A null ``learn`` counts as false.
    """
    spark = docs.sparkSession
    source = docs.select(id_column, F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
                         F.coalesce(learn, F.lit(False)).alias("learn"))
    chars = source.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(12, -(-chars // BUCKET))
    edges = np.array([i * 2**64 // buckets for i in range(1, buckets)], np.uint64)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, Block]]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in text_slices(texts, BLOCK):
                yield number, batch.slice(a, b - a), Block(texts[a:b])
                number += 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows, block in blocks(batches):
            learned = np.repeat(rows.column(2).to_numpy(zero_copy_only=False), block.sizes + 2)
            for n, (hashes, whole) in enumerate(block.grams(order)):
                keys, own = np.unique(hashes[whole], return_inverse=True)
                counts = np.bincount(own[learned[whole]], minlength=len(keys)).astype(np.uint32)
                cuts = np.searchsorted(keys, edges)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * buckets), pa.array([n] * buckets, pa.int32()),
                     pa.array(range(buckets), pa.int32()),
                     pa.array([k.tobytes() for k in np.split(keys, cuts)], pa.binary()),
                     pa.array([c.tobytes() for c in np.split(counts, cuts)], pa.binary())],
                    names=["block", "n", "bucket", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist()])
        distinct, own = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(own, counts, len(distinct)).astype(np.uint32)
        real = total[distinct != BEGIN]
        back = np.split(total[own], np.cumsum([len(k) for k in keys])[:-1])
        first = np.arange(len(keys)) == 0  # the table's own figures stand in one row
        return pa.table({"block": table.column("block"), "n": table.column("n"), "bucket": table.column("bucket"),
                         "counts": pa.array([c.tobytes() for c in back], pa.binary()),
                         "tokens": pa.array(first * int(real.sum(dtype=np.int64))), "types": pa.array(first * np.count_nonzero(real))})

    grams = source.mapInArrow(send, "block long, n int, bucket int, keys binary, counts binary")
    counted = stored(grams.groupBy("n", "bucket").applyInArrow(
        add_up, "block long, n int, bucket int, counts binary, tokens long, types long"), "ngram-counts")
    tokens, types = (x or 0 for x in counted.where("n = 0").agg(F.sum("tokens"), F.sum("types")).first())
    ids = T.StructField("ids", T.ArrayType(docs.schema[id_column].dataType))
    packed = T.StructType([*T.StructType.fromDDL("block long, words binary, tokens binary, sizes binary"), ids])
    arrow = to_arrow_schema(packed)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows, block in blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array([x], type=f.type) for x, f in zip(
                (number, block.words.tobytes(), block.tokens.tobytes(), block.sizes.tobytes(),
                 rows.column(0).to_pylist()), arrow, strict=True)], schema=arrow)

    result = T.StructType([docs.schema[id_column], *T.StructType.fromDDL(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double")])
    out = to_arrow_schema(result)

    def score(texts: pa.Table, own: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        block = Block.of(row["words"], row["tokens"], row["sizes"])
        parts = own.sort_by([("n", "ascending"), ("bucket", "ascending")])
        levels = np.array(parts.column("n").to_pylist())
        raw, counts = parts.column("counts").to_pylist(), []
        for n, (hashes, whole) in enumerate(block.grams(order)):
            keys, at = np.unique(hashes[whole], return_inverse=True)
            known = np.frombuffer(b"".join(raw[i] for i in np.flatnonzero(levels == n)), np.uint32)
            if len(known) != len(keys):
                raise ValueError("the documents changed between two reads; write them to a table first")
            counts.append(np.zeros(len(hashes)))
            counts[-1][whole] = known[at]
        sizes = block.sizes + 2
        real = np.ones(len(counts[0]), bool)
        real[np.cumsum(sizes) - sizes] = False  # a begin is a context, not a token
        add = lambda values: np.add.reduceat(np.where(real, values, 0), np.cumsum(sizes) - sizes)
        columns = (row["ids"], block.sizes + 1, add(counts[0] > 0), [tokens] * len(sizes),
                   add(score_tokens(counts[:1], tokens, types, weight)), add(score_tokens(counts, tokens, types, weight)))
        return pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    return (source.mapInArrow(pack, packed).groupBy("block").cogroup(counted.drop("tokens", "types").groupBy("block"))
            .applyInArrow(score, result))
