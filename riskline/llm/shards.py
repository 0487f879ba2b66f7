"""Token sequences in training order, as binary shards that are read sequentially."""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskline.llm.common import stored, text_slices
from riskline.llm.tokens import default_tokenizer, encoder


def permute(index: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """Each position's place in a keyed shuffle of ``range(size)``, computed on its own.

    A Feistel network permutes the smallest even-bit domain that holds ``size``;
    a value outside the range walks on through the network until it is inside.
    """
    half = np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.SeedSequence(key).generate_state(rounds, np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        return left << half | right

    out = network(np.asarray(index, np.uint64))
    while len(outside := np.flatnonzero(out >= np.uint64(size))):
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that every executor can reach, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def write_file(uri: str, name: str, data: bytes) -> None:
    """Write under another name and rename, so that readers and repeated tasks see whole files only."""
    files, folder = open_folder(uri)
    files.create_dir(folder, recursive=True)
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(data)
    files.move(part, f"{folder}/{name}")


def write_shards(docs: DataFrame, folder: str, key: int = 0, tokenizer: str | None = None,
                 length: int = 2048, end_id: int = 49407, per_shard: int = 2048, per_task: int = 8,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write all documents as fixed-length sequences in the order of training.

    The ids of a task's documents, each closed by ``end_id``, run on into sequences
    of ``length``; the last one is filled up with ``end_id``. A keyed permutation
    of all sequence numbers gives every sequence its slot. Shard ``k`` holds slots
    ``k * per_shard`` onwards, each at a fixed stride, as unsigned 16-bit ids (32-bit
    for larger vocabularies). A task writes up to ``per_task`` neighbouring shards, one
    after the other. ``folder`` must be new and shared by all executors.

    Returns the stored index: ``slot``, ``shard``, ``byte_offset``, ``n_tokens`` (without
    filling), ``ids_crc32`` and ``doc_ids``, the documents in the sequence. Null and
    empty texts give just their end id; an empty table gives no shard. Slots depend on
    the number of all sequences, so these are stored, compressed, before they get
    their slots: texts are read and tokenized once.
    """
    spark, path = docs.sparkSession, tokenizer or default_tokenizer()
    kind = np.dtype("<u2") if end_id < 65536 and path.endswith("_49k.json") else np.dtype("<u4")
    stride = length * kind.itemsize
    names = T.StructField("doc_ids", T.ArrayType(docs.schema[id_column].dataType))
    cut = T.StructType([*T.StructType.fromDDL("part int, number long, n_tokens long, ids_crc32 long, ids binary"), names])
    cut_arrow = to_arrow_schema(cut)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        done, rest, open_docs = 0, np.zeros(0, kind), []

        def emit(ids: np.ndarray, owners: list[tuple[int, object]], filled: int) -> pa.RecordBatch:
            """``owners``: where each document starts, in order."""
            nonlocal done
            n = len(ids) // length
            starts = np.array([s for s, _ in owners])
            first = np.searchsorted(starts, np.arange(n) * length, "right") - 1
            last = np.searchsorted(starts, np.arange(1, n + 1) * length, "left")
            own, rows = [o for _, o in owners], [ids[i * length:(i + 1) * length].tobytes() for i in range(n)]
            done += n
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip((
                [part] * n, range(done - n, done), [length] * (n - 1) + [length - filled] if n else [],
                map(zlib.crc32, rows), [pa.compress(x, "zstd", asbytes=True) for x in rows],
                [own[a:b] for a, b in zip(first, last, strict=True)]), cut_arrow, strict=True)], schema=cut_arrow)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in text_slices(texts):
                ids, counts = encoder(path).gather(texts[a:b])
                ids = np.insert(ids.astype(kind), np.cumsum(counts), end_id)
                starts = np.cumsum(counts + 1) - counts - 1 + len(rest)
                ids, owners = np.concatenate([rest, ids]), [*open_docs, *zip(starts.tolist(), doc_ids[a:b])]
                whole = len(ids) - len(ids) % length
                yield emit(ids[:whole], owners, 0)
                rest = ids[whole:]
                kept = next((i for i in range(len(owners) - 1, -1, -1) if owners[i][0] <= whole), 0)
                open_docs = [(max(0, s - whole), o) for s, o in owners[kept:]] if len(rest) else []
        if len(rest):
            missing = length - len(rest)
            yield emit(np.append(rest, np.full(missing, end_id, kind)), open_docs, missing)

    cuts = stored(docs.select(id_column, F.col(text_column).cast("string").alias("__text")).mapInArrow(sequences, cut),
                  "sequences")
    sizes = {r.part: r.n for r in cuts.groupBy("part").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    before = np.zeros(max(sizes, default=0) + 1, np.int64)
    for part, n in sizes.items():
        before[part] = n
    before = np.cumsum(before) - before
    placed = T.StructType([*T.StructType.fromDDL("task int, slot long"), *cut.fields[2:]])
    placed_arrow = to_arrow_schema(placed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permute(before[batch.column(0).to_numpy()] + batch.column(1).to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(
                (pa.array(slots // (per_shard * per_task)), pa.array(slots), *batch.columns[2:]), placed_arrow,
                strict=True)], schema=placed_arrow)

    index = T.StructType([*T.StructType.fromDDL("slot long, shard int, byte_offset long, n_tokens long, ids_crc32 long"), names])
    listed = to_arrow_schema(index)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task gets the sequences of its shards in slot order, and holds one shard at a time."""
        data, open_shard = [], None
        for batch in batches:
            slots = batch.column(1).to_numpy()
            shards = slots // per_shard
            for shard, ids in zip(shards.tolist(), batch.column(4), strict=True):
                if shard != open_shard and data:
                    write_file(f"{folder}/shards", f"{open_shard:08d}.bin", b"".join(data))
                    data = []
                open_shard = shard
                data.append(pa.decompress(ids.as_buffer(), stride, "zstd", asbytes=True))
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(
                (batch.column(1), pa.array(shards), pa.array(slots % per_shard * stride), *batch.columns[2:4],
                 batch.column(5)), listed, strict=True)], schema=listed)
        if data:
            write_file(f"{folder}/shards", f"{open_shard:08d}.bin", b"".join(data))

    tasks = max(1, -(-total // (per_shard * per_task)))
    (cuts.mapInArrow(place, placed).repartitionById(tasks, F.col("task")).sortWithinPartitions("slot")
     .mapInArrow(write, index).write.parquet(f"{folder}/index"))
    write_file(folder, "layout.json", json.dumps({
        "sequences": total, "length": length, "per_shard": per_shard, "dtype": kind.str, "key": key}).encode())
    return spark.read.schema(index).parquet(f"{folder}/index")


def read_sequences(folder: str, start: int = 0) -> Iterator[np.ndarray]:
    """All sequences from a slot onwards: a stopped training run goes on where it was."""
    files, path = open_folder(folder)
    with files.open_input_stream(f"{path}/layout.json") as file:
        layout = json.loads(file.read())
    stride = layout["length"] * np.dtype(layout["dtype"]).itemsize
    while start < layout["sequences"]:
        shard, at = divmod(start, layout["per_shard"])
        with files.open_input_file(f"{path}/shards/{shard:08d}.bin") as file:
            file.seek(at * stride)
            while data := file.read(stride):
                yield np.frombuffer(data, layout["dtype"])
                start += 1
