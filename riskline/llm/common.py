"""Helpers that the corpus operators share."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskline.session import scratch_path

ROW = "__row"

_held: dict[tuple, object] = {}


def held_in_worker(make: Callable) -> Callable:
    """Keep what ``make`` returns for its arguments, as the only such object of this process.

    Python workers live on between stages. What one operator remembers of the
    words it met is dropped here when another operator's memory is needed, so
    that the memories of a chain of operators do not add up.
    """
    @wraps(make)
    def get(*arguments):
        key = (make.__module__, make.__qualname__, *arguments)
        if key not in _held:
            _held.clear()
            gc.collect()
            _held[key] = make(*arguments)
        return _held[key]
    return get


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """True for documents whose hashed id falls in the fold kept from training; false without an id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def text_slices(texts: Sequence[str], max_chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Split positions so that a slice holds about ``max_chars`` characters, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_texts(docs: DataFrame, keep: Sequence[str], text: str, added: str,
              function: Callable[[list[str]], Sequence], max_chars: int = 2_000_000) -> DataFrame:
    """Add columns computed from whole texts, a batch at a time.

    ``function`` gets a list of texts (null as empty) and returns one array per
    column of the DDL string ``added``. Only the ``keep`` columns pass through.
    """
    fields = [docs.schema[name] for name in keep] + list(T.StructType.fromDDL(added))
    schema = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value or "" for value in batch.column(len(keep)).to_pylist()]
            parts = [function(texts[a:b]) for a, b in text_slices(texts, max_chars)]
            columns = list(batch.columns[:len(keep)])
            for i, field in enumerate(arrow):
                if i >= len(keep):
                    columns.append(pa.concat_arrays(
                        [pa.array(part[i - len(keep)], type=field.type) for part in parts]
                        or [pa.array([], type=field.type)]))
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    source = docs.select(*[F.col(name).alias(f"k{i}") for i, name in enumerate(keep)],
                         F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, schema).toDF(*[f.name for f in fields])


def at_rest(docs: DataFrame) -> DataFrame:
    """The same rows as a selection from Parquet files; anything else is written first.

    Only such rows are the same ones, each at its own place, whenever they are read.
    """
    plan = docs._jdf.queryExecution().analyzed()
    plain = plan.deterministic()
    while plain and not plan.children().isEmpty():
        plain = plan.getClass().getSimpleName() in ("Project", "Filter", "SubqueryAlias", "View")
        plan = plan.children().head()
    try:
        if plain:
            docs.select(docs.metadataColumn("_metadata")["row_index"])
            return docs
    except AnalysisException:  # not read from Parquet files
        pass
    return stored(docs, "documents")


def number_rows(docs: DataFrame) -> DataFrame:
    """Give every row its own number, so that repeated ids and repeated rows stay apart.

    The number is a pair: a hash of the row's file and its place in there. It does not
    depend on how Spark splits the files, so every read gives the same numbers.
    Whoever numbers a table more than once passes it through ``at_rest`` before.
    """
    place = (docs := at_rest(docs)).metadataColumn("_metadata")
    return docs.withColumn(ROW, F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("index")))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row number is not among ``dropped``; all columns stay as they are.

    ``docs`` must be the table ``at_rest`` from which the dropped rows got their numbers.
    The numbers are written first: Spark then knows how many there are, and sends
    them to the documents only if they are few.
    """
    numbered = number_rows(docs)
    return numbered.join(stored(dropped.select(ROW), "dropped-rows"), ROW, "left_anti").select(*docs.columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what led to them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_with_each(numbered: DataFrame, column: str, rows: int, least: int) -> DataFrame:
    """About ``rows`` rows, picked by a hash of their number, but about ``least`` or all of each value of ``column``."""
    counts = {r[0]: r[1] for r in numbered.groupBy(column).count().collect()}
    if not counts:
        return numbered.where(F.lit(False))
    total, limits = sum(counts.values()), []
    for value, n in counts.items():
        part = 1 if n <= least else min(1, max(rows / total, least / n))
        limits += [F.lit(value), F.lit(int(part * 2**64) - 2**63 - 1)]
    return numbered.where(F.xxhash64(ROW) <= F.create_map(*limits)[F.col(column)])


def bounded_sample(numbered: DataFrame, rows: int) -> DataFrame:
    """About the given number of rows, or all if there are fewer, picked by a hash of their number.

    Only hashes are compared to find the limit; the rows' texts move once, if at all.
    """
    pick = F.xxhash64(ROW)
    last = numbered.select(pick.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return numbered.where(pick <= last if last is not None else F.lit(False))
