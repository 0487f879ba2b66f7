"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.common import ROW, at_rest, number_rows, stored, without_rows


def open_index(spark: SparkSession, table: str, folder: str, id_type: str = "bigint", buckets: int = 64) -> None:
    """Create the digest index, or attach one that an earlier session wrote to ``folder``.

    Files are bucketed and sorted by digest, so that joins read the index in place.
    """
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table}
        (digest BINARY, keep_id {id_type}, keep_row BIGINT, group_size BIGINT, batch STRING)
        USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'""")


def deduplicate(docs: DataFrame, table: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Match documents with the index and among themselves, and add new texts to the index.

    Texts are equal when their bytes are; null counts as empty. Of equal new texts
    the row with the largest id stays (of rows that repeat an id, one). Texts
    that the index holds already are dropped in favour of the document recorded
    there, so a batch that is loaded again adds nothing.

    Returns one row per document: its id, ``keep_id``, ``group_size`` (copies in the
    batch that brought the text), ``kept``, ``text_sha256`` and the row's number.
    """
    spark, batch = docs.sparkSession, uuid.uuid4().hex
    new = stored(number_rows(docs.select(id_column, text_column)).select(
        F.col(id_column), ROW, F.unhex(F.sha2(F.coalesce(F.col(text_column).cast("string"), F.lit("")), 256))
        .alias("digest")), "text-digests")
    groups = new.groupBy("digest").agg(
        F.max(F.struct(F.col(id_column).alias("id"), F.xxhash64(ROW).alias("row"))).alias("keep"),
        F.count("*").alias("group_size"))
    fresh = groups.join(spark.table(table).select("digest").hint("merge"), "digest", "left_anti")
    (fresh.select("digest", "keep.id", "keep.row", "group_size", F.lit(batch))
     .write.insertInto(table))
    # Read as plain files here: a text that a large share of all rows repeats can then be split over tasks.
    location = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first().data_type
    index = spark.read.schema(spark.table(table).schema).parquet(location)
    return new.join(index, "digest").select(
        id_column, "keep_id", "group_size",
        ((F.col("batch") == batch) & (F.col("keep_row") == F.xxhash64(ROW))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), ROW)


def drop_copies(docs: DataFrame, table: str, **options) -> DataFrame:
    """The documents whose text is new, one of each, with all their columns."""
    docs = at_rest(docs)
    return without_rows(docs, deduplicate(docs, table, **options).where("NOT kept"))
