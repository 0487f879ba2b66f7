"""Benchmark passages inside training documents, by MinHash sketches and exact containment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import ROW, at_rest, number_rows, stored, without_rows


def shingles(text: str, width: int) -> Column:
    """Distinct hashes of a text's runs of ``width`` words; fewer words are one run.

    Words are runs of letters, marks and digits in lower case, so that line ends
    and punctuation around a passage do not matter.
    """
    words = f"filter(split(lower(coalesce({text}, '')), '[^\\\\p{{L}}\\\\p{{M}}\\\\p{{N}}]+'), w -> w <> '')"
    run = ", ".join(f"element_at(words, i + {k})" for k in range(width))
    return F.expr(f"""array_distinct(flatten(transform(array({words}), words -> CASE
        WHEN size(words) >= {width} THEN transform(sequence(1, size(words) - {width - 1}), i -> xxhash64({run}))
        WHEN size(words) > 0 THEN array(xxhash64(array_join(words, ' '))) ELSE array() END)))""")


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 5, containment: float = 0.8,
                       id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text: str = "text",
                       broadcast_limit: int = 5_000_000) -> DataFrame:
    """Pairs of documents and benchmark items of which the document holds ``containment`` or more.

    Items are parted by their number of shingles into powers of two. Each size has
    its own sketch length: the smallest hashes of an item, one more than a document
    may lack of the largest item of that size. A document that holds enough of an
    item therefore shares a sketch hash with it, however long the document is.
    Such candidates are verified by counting all the item's shingles in the document.
    Both steps send the benchmark's hashes to the documents, if there are no more than
    ``broadcast_limit`` of them, so that no text is shuffled.

    Returns the document's id, the item's id, ``shared``, ``item_shingles``,
    ``containment`` and the document's row number. Null or empty texts match nothing. An
    item shorter than ``width`` words matches only documents of just these words.
    Repeated rows are reported each.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("t"))
    items = items.select("item", F.monotonically_increasing_id().alias("item_row"), shingles("t", width).alias("item_hashes"))
    items = stored(items.where("size(item_hashes) > 0"), "benchmark-shingles")
    total = items.agg(F.sum(F.size("item_hashes"))).first()[0] or 0
    sent = F.broadcast if total <= broadcast_limit else lambda table: table
    limit = F.expr("pow(2, ceil(log2(size(item_hashes))))")
    sketch = F.slice(F.array_sort("item_hashes"), 1, (F.floor(limit * (1 - containment) + 1e-9) + 1).cast("int"))
    sketches = stored(items.select("item_row", F.explode(sketch).alias("hash")), "benchmark-sketches")
    numbered = number_rows(docs.select(id_column, text_column)).where(F.col(text_column).isNotNull())
    hashed = numbered.select(F.col(id_column).alias("__id"), ROW, F.explode(shingles(text_column, width)).alias("hash"))
    candidates = stored(hashed.join(sent(sketches), "hash").select(ROW, "item_row").distinct(), "candidates")
    found = items.join(candidates.select("item_row").distinct(), "item_row", "left_semi")
    shared = (hashed.join(sent(found.select("item_row", F.explode("item_hashes").alias("hash"))), "hash")
              .groupBy("__id", ROW, "item_row").agg(F.count("*").cast("int").alias("shared"))
              .join(candidates, [ROW, "item_row"], "left_semi"))
    sizes = items.select("item_row", "item", F.size("item_hashes").alias("item_shingles"))
    return (shared.join(sizes, "item_row").where(F.col("shared") >= containment * F.col("item_shingles") - 1e-9)
            .select(F.col("__id").alias(id_column), F.col("item").alias(item_column), "shared", "item_shingles",
                    (F.col("shared") / F.col("item_shingles")).alias("containment"), ROW))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    docs = at_rest(docs)
    return without_rows(docs, find_contamination(docs, benchmark, **options).select(ROW).distinct())
