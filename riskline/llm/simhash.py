"""Near duplicates by SimHash fingerprints, found through tables of fingerprint halves."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskline.llm.common import ROW, at_rest, map_texts, number_rows, stored, without_rows
from riskline.llm.components import connected_components

HALF = 32


def fingerprint(text: str, width: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles.

    Words are parted by ASCII white space, with A-Z lowered. Repeated shingles
    count each time. Fewer words than ``width`` make one shingle; none give zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
                if len(words) >= width else [b" ".join(words)])
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        some = hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def halves(fp: str = "fp") -> Column:
    """A fingerprint's two halves with their position."""
    low, high = f"{fp} & 4294967295", f"shiftrightunsigned({fp}, {HALF})"
    return F.expr(f"inline(array(struct(0 AS side, {low} AS half), struct(1 AS side, {high} AS half)))")


def near_links(fingerprints: DataFrame, distance: int = 3, dense: int = 2000) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` within 2 or 3 differing bits.

    Of 3 differing bits at most one lies in one of the two halves. So each half is
    looked up in a table of halves as it is and with each single bit set; a bit
    that must be cleared is found from the other side. Every match is then
    verified over all 64 bits.

    Where more than ``dense`` fingerprints share a half, matching each with all
    would grow with the square of the group. These fingerprints are linked through
    the points around them instead: two lie within 3 bits exactly if some point is
    within 1 bit of one and 2 bits of the other. That takes 2,081 rows for each
    fingerprint, however large the group is, and links each to a near one, so
    that groups stay connected as they are.
    """
    if distance not in (2, 3):
        raise ValueError("two halves with single flipped bits find distances of 2 or 3")
    table = fingerprints.select("fp", halves())
    crowded = table.groupBy("side", "half").count().where(F.col("count") > dense).select("side", "half")
    crowded = crowded.checkpoint()
    probes = table.select("fp", "side", F.explode(F.expr(
        f"concat(array(half), transform(filter(sequence(0, {HALF - 1}), i -> (half & shiftleft(1L, i)) = 0), "
        "i -> half | shiftleft(1L, i)))")).alias("probe"), "half")
    links, has_crowds = None, not crowded.isEmpty()
    if has_crowds:
        touching = probes.join(crowded.withColumnRenamed("half", "probe"), ["side", "probe"], "left_semi")
        members = table.join(crowded, ["side", "half"], "left_semi")
        links = point_links(members.select("fp").unionByName(touching.select("fp")).distinct(), distance)
        table = table.join(crowded, ["side", "half"], "left_anti")
    other = table.select(F.col("fp").alias("other"), "side", F.col("half").alias("probe"))
    found = (probes.join(other, ["side", "probe"])
             .where((F.col("half") != F.col("probe")) | (F.col("fp") < F.col("other")))
             .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= distance)
             .select(F.col("fp").alias("a"), F.col("other").alias("b")))
    return found.unionByName(links) if links is not None else found


def point_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints that share a nearby point: each to the smallest one next to that point."""
    flips = ("concat(array(0L), flatten(transform(sequence(0, 63), i -> transform(sequence(i, 63), "
             "j -> shiftleft(1L, i) | shiftleft(1L, j)))))")
    points = (fingerprints.select("fp", F.explode(F.expr(flips)).alias("flip"))
              .select("fp", F.bit_count("flip").alias("bits"), F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
              .where(F.col("bits") <= distance - 1))
    hubs = points.where("bits <= 1").groupBy("point").agg(F.min("fp").alias("hub"))
    return points.join(hubs, "point").where("fp <> hub").select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, dense: int = 2000,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``distance`` or fewer differing bits.

    Returns one row per document: its id, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id reachable), ``component_size``, ``kept`` (true
    for one row of each group, that of the smallest id) and the row's number
    among the input's rows. Null texts count as empty; all texts without words
    share fingerprint zero and are linked like others. Rows without an id are
    grouped too and stay only if no row of the group has one.
    """
    numbered = number_rows(docs.select(id_column, text_column))
    prints = stored(map_texts(numbered, [id_column, ROW], text_column, "fp long",
                              lambda texts: [[fingerprint(t, width) for t in texts]]), "fingerprints")
    order = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.col(ROW).alias("row"))
    distinct = stored(prints.groupBy("fp").agg(F.min(order).alias("first"), F.count("*").alias("n")), "distinct-prints")
    roots = connected_components(near_links(distinct.select("fp"), distance, dense))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("keep"), F.sum("n").alias("component_size"))
    labels = rooted.select("fp", "root").join(groups, "root").select("fp", "keep", "component_size")
    return prints.join(labels, "fp").select(
        id_column, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("keep.id").alias("component_id"), "component_size", (F.col("keep.row") == F.col(ROW)).alias("kept"), ROW)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: one row of each group stays, with all its columns."""
    docs = at_rest(docs)
    return without_rows(docs, near_duplicates(docs, **options).where("NOT kept"))
