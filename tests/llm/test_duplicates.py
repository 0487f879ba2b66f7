"""Exact copies, near copies, benchmark passages and components against brute force."""

import random
import re

from pyspark.sql import functions as F

from riskline.llm.common import ROW, number_rows
from riskline.llm.components import connected_components
from riskline.llm.contamination import drop_contaminated, find_contamination
from riskline.llm.exact_dedup import deduplicate, drop_copies, open_index
from riskline.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links
from tests.llm.conftest import sentence


def groups(nodes, edges):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components(spark):
    rng = random.Random(2)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)] + [(500, i) for i in range(501, 560)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [e for e in edges if e[0] != e[1]]
    assert got == groups({n for e in real for n in e}, real)


def test_links_keep_groups_whole_in_crowded_tables_too(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:20]:
        prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(12)}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3]
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    for dense in (2000, 3):
        links = [(r.a, r.b) for r in near_links(frame, dense=dense).collect()]
        assert all(((a ^ b) % 2**64).bit_count() <= 3 for a, b in links)
        assert groups(signed, links) == groups(signed, near)


def test_near_duplicates_of_all_rows(docs, nothing, rows):
    got = near_duplicates(docs).collect()
    prints = [fingerprint(t or "", 3) for _, t in rows]
    near = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and ((a ^ b) % 2**64).bit_count() <= 3]
    root = groups(range(len(rows)), near)
    ids = {r: min((rows[i][0] for i in root if root[i] == r and rows[i][0] is not None), default=None) for r in root.values()}
    wanted = sorted((i or 0, f"{p % 2**64:016x}", ids[root[k]] or 0) for k, ((i, _), p) in enumerate(zip(rows, prints, strict=True)))
    assert sorted((r.doc_id or 0, r.fingerprint, r.component_id or 0) for r in got) == wanted
    assert sum(r.kept for r in got) == len(set(root.values()))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root.values()))
    assert near_duplicates(nothing).count() == 0


def test_one_row_of_equal_texts_stays_and_known_texts_go(spark, docs, nothing, rows, scratch):
    open_index(spark, "test_digests", scratch + "/index", buckets=4)
    got = deduplicate(docs, "test_digests").collect()
    same = {}
    for i, t in rows:
        same.setdefault(t or "", []).append(i)
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(same)
    wanted = sorted((i or 0, max((x for x in same[t or ""] if x is not None), default=0), len(same[t or ""])) for i, t in rows)
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in got) == wanted
    more = docs.limit(3).union(docs.limit(1).withColumn("text", F.col("lang")))
    assert drop_copies(more, "test_digests").count() == 1 and drop_copies(more, "test_digests").count() == 0
    assert deduplicate(nothing, "test_digests").count() == 0


def test_benchmark_passages(spark, docs, nothing):
    items = [(1, sentence(50, 30)), (2, sentence(51, 12)), (3, None), (4, "x"), (5, ""), (5, sentence(52, 80))]
    benchmark = spark.createDataFrame([(i, t, "own") for i, t in items], "item_id long, text string, doc_id string")
    words = items[5][1].split()
    made = [(100, f"{sentence(60, 5000)}.{items[0][1].upper()}, {sentence(61, 3000)}"), (101, " ".join(words[:69])),
            (102, " ".join(words[:40])), (103, items[1][1].replace(" ", "\n") + "!")]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    found = find_contamination(more, benchmark)
    runs = lambda t: (lambda w: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())(re.findall(r"[^\W_]+", (t or "").lower()))
    wanted = sorted((d.doc_id or 0, i) for d in more.collect() for i, t in items
                    if runs(t) and len(runs(t) & runs(d.text)) >= 0.8 * len(runs(t)))
    assert sorted((r.doc_id or 0, r.item_id) for r in found.collect()) == wanted == [(9, 4), (100, 1), (101, 5), (103, 2)]
    assert ROW not in drop_contaminated(docs, benchmark).columns and drop_contaminated(more, benchmark).count() == more.count() - 4
    assert find_contamination(nothing, benchmark).count() == find_contamination(docs, benchmark.limit(0)).count() == 0


def test_rows_keep_their_numbers_when_files_are_split_anew(spark, scratch):
    texts = [(i, sentence(i % 30, 40)) for i in range(60)]
    spark.createDataFrame(texts, "doc_id long, text string").repartition(12).write.parquet(scratch + "/docs")
    docs = spark.read.parquet(scratch + "/docs")
    numbers = lambda: {r.doc_id: r[ROW] for r in number_rows(docs).select("doc_id", ROW).collect()}
    open_index(spark, "split_digests", scratch + "/index", buckets=4)
    before, kept = numbers(), [drop_copies(docs, "split_digests"), drop_near_duplicates(docs)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        assert numbers() == before and len(set(before.values())) == len(texts)
        for left in kept:
            assert sorted(r.text for r in left.collect()) == sorted({t for _, t in texts})
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rows_that_no_file_holds_are_numbered_once(spark):
    texts = spark.createDataFrame([(i, sentence(i % 5, 40)) for i in range(20)], "doc_id long, text string")
    assert drop_near_duplicates(texts.union(texts).orderBy(F.rand())).select("text").distinct().count() == 5
