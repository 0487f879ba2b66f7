"""Periodic runs and fill-in-the-middle texts against plain versions."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskline.llm import fill_in_middle as fim
from riskline.llm import periodic_runs


def plain_runs(words, least_length):
    """Every run, by comparing all words at all distances."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(least_length, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted(((*place, period) for place, period in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words, found):
    repeated = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeated)


def random_text(rng):
    words = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randrange(60))
    words += rng.choices("abcd", k=rng.randint(1, 25)) * rng.randint(1, 6) + words[:rng.randrange(10)]
    return " ".join(words * rng.choice([1, 1, 2, 3]))


def check_runs(texts, least_length):
    sizes, runs, left = periodic_runs.runs_of_texts(texts, least_length)
    for text, size, own, rest in zip(texts, sizes, runs, left, strict=True):
        words = text.split()
        wanted = plain_runs(words, least_length)
        assert size == len(words)
        assert [(r["start"], r["length"], r["period"]) for r in own] == wanted
        assert rest == collapsed(words, wanted)


@pytest.mark.parametrize("least_length", [4, 7, 12])
def test_runs_equal_those_of_all_comparisons(least_length):
    rng = random.Random(least_length)
    for _ in range(40):
        check_runs([random_text(rng) for _ in range(rng.randint(1, 12))], least_length)


def test_runs_of_a_text_that_misleads_simple_hashes():
    # The Thue-Morse sequence: unequal halves that hashes modulo a power of two take for equal.
    words = [bin(i).count("1") % 2 for i in range(2**12)]
    check_runs([" ".join(map("ab".__getitem__, words)), " ".join(map("ba".__getitem__, words)) + " x"], 5)


def test_stretches_are_cut_where_words_differ():
    ids = np.array([1, 2, 1, 2, 1, 3, 1, 3, 1, 3])
    start, end, period = periodic_runs.exact(ids, *map(np.array, ([0], [10], [2])))
    assert list(zip(start.tolist(), end.tolist(), period.tolist(), strict=True)) == [(0, 5, 2), (4, 10, 2)]


def test_runs_of_all_rows(docs, nothing, rows):
    got = periodic_runs.find_runs(docs).collect()
    key = repr
    assert sorted([(r.doc_id, r.words, r.collapsed) for r in got], key=key) == sorted(
        [(i, len(w := re.findall(r"[^\x20\x09-\x0d]+", t or "")), " ".join(w)) for i, t in rows], key=key)
    assert periodic_runs.find_runs(nothing).count() == 0


def test_a_long_repeating_text_has_one_run():
    (size,), (own,), (rest,) = periodic_runs.runs_of_texts(["over and " * 50_000 + "out"], 12)
    assert (size, own, rest) == (100_001, [{"start": 0, "length": 100_000, "period": 2}], "over and out")


def plain_rearranged(text, form, one, other):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    low, high = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if form == "plain":
        return len(units), None, None, text
    new = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), len(prefix), len(middle), new


@pytest.mark.parametrize("part", [1_000_000, 7])
def test_rearranged_texts_equal_those_cut_unit_by_unit(monkeypatch, part):
    monkeypatch.setattr(fim, "parts", lambda text, cut=fim.parts: cut(text, part))
    rng = random.Random(part)
    texts = ["".join(rng.choices("abZ é日\n\0<P>😀1", k=rng.randrange(60))) for _ in range(400)]
    form = rng.choices(["plain", "psm", "spm"], k=len(texts))
    one, other = ([rng.randrange(2**32) for _ in texts] for _ in range(2))
    n, _, prefix, middle, new = fim.rearrange(pa.array(texts).cast(pa.binary()), *map(pa.array, (form, one, other)))
    assert list(zip(*(c.to_pylist() for c in (n, prefix, middle, new.cast(pa.string()))), strict=True)) == list(
        map(plain_rearranged, texts, form, one, other))


def test_every_rearranged_row_can_be_restored(spark, docs, nothing, rows):
    more = spark.createDataFrame([(i, t) for i, t in enumerate(["<S> is a mark", "a<", "<S", ">", "<<P", "M>a b"] * 30)],
                                 "doc_id long, text string")
    for table, wanted in ((docs, rows), (more, [tuple(r) for r in more.collect()])):
        got = fim.fill_in_middle(table, plain_percent=0, spm_percent=50)
        back = got.select("doc_id", fim.restored(F.col("text"), F.col("form")), "form").collect()
        assert sorted([(i, t) for i, t, _ in back], key=repr) == sorted([(i, t or "") for i, t in wanted], key=repr)
        assert all(form == "plain" for _, text, form in back if not text or "<S>" in text)
        assert {"psm", "spm"} <= {form for *_, form in back}
    assert fim.fill_in_middle(nothing).count() == 0
