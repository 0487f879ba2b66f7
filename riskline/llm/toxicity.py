"""Toxic documents, by a linear classifier over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import ROW, bounded_sample, map_texts, number_rows, stored, text_slices

BITS = 20


def hashed_ngrams(texts: Sequence[str], lengths: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, every n-gram's hash of ``BITS`` bits and the text it is in.

    Texts are lowered, with white space as one space character each and a space at both ends.
    """
    padded = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes[(codes >= 9) & (codes <= 13)] = 32
    own = np.repeat(np.arange(len(texts), dtype=np.int32), [len(p) for p in padded])
    state = codes
    for n in range(2, max(lengths) + 1):
        state = state[:-1] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n in lengths:
            inside = own[:len(state)] == own[n - 1:]
            mixed = (state + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
            yield mixed[inside].astype(np.int64), own[:len(state)][inside]


class NgramFeatures:
    """Which of the model's n-grams each text contains."""

    def __init__(self, chosen: np.ndarray, lengths: Sequence[int]):
        self.lengths, self.size = lengths, len(chosen)
        self.place = np.full(1 << BITS, -1, np.int32)
        self.place[chosen] = np.arange(len(chosen))

    def find(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of text and feature, as two arrays."""
        pairs = [np.zeros(0, np.int64)]
        for hashes, own in hashed_ngrams(texts, self.lengths):
            place = self.place[hashes]
            hit = place >= 0
            pairs.append(own[hit].astype(np.int64) * self.size + place[hit])
        found = np.unique(np.concatenate(pairs))
        return np.divmod(found, max(self.size, 1))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    vector = np.random.default_rng(0).random(x.shape[1]).astype(np.float32)
    for _ in range(20):
        vector = x.T @ (x @ vector)
        norm = float(np.linalg.norm(vector)) or 1.0
        vector /= norm
    step = 1 / (norm / 4 + penalty)
    shrink = np.full(x.shape[1], penalty, np.float32)
    shrink[-1] = 0
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - step * (x.T @ (p - y).astype(np.float32) + shrink * ahead)
        ahead, weights = new + k / (k + 3) * (new - weights), new
    return weights[:-1], float(weights[-1])


def training_texts(docs: DataFrame, labels: DataFrame, learn: Column | None, label: str, sample: int,
                   id_column: str, text_column: str) -> DataFrame:
    """The texts ``t`` and labels ``y`` to learn from: all labelled documents, or about ``sample`` of them.

    Ids are matched without their texts. Only the picked rows' numbers, which
    ``sample`` bounds, are then sent to the texts, so that no text is shuffled.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(id_column).alias("__id")).agg(
        F.max(label).cast("long").alias("y"))
    own = number_rows(docs.select(id_column, text_column))
    named = (own if learn is None else own.where(learn)).select(F.col(id_column).alias("__id"), ROW)
    labelled = stored(named.join(known, "__id").select(ROW, "y"), "labelled-rows")
    picked = bounded_sample(labelled, sample)
    return stored(own.join(F.broadcast(picked), ROW).select("y", F.col(text_column).alias("t")), "training-texts")


def train(labelled: DataFrame, lengths: Sequence[int], features: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The chosen n-grams, their weights and the intercept, from texts ``t`` and labels ``y``.

    Counts the documents of each label that contain each n-gram; keeps the
    ``features`` n-grams whose shares differ most for their spread; scales each by
    its naive Bayes log-count ratio; and fits the weights.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            labels, texts = batch.column(0).to_numpy(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in text_slices(texts, 500_000):
                found = np.unique(np.concatenate([own.astype(np.int64) << BITS | h
                                                  for h, own in hashed_ngrams(texts[a:b], lengths)]))
                for y in (0, 1):
                    mine = found[labels[a:b][found >> BITS] == y] & (1 << BITS) - 1
                    counts[y] += np.bincount(mine, minlength=1 << BITS)
        at = np.flatnonzero(counts.any(axis=0))
        for part in np.array_split(at, len(at) // 50_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0, part]), pa.array(counts[1, part])],
                                             names=["gram", "n0", "n1"])

    totals = {r.y: r.n for r in labelled.groupBy("y").agg(F.count("*").alias("n")).collect()}
    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    if not n0 or not n1:
        return np.zeros(0, np.int64), np.zeros(0, np.float32), 30.0 if n1 else -30.0
    grams = (labelled.select("y", "t").mapInArrow(count, "gram long, n0 long, n1 long")
             .groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))
    spread = F.sqrt((F.col("n0") + F.col("n1") + 1) / (n0 + n1) * (1 / n0 + 1 / n1))
    best = grams.orderBy(F.desc(F.abs(F.col("n1") / n1 - F.col("n0") / n0) / spread), "gram").limit(features).collect()
    chosen, own0, own1 = (np.array([r[i] for r in best], np.int64) for i in range(3))
    ratio = np.log((own1 + 1) / (n1 + 2)) - np.log((own0 + 1) / (n0 + 2))

    def contained(texts: list[str]) -> list:
        row, feature = NgramFeatures(chosen, lengths).find(texts)
        return [np.split(feature, np.searchsorted(row, np.arange(1, len(texts))))]

    rows = map_texts(labelled, ["y"], "t", "found array<int>", contained).toArrow()
    x, found = np.zeros((len(rows), len(chosen)), np.float32), rows.column("found").combine_chunks()
    sizes = np.diff(found.offsets.to_numpy())
    at = found.flatten().to_numpy(), np.repeat(np.arange(len(rows)), sizes)
    x[at[1], at[0]] = ratio[at[0]]
    weights, intercept = fit_logistic(x, rows.column("y").to_numpy())
    return chosen, (weights * ratio).astype(np.float32), intercept


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, label: str = "toxic",
                   threshold: float = 0.3, lengths: Sequence[int] = (3, 4, 5), features: int = 1000,
                   sample: int = 20_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text for toxicity with a classifier trained on the labelled documents.

    ``labels`` holds the id and a 0/1 ``label``; nulls are left out, and a document
    labelled twice counts by its higher label. ``learn`` limits which documents are
    learned from; of more than ``sample`` labelled ones, about that many are picked by
    a hash. Only the text decides a score. Returns one row per document: its
    id, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` up). Null texts
    count as empty and get the score of a text without any sign.
    """
    chosen, weights, intercept = train(
        training_texts(docs, labels, learn, label, sample, id_column, text_column), lengths, features)

    def score(texts: list[str]) -> list[np.ndarray]:
        row, feature = NgramFeatures(chosen, lengths).find(texts)
        total = np.bincount(row, weights[feature], len(texts)) + intercept
        return [1 / (1 + np.exp(-np.clip(total, -30, 30)))]

    scored = map_texts(docs, [id_column], text_column, "score double", score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
