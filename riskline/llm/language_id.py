"""Languages of the words of a text, by a linear-chain conditional random field."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from itertools import islice
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import held_in_worker, map_texts, number_rows, sample_with_each
from riskline.llm.tokens import take_ranges

BITS = 17
LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Lower-cased words that hold a letter; the pattern alone also takes numbers like ½ and Ⅳ."""
    words = LETTERS.findall(text.lower())
    return words if text.isascii() else [w for w in words if w.isalpha() or any(map(str.isalpha, w))]


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself, its affixes of up to 4 letters and its trigrams."""
    marked = f"^{word}$"
    parts = {f"w{word}"} | {f"p{word[:n]}" for n in (1, 2, 3, 4)} | {f"s{word[-n:]}" for n in (1, 2, 3, 4)}
    parts |= {marked[i:i + 3] for i in range(len(marked) - 2)}
    return [crc32(p.encode("utf-8", "surrogatepass")) >> 32 - BITS for p in parts]


def flat_features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words' features in a row, and the word of each."""
    own = [word_features(w) for w in words]
    sizes = np.fromiter(map(len, own), np.int64, len(own))
    return np.fromiter((f for fs in own for f in fs), np.int64, int(sizes.sum())), np.repeat(np.arange(len(own)), sizes)


def switch_of(transitions: np.ndarray) -> np.ndarray:
    return np.exp(transitions - transitions.max())


class WordScores:
    """Emission scores of the words that a worker has met."""

    def __init__(self, languages: int):
        self.index: defaultdict[str, int] = defaultdict()
        self.clear(languages)

    def clear(self, languages: int) -> None:
        self.index.default_factory = None  # it refers to its own table, which would keep that in memory
        self.index = defaultdict()
        self.index.default_factory = self.index.__len__
        self.emissions = np.zeros((0, languages), np.float32)


@held_in_worker
def word_scores(model: str, languages: int) -> WordScores:
    """The memory for one model; a worker that turns to another model drops the former one's."""
    return WordScores(languages)


class Tagger:
    """The field's weights: one per feature and language, and one per pair of neighbouring languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((1 << BITS, len(languages)), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)), np.float32)
        self.key = uuid.uuid4().hex

    def __getstate__(self) -> dict:
        used = np.flatnonzero(self.weights.any(axis=1))
        return {"languages": self.languages, "key": self.key, "used": used, "weights": self.weights[used], "transitions": self.transitions}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["languages"])
        self.key = state["key"]
        self.weights[state["used"]], self.transitions = state["weights"], state["transitions"]

    def emit(self, features: np.ndarray, own: np.ndarray, words: int) -> np.ndarray:
        return np.stack([np.bincount(own, self.weights[features, k], words) for k in range(len(self.languages))],
                        axis=1).astype(np.float32)

    def look_up(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Emission scores of all words in a row, and the number of words of each text."""
        memory = word_scores(self.key, len(self.languages))
        if len(memory.index) > 500_000:
            memory.clear(len(self.languages))
        known, words, counts = len(memory.index), [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = words_of(text)
            counts[i] = len(own)
            words += own
        at = np.fromiter(map(memory.index.__getitem__, words), np.int64, len(words))
        if new := list(islice(reversed(memory.index), len(memory.index) - known))[::-1]:
            memory.emissions = np.concatenate([memory.emissions, self.emit(*flat_features(new), len(new))])
        return memory.emissions[at], counts

    def messages(self, emissions: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word and language: the evidence of the word itself, up to it, and after it.

        All texts advance together, one word at a time, longest first.
        """
        order = np.argsort(-counts, kind="stable")
        starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
        steps = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(steps), "left")
        here = np.exp(emissions - emissions.max(axis=1, keepdims=True)) + np.float32(1e-12)
        switch = switch_of(self.transitions)
        before, after = np.empty_like(here), np.ones_like(here)
        for t in range(steps):
            at = starts[:active[t]] + t
            message = here[at] if t == 0 else before[at - 1] @ switch * here[at]
            before[at] = message / message.sum(axis=1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            at = starts[:active[t + 1]] + t
            message = here[at + 1] * after[at + 1] @ switch.T
            after[at] = message / message.sum(axis=1, keepdims=True)
        return here, before, after

    def marginals(self, emissions: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each word's probabilities of the languages given its whole text, by forward-backward."""
        _, before, after = self.messages(emissions, counts)
        found = before * after
        return found / found.sum(axis=1, keepdims=True)

    def fit(self, texts: Sequence[str], labels: np.ndarray, steps: int = 40, run: int = 30, chain: int = 120) -> None:
        """Learn from texts of known language.

        Runs of words from all texts are shuffled into code-switched chains, so
        that the field learns how often neighbouring words change the language. Each
        step goes through the chains in parts, so that many languages fit in memory.
        """
        words = [words_of(t) for t in texts]
        index: defaultdict[str, int] = defaultdict()
        index.default_factory = index.__len__
        flat = np.fromiter((index[w] for own in words for w in own), np.int64)
        truth = np.repeat(labels, [len(own) for own in words])
        starts = np.arange(0, len(flat), run)
        np.random.default_rng(0).shuffle(starts)
        order = take_ranges(np.arange(len(flat)), starts, np.minimum(run, len(flat) - starts))
        flat, truth = flat[order], truth[order]
        counts = np.full(-(-len(flat) // chain), chain)
        counts[-1:] = len(flat) - chain * (len(counts) - 1)
        features, own = flat_features(list(index))
        size, n = len(self.languages), max(len(flat), 1)
        block = max(1, 8_000_000 // (chain * max(size, 1)))
        moments = [np.zeros_like(self.weights), np.zeros_like(self.transitions)]
        for _ in range(steps if len(flat) else 0):
            emissions, switch = self.emit(features, own, len(index)), switch_of(self.transitions)
            by_word, pairs = np.zeros((len(index), size)), np.zeros((size, size))
            for c in range(0, len(counts), block):
                words_here = flat[c * chain:(c + block) * chain]
                gold = np.eye(size, dtype=np.float32)[truth[c * chain:(c + block) * chain]]
                here, before, after = self.messages(emissions[words_here], counts[c:c + block])
                found = before * after
                wrong = gold - found / found.sum(axis=1, keepdims=True)
                for k in range(size):
                    by_word[:, k] += np.bincount(words_here, wrong[:, k], len(index))
                later = np.flatnonzero(np.arange(len(words_here)) % chain)
                left, right = before[later - 1], (here * after)[later]
                left = left / ((left @ switch) * right).sum(axis=1, keepdims=True)
                pairs += gold[later - 1].T @ gold[later] - switch * (left.T @ right)
            slope = np.stack([np.bincount(features, by_word[own, k], 1 << BITS) for k in range(size)], axis=1) / n
            pairs /= n
            for own_weights, gradient, moment in zip((self.weights, self.transitions), (slope, pairs), moments, strict=True):
                moment += gradient**2
                own_weights += 0.3 * gradient / (np.sqrt(moment) + 1e-6)


def identify_languages(docs: DataFrame, learn: Column | None = None, sample: int = 600, id_column: str = "doc_id",
                       text_column: str = "text", language_column: str = "lang", least: int = 60) -> DataFrame:
    """Label the words of every whole text and return each text's main language.

    Knows every language of the documents that ``learn`` allows. Learns from about
    ``sample`` of these documents, as languages are spread among them, but from about
    ``least`` of each language, or all if there are fewer. Only the text decides a prediction. Returns one row per
    document: its id, ``lang_pred``, ``score`` (the mean probability of that language
    over all words) and ``shares``, the same for each language. Texts that are null
    or have no letter get ``und`` and score 0, as do all if nothing can be learned.
    """
    known = number_rows(docs.select(id_column, text_column, language_column))
    known = (known if learn is None else known.where(learn)).where(
        F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    rows = sample_with_each(known, language_column, sample, least).select(language_column, text_column).toArrow().to_pydict()
    names = sorted(set(rows[language_column]))
    tagger = Tagger(names)
    tagger.fit(rows[text_column], np.array([names.index(x) for x in rows[language_column]], np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def label(texts: list[str]) -> list:
        model = shared.value
        emissions, counts = model.look_up(texts)
        if not model.languages:
            counts[:] = 0
        found = model.marginals(emissions, counts) if counts.any() else np.zeros((0, len(names)))
        total = np.concatenate([np.zeros((1, len(names))), np.cumsum(found, axis=0, dtype=np.float64)])
        ends = np.cumsum(counts)
        shares = (total[ends] - total[ends - counts]) / np.maximum(counts, 1)[:, None]
        best = shares.argmax(axis=1) if names else counts
        return [[names[b] if n else "und" for b, n in zip(best.tolist(), counts.tolist(), strict=True)],
                np.clip(shares.max(axis=1, initial=0), 0, 1),
                [list(zip(names, s, strict=True)) if n else [] for s, n in zip(shares.tolist(), counts, strict=True)]]

    return map_texts(docs, [id_column], text_column, "lang_pred string, score double, shares map<string,double>",
                     label, max_chars=8_000_000 // max(len(names), 4))
