"""Counting tokens by merging byte pairs in many words at once."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import held_in_worker, map_texts
from riskline.llm.tokens import WordMemory, default_tokenizer, pieces, sums

NEVER = np.iinfo(np.int32).max


class PairRanks:
    """Merge ranks of symbol pairs, looked up for whole arrays of pairs.

    Keys sit in one table by their hash; those whose place was taken sit in a
    second table by another hash.
    """

    BITS = 20

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.merged = merged
        keys = self.keys(left, right)
        for seed in range(1, 100):
            self.odd = np.uint64(0x9E3779B97F4A7C15 + 2 * seed), np.uint64(0xC2B2AE3D27D4EB4F + 2 * seed)
            self.tables, rest = [], np.arange(len(keys))
            for odd in self.odd:
                at, rank = self.place(keys[rest], odd), np.full(1 << self.BITS, -1, np.int32)
                rank[at] = rest
                self.tables.append((rank, np.where(rank >= 0, keys[rank], np.uint64(2**64 - 1))))
                rest = rest[rank[at] != rest]
            if not len(rest):
                return
        raise ValueError("no two hashes part these pairs")

    @staticmethod
    def keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    def place(self, keys: np.ndarray, odd: np.uint64) -> np.ndarray:
        return (keys * odd >> np.uint64(64 - self.BITS)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NEVER."""
        keys = self.keys(left, right)
        out = np.full(len(keys), NEVER, np.int32)
        for (rank, own), odd in zip(self.tables, self.odd, strict=True):
            at = self.place(keys, odd)
            hit = own[at] == keys
            out[hit] = rank[at[hit]]
        return out


def merged_sizes(symbols: np.ndarray, sizes: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """How many symbols of each sequence are left when no pair can be merged any more.

    ``symbols`` holds all sequences in a row. Every round finds each sequence's
    pair of lowest rank and merges it wherever it stands in that sequence, in all
    sequences at once. Of overlapping places (three equal symbols) the left one
    is merged. Sequences without a mergeable pair leave the arrays.
    """
    out = sizes.copy()
    own = np.flatnonzero(sizes > 1)
    keep = np.repeat(sizes > 1, sizes)
    symbols, sizes = symbols[keep], sizes[own]
    while len(own):
        starts = np.cumsum(sizes) - sizes
        rank = np.full(len(symbols), NEVER, np.int32)
        rank[:-1] = ranks.look_up(symbols[:-1], symbols[1:])
        rank[starts + sizes - 1] = NEVER
        lowest = np.minimum.reduceat(rank, starts)
        at = np.flatnonzero((rank != NEVER) & (rank == np.repeat(lowest, sizes)))
        if len(at):
            run = np.concatenate([[0], np.cumsum(np.diff(at) != 1)])  # places side by side overlap
            first = np.searchsorted(run, run)
            at = at[(np.arange(len(at)) - first) % 2 == 0]
        symbols[at] = ranks.merged[rank[at]]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        sizes = np.add.reduceat(left, starts, dtype=np.int64)
        out[own] = sizes
        active = (lowest != NEVER) & (sizes > 1)
        symbols = symbols[left & np.repeat(active, np.diff(np.append(starts, len(left))))]
        own, sizes = own[active], sizes[active]
    return out


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@held_in_worker
def counter(path: str) -> WordMemory:
    """A memory of token counts for a byte-level BPE vocabulary that marks word ends.

    The library's own normalizer and splitter prepare the words; merging is done here.
    """
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    ranks = PairRanks(*(np.array([vocabulary[x] for x in column], np.int32) for column in
                        ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs])))
    shown = byte_characters()
    inner = np.array([vocabulary[shown[b]] for b in range(256)], np.int32)
    last = np.array([vocabulary[shown[b] + suffix] for b in range(256)], np.int32)
    of_character = {c: b for b, c in shown.items()}
    special = [t.content for t in library.get_added_tokens_decoder().values()]

    def count_pieces(words: list[bytes]) -> np.ndarray:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols, ends = inner[raw], np.cumsum(sizes)[sizes > 0] - 1
        symbols[ends] = last[raw[ends]]
        return merged_sizes(symbols, sizes, ranks)

    def split(text: str) -> list[bytes]:
        """The pre-tokens of any text, as bytes; a special token's string counts as one byte."""
        out = []
        for part, is_special in special_parts(text, special):
            if is_special:
                out.append(b"\0")
            else:
                normal = library.normalizer.normalize_str(part)
                out += [bytes(map(of_character.__getitem__, piece))
                        for piece, _ in library.pre_tokenizer.pre_tokenize_str(normal)]
        return out

    def learn(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters, others, own, counts = pieces(words)
        normal = library.normalizer.normalize_str(" ".join(letters)).split(" ") if letters else []
        cut = [[p.encode()] if p.isalpha() else split(p) for p in normal] + [split(p) for p in others]
        sizes = sums(count_pieces(list(chain.from_iterable(cut))), np.fromiter(map(len, cut), np.int64, len(cut)))
        return np.zeros(0, np.uint32), sums(sizes[own], counts)

    return WordMemory(learn, special)


def special_parts(text: str, special: Sequence[str]) -> list[tuple[str, bool]]:
    """Cut a text at the strings of special tokens; the flag tells which parts are such strings."""
    parts = [(text, False)]
    for s in special:
        cut = []
        for part, is_special in parts:
            if is_special:
                cut.append((part, True))
                continue
            for i, piece in enumerate(part.split(s)):
                cut += [(s, True)] * (i > 0) + [(piece, False)]
        parts = cut
    return parts


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every whole text, equal to what the tokenizers library gives without added tokens.

    Returns one row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``. A null text counts as empty and has no tokens; repeated rows
    get a row each. Nothing is shuffled. The vocabulary file must be readable
    under the same path on every executor.
    """
    path = tokenizer or default_tokenizer()

    def count(texts: list[str]) -> tuple:
        return [len(t.encode()) for t in texts], counter(path).count(texts)

    counted = map_texts(docs, [id_column], text_column, "n_bytes long, n_tokens long", count)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
