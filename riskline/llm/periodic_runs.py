"""Runs of words that repeat with a period, found on a grammar of the texts.

The words of a block of texts are numbered, and Re-Pair builds a grammar for them: the most
frequent pairs of neighbouring symbols become new symbols, again and again, until each text
is one symbol. A run that crosses the middle of a symbol is the same wherever that symbol
stands. So it is looked for once in each symbol, taken to every place that the symbol has in
the texts, and merged there with the runs that it continues.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskline.llm.common import map_texts
from riskline.llm.tokens import take_ranges

BASE, PRIME = np.uint64(0xD6E8FEB86659FD93), np.uint64(2**31 - 1)


def modulo_prime(values: np.ndarray) -> np.ndarray:
    """Remainders of unsigned 64-bit values by ``PRIME``; folding the bits is faster than dividing."""
    for _ in range(3):
        values = (values & PRIME) + (values >> np.uint64(31))
    return np.where(values == PRIME, np.uint64(0), values)


def find_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text", least_length: int = 12) -> DataFrame:
    """All maximal runs of every text, and the text without the repetitions.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch of at least
    ``least_length`` words and two periods that no neighbouring word continues; its period is the
    smallest one. Returns the id, ``words`` (their number), ``runs`` (start, length and period, ordered
    by start and period) and ``collapsed``: the words, joined by single spaces, that aren't in any run or are in
    the first period of all their runs. Null and empty texts have no words and no runs. Repeated rows
    give repeated results. A text is worked on as a whole, with about 200 bytes of memory a word.
    """
    return map_texts(
        docs, [id_column], text,
        "words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
        lambda texts: runs_of_texts(texts, least_length))


def runs_of_texts(texts: list[str], least_length: int) -> tuple[list, list, list]:
    """Number of words, runs and collapsed text of each text."""
    words = [text.encode().split() for text in texts]
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ids = np.fromiter((numbers[word] for own in words for word in own), np.int64, int(sizes.sum()))
    numbers.default_factory = None  # it refers to its own table, which would keep that in memory
    start, end, period = runs(ids, sizes, least_length)

    repeated = np.zeros(len(ids) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    kept = np.cumsum(repeated) == 0
    firsts = np.cumsum(sizes) - sizes
    owner = np.searchsorted(np.cumsum(sizes), start, side="right")
    found: list[list] = [[] for _ in texts]
    for i, s, e, p in zip(owner.tolist(), (start - firsts[owner]).tolist(), (end - firsts[owner]).tolist(), period.tolist(),
                          strict=True):
        found[i].append({"start": s, "length": e - s, "period": p})
    collapsed = [b" ".join([w for w, k in zip(own, kept[first:], strict=False) if k] if own_runs else own).decode()
                 for own, first, own_runs in zip(words, firsts, found, strict=True)]
    return sizes.tolist(), found, collapsed


def runs(ids: np.ndarray, sizes: np.ndarray, least_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in consecutive texts of the given sizes, ordered by start and period."""
    grammar = re_pair(ids, sizes)
    symbol, start, end, period = crossing_runs(ids, sizes, grammar, least_length)
    start, end, period = place_runs(grammar, symbol, start, end, period)
    start, end, period = merge(start, end, period)
    start, end, period = exact(ids, start, end, period)
    long = end - start >= np.maximum(least_length, 2 * period)
    return smallest_periods(start[long], end[long], period[long])


class Grammar(NamedTuple):
    """Symbols in the order in which they were made; the words themselves come first, without parts."""
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    #: Where each symbol stands first in the texts.
    first: np.ndarray
    #: The symbols made in one pass end here; their parts are from earlier passes.
    passes: list[int]
    #: One symbol for each text that has words, and where the text starts.
    roots: np.ndarray
    starts: np.ndarray


def re_pair(ids: np.ndarray, sizes: np.ndarray) -> Grammar:
    """A grammar that derives each text from one symbol.

    Each pass replaces all pairs that occur at least twice and are more frequent than the
    pairs they overlap with. When no pair occurs twice, neighbours are joined by their place.
    """
    count = int(ids.max()) + 1 if len(ids) else 0
    left, right, size = [np.full(count, -1)], [np.full(count, -1)], np.ones(count, np.int64)
    first, passes = [np.zeros(count, np.int64)], [count]
    symbols, owner, start = ids, np.repeat(np.arange(len(sizes)), sizes), np.arange(len(ids))
    repeats = True
    while True:
        joined = owner[1:] == owner[:-1]
        if not joined.any():
            break
        pairs = symbols[:-1] * len(size) + symbols[1:]
        if repeats:
            at = np.flatnonzero(joined)
            _, which, often = np.unique(pairs[at], return_inverse=True, return_counts=True)
            rank = np.zeros(len(pairs) + 2, np.int64)
            rank[at + 1] = np.where(often[which] > 1, often[which] * len(at) + which, 0)
            chosen = (rank[1:-1] > 0) & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:])
            repeats = chosen.sum() * 50 > len(pairs)
        else:
            chosen = joined
        # Of overlapping pairs (the same symbol many times, or all neighbours), every other one.
        place = np.arange(len(chosen))
        begins = np.maximum.accumulate(np.where(chosen & ~np.concatenate([[False], chosen[:-1]]), place, 0))
        at = np.flatnonzero(chosen & ((place - begins) % 2 == 0))
        if not len(at):
            continue
        made, seen, which = np.unique(pairs[at], return_index=True, return_inverse=True)
        left.append(made // len(size))
        right.append(made % len(size))
        first.append(start[at][seen])
        symbols = symbols.copy()
        symbols[at] = len(size) + which
        size = np.concatenate([size, size[left[-1]] + size[right[-1]]])
        passes.append(len(size))
        rest = np.ones(len(symbols), bool)
        rest[at + 1] = False
        symbols, owner, start = symbols[rest], owner[rest], start[rest]
    return Grammar(np.concatenate(left), np.concatenate(right), size, np.concatenate(first), passes, symbols, start)


def crossing_runs(ids: np.ndarray, sizes: np.ndarray, grammar: Grammar, least_length: int) -> list[np.ndarray]:
    """Runs across the middle of each symbol: the symbol, start and end counted from its start, and period.

    Such a run has a group of half of ``least_length`` words next to the middle that stands
    there again one period away, so only groups that occur twice in a text are looked at.
    """
    width = (least_length + 1) // 2
    texts = Texts(ids, sizes)
    group, places = texts.repeated_groups(width)
    near = np.concatenate([[0], np.cumsum(group >= 0)])
    begin, close = grammar.first, grammar.first + grammar.size
    middle = begin + np.where(grammar.left < 0, 0, grammar.size[grammar.left])
    low = np.maximum(middle - width, begin)
    high = np.maximum(np.minimum(middle, close - width) + 1, low)
    symbol = np.flatnonzero((grammar.size >= least_length) & (near[high] > near[low]))
    at = take_ranges(np.arange(len(ids)), low[symbol], (high - low)[symbol])
    symbol = np.repeat(symbol, (high - low)[symbol])
    symbol, at = symbol[group[at] >= 0], at[group[at] >= 0]

    # Where the same group stands elsewhere in the symbol; the places are in order of group and place.
    keys, own = group[places] * len(ids) + places, group[at] * len(ids)
    low, high = np.searchsorted(keys, own + begin[symbol]), np.searchsorted(keys, own + close[symbol] - width, "right")
    found = [[np.zeros(0, np.int64)] * 4]
    for rows in blocks(high - low):
        count = (high - low)[rows]
        x, one, other = np.repeat(symbol[rows], count), np.repeat(at[rows], count), take_ranges(places, low[rows], count)
        period = np.abs(one - other)
        some = (period > 0) & (2 * period <= grammar.size[x])
        x, period = x[some], period[some]
        start, end = texts.extend(np.minimum(one, other)[some], period)
        start, end = np.maximum(start, begin[x]), np.minimum(end, close[x])
        some = (start < middle[x]) & (end > middle[x]) & (end - start >= np.maximum(least_length, 2 * period))
        x = x[some]
        found.append(smallest_periods(x, start[some] - begin[x], end[some] - begin[x], period[some]))
    return smallest_periods(*map(np.concatenate, zip(*found, strict=True)))


class Texts:
    """Word numbers of consecutive texts, with hashes by which stretches of words are compared.

    A stretch has two: one modulo 2**64, and one modulo a prime, as some texts mislead the first.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.end = np.cumsum(sizes)
        self.start = self.end - sizes
        self.mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        self.mixed ^= self.mixed >> np.uint64(29)
        self.mixed *= np.uint64(0xBF58476D1CE4E5B9)
        self.power = np.full(len(ids) + 1, BASE)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.sum = np.zeros(len(ids) + 1, np.uint64)
        np.cumsum(self.mixed * self.power[:-1], out=self.sum[1:])
        self.prime_power = np.ones(1, np.uint64)
        while len(self.prime_power) <= len(ids):
            step = modulo_prime(self.prime_power[-1] * np.uint64(1_000_003))
            self.prime_power = np.concatenate([self.prime_power, modulo_prime(self.prime_power * step)])
        self.prime_sum = np.zeros(len(ids) + 1, np.uint64)
        np.cumsum(modulo_prime((self.mixed >> np.uint64(33)) * self.prime_power[:len(ids)]), out=self.prime_sum[1:])
        self.prime_sum = modulo_prime(self.prime_sum)

    def repeated_groups(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """A number for each group of ``width`` words that occurs twice in one text, at each place (-1 elsewhere).

        Also gives these places, in order of number and place.
        """
        group = np.full(len(self.text), -1)
        places = np.flatnonzero(np.arange(len(self.text)) + width <= self.end[self.text])
        hashes = self.text[places].astype(np.uint64)
        for i in range(width):
            hashes = hashes * BASE + self.mixed[places + i]
        order = np.argsort(hashes, kind="stable")
        places, hashes = places[order], hashes[order]
        same = hashes[1:] == hashes[:-1]
        twice = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        number = np.cumsum(np.concatenate([[False], ~same]))[:len(places)]
        places, number = places[twice[:len(places)]], number[twice[:len(places)]]
        group[places] = number
        return group, places

    def extend(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around each place that repeats with the period, within the text."""
        # Neighbouring places with the same period belong to one stretch.
        keys, which = np.unique(period * (len(self.text) + 1) + at, return_inverse=True)
        heads = np.flatnonzero(np.diff(keys, prepend=-2) != 1)
        which = np.searchsorted(heads, which, side="right") - 1
        period, at = np.divmod(keys[heads], len(self.text) + 1)
        text = self.text[at]

        def equal(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = (self.sum[high] - self.sum[low]) * self.power[period] == self.sum[high + period] - self.sum[low + period]
            one = modulo_prime(modulo_prime(self.prime_sum[high] + PRIME - self.prime_sum[low]) * self.prime_power[period])
            return same & (one == modulo_prime(self.prime_sum[high + period] + PRIME - self.prime_sum[low + period]))

        before = longest(at - self.start[text], lambda length: equal(at - length, at))
        after = longest(self.end[text] - period - at, lambda length: equal(at, at + length))
        return (at - before)[which], (at + after + period)[which]


def longest(limit: np.ndarray, holds) -> np.ndarray:
    """The greatest length up to each limit for which ``holds``; it holds for all shorter ones."""
    low, high = np.zeros_like(limit), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = holds(middle)
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low


def blocks(counts: np.ndarray, limit: int = 1_000_000) -> list[slice]:
    """Consecutive rows whose counts add up to about the limit, or one row with more."""
    edges = np.flatnonzero(np.diff(np.cumsum(counts) // limit)) + 1
    return [slice(a, b) for a, b in zip([0, *edges], [*edges, len(counts)], strict=True)]


def place_runs(grammar: Grammar, symbol: np.ndarray, start: np.ndarray, end: np.ndarray,
               period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Take each symbol's runs to all places that the symbol has in the texts."""
    own = np.zeros(len(grammar.size), bool)
    own[symbol] = True
    within = own.copy()
    for a, b in zip(grammar.passes, grammar.passes[1:], strict=False):
        within[a:b] |= within[grammar.left[a:b]] | within[grammar.right[a:b]]
    symbols, at, found = grammar.roots, grammar.starts, [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while len(symbols):
        some = within[symbols]
        symbols, at = symbols[some], at[some]
        found.append((symbols[own[symbols]], at[own[symbols]]))
        inner = grammar.left[symbols] >= 0
        left, right, at = grammar.left[symbols[inner]], grammar.right[symbols[inner]], at[inner]
        symbols, at = np.concatenate([left, right]), np.concatenate([at, at + grammar.size[left]])
    symbols, at = map(np.concatenate, zip(*found, strict=True))
    low, high = np.searchsorted(symbol, symbols), np.searchsorted(symbol, symbols, "right")
    at = np.repeat(at, high - low)
    return tuple(shift + take_ranges(values, low, high - low) for shift, values in ((at, start), (at, end), (0, period)))


def merge(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join stretches of the same period that share at least one period: together they keep it."""
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    if not len(start):
        return start, end, period
    # Ends are compared within a period only.
    far = (np.cumsum(np.diff(period, prepend=period[0]) > 0)) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + far)
    heads = np.flatnonzero(np.concatenate([[True], (start + far + period)[1:] > reach[:-1]]))
    return start[heads], np.maximum.reduceat(end, heads), period[heads]


def exact(ids: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compare the words themselves, and cut a stretch where they don't repeat."""
    found = []
    for s, e, p in zip(start.tolist(), end.tolist(), period.tolist(), strict=True):
        cuts = np.flatnonzero(ids[s:e - p] != ids[s + p:e]).tolist()
        found += [(s + a, s + b + p, p) for a, b in zip([0, *(c + 1 for c in cuts)], [*cuts, e - p - s], strict=True)]
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def smallest_periods(*columns: np.ndarray) -> list[np.ndarray]:
    """Of rows that differ in the last column only, the least; in order of the first and then the last column."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns[:-1]], axis=0)
    order = np.lexsort((columns[-1][new], columns[0][new]))
    return [c[new][order] for c in columns]
