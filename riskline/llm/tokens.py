"""Token ids of whole texts, remembered word by word."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain, islice

import numpy as np

from riskline.llm.common import held_in_worker

#: A word of letters followed by ASCII punctuation other than the apostrophe: always split there.
LETTERS_THEN_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:;=-@\[-`{-~]+)")


def default_tokenizer() -> str:
    """The lower-casing word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordMemory:
    """Values of each distinct word, gathered for whole texts.

    For tokenizers that drop white space and never join what a space parts: a
    text's tokens are then its words' tokens in a row, and each distinct word
    has to be tokenized only once. ``learn`` gets new words and returns their
    values in one flat array and the number of values of each. The memory starts
    afresh after ``max_words`` distinct words, so that it stays bounded.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 special: Sequence[str] = (), max_words: int = 1_000_000):
        self.learn, self.special, self.max_words = learn, special, max_words
        self.index: defaultdict[str, int] = defaultdict()
        self.clear()

    def clear(self) -> None:
        self.index.default_factory = None  # it refers to its own table, which would keep that in memory
        self.index = defaultdict()
        self.index.default_factory = self.index.__len__
        self.values = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        """Split at spaces and line ends. Only A-Z are lowered here: the tokenizer lowers the rest.

        A text with a special token's string stays whole, as the tokenizer looks
        for these before anything else.
        """
        lowered = text.encode().lower().decode()
        if any(s in lowered for s in self.special):
            return [text]
        return lowered.replace("\n", " ").split(" ")

    def look_up(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's index, text after text, and the number of words of each text."""
        if len(self.index) > self.max_words:
            self.clear()
        known, words, counts = len(self.index), [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = self.words(text)
            counts[i] = len(own)
            words += own
        found = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if new := list(islice(reversed(self.index), len(self.index) - known))[::-1]:
            values, sizes = self.learn(new)
            self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.values = np.concatenate([self.values, values])
        return found, counts

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """The number of values of each text."""
        found, counts = self.look_up(texts)
        return sums(self.sizes[found], counts)

    def gather(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' values in one flat array, and the number of each text's."""
        found, counts = self.look_up(texts)
        sizes = self.sizes[found]
        return take_ranges(self.values, self.starts[found], sizes), sums(sizes, counts)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of the given sizes; a group may be empty."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def take_ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``values[start:start + size]`` over all ranges."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


def pieces(words: Sequence[str]) -> tuple[list[str], list[str], np.ndarray, np.ndarray]:
    """Part closing punctuation from words of letters, so that fewer distinct strings are left.

    Returns the distinct pieces of letters only, the other distinct pieces, each
    word's pieces as positions in these two lists in a row, and their number.
    """
    flat, counts = [], np.ones(len(words), np.int64)
    for i, word in enumerate(words):
        if not word.isalpha() and (m := LETTERS_THEN_MARKS.fullmatch(word)) and m[1].lower().isalpha():
            flat += m.groups()
            counts[i] = 2
        else:
            flat.append(word)
    distinct = list(dict.fromkeys(flat))
    letters = [p for p in distinct if p.isalpha()]
    others = [p for p in distinct if not p.isalpha()]
    at = {p: i for i, p in enumerate(chain(letters, others))}
    return letters, others, np.fromiter(map(at.__getitem__, flat), np.int64, len(flat)), counts


@held_in_worker
def encoder(path: str) -> WordMemory:
    """A memory of the exact ids that the tokenizers library gives for a vocabulary file.

    The vocabulary must mark word ends and drop white space.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    suffix = library.model.end_of_word_suffix
    if not suffix or library.encode(" ", add_special_tokens=False).ids:
        raise ValueError(f"{path} does not mark word ends and drop white space")
    ends_word = np.zeros(library.get_vocab_size() + 1, bool)
    ends_word[[i for token, i in library.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in library.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes

    def encode_letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of letters only are one run of ids each, closed by an id that ends a word."""
        ids, _ = encode([" ".join(words[i:i + 500]) for i in range(0, len(words), 500)])
        ends = np.flatnonzero(ends_word[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else encode(words)

    def learn(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters, others, own, counts = pieces(words)
        values, sizes = map(np.concatenate, zip(encode_letters(letters), encode(others), strict=True))
        starts = np.cumsum(sizes) - sizes
        return take_ranges(values, starts[own], sizes[own]), sums(sizes[own], counts)

    special = [t.content for t in library.get_added_tokens_decoder().values()]
    return WordMemory(learn, special)
