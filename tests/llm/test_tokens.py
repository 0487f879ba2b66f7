"""Token counts, packing and shards against the tokenizers library."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskline.llm.packing import difference, fill, pack_documents
from riskline.llm.shards import permute, read_sequences, write_shards
from riskline.llm.token_counts import count_tokens, counter
from riskline.llm.tokens import default_tokenizer, encoder


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_remembered_words_give_the_same_ids_and_counts(library):
    rng = random.Random(1)
    texts = ["".join(rng.choice("aAbB'.,<|>! \n\t1½é́Σßİ日😀_-\x0b\x1c") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["aaaaaaa !!!!!!! x<|endoftext|>y <|STARTOFTEXT|>", "İstanbul ΟΔΟΣ. don't 'Tis", "z" * 5000]
    wanted = [expected(library, t) for t in texts]
    ids, sizes = encoder(default_tokenizer()).gather(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == wanted
    assert counter(default_tokenizer()).count(texts).tolist() == list(map(len, wanted))


def test_counts_of_all_rows(docs, nothing, rows, library):
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs).collect())
    assert got == sorted((i or 0, len((t or "").encode()), n := len(expected(library, t)), n > 2048) for i, t in rows)
    assert count_tokens(nothing).count() == 0


def test_differencing_balances():
    sizes = np.array([random.Random(5).randint(1, 256) for _ in range(400)])
    own = difference(sizes, 16)
    sums = np.bincount(own, sizes, 16)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() < 20
    assert np.bincount(fill(np.array([6, 6, 6]), 10), [6, 6, 6]).tolist() == [6, 6, 6]  # two windows would overflow


def test_packing_is_an_exact_round_trip(docs, nothing, rows, library):
    pieces = pack_documents(docs, capacity=128, piece=16, windows=8).collect()
    sequences, texts = defaultdict(list), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].setdefault(p.start, []).append(ids)
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 128
    for doc_id, text in rows:
        wanted = [*expected(library, text), 1]
        parts = texts[doc_id, len(wanted)]
        assert sum((parts[s][0] for s in sorted(parts)), []) == wanted
    assert sum(p.length for p in pieces) == sum(len(expected(library, t)) + 1 for _, t in rows)
    assert pack_documents(nothing).count() == 0


def test_permutation_reaches_every_slot():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(permute(np.arange(size), size, 7).tolist()) == list(range(size))
    assert permute(np.arange(100), 100, 7).tolist() != permute(np.arange(100), 100, 8).tolist()


def test_shards_hold_every_token_once(docs, nothing, rows, library, scratch):
    index = write_shards(docs, f"{scratch}/a", length=64, per_shard=50).orderBy("slot").collect()
    sequences = list(read_sequences(f"{scratch}/a"))
    assert [r.slot for r in index] == list(range(len(sequences)))
    got = np.sort(np.concatenate([s[:r.n_tokens] for s, r in zip(sequences, index, strict=True)]))
    assert got.tolist() == sorted(x for _, t in rows for x in [*expected(library, t), 49407])
    assert {i for r in index for i in r.doc_ids} == {i for i, _ in rows}
    assert np.array_equal(np.concatenate(list(read_sequences(f"{scratch}/a", 55))), np.concatenate(sequences[55:]))
    assert write_shards(nothing, f"{scratch}/b").count() == 0


def test_every_sequence_lies_in_its_computed_slot(docs, rows, library, scratch):
    write_shards(docs.coalesce(1), f"{scratch}/c", key=3, length=32, per_shard=20, per_task=2)
    found = list(read_sequences(f"{scratch}/c"))
    slots = permute(np.arange(len(found)), len(found), 3)
    texts = {(i, t): [*expected(library, t), 49407] for i, t in rows}
    order = [(r.doc_id, r.text) for r in docs.coalesce(1).collect()]
    wanted = sum((texts[row] for row in order), [])
    wanted += [49407] * (-len(wanted) % 32)
    assert np.concatenate([found[s] for s in slots]).tolist() == wanted
