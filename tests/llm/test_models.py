"""Learned operators: exact formulas by brute force, and accuracy on held-out texts."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm.common import held_out
from riskline.llm.language_id import Tagger, identify_languages
from riskline.llm.language_model import score_texts
from riskline.llm.personal_data import find_personal_data, redact
from riskline.llm.toxicity import score_toxicity


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_equals_counting(docs, nothing, rows, order):
    learn = F.col("doc_id") != 2
    tokens = [["<s>", *(t or "").encode().lower().split(), "</s>"] for _, t in rows]
    seen = Counter()
    for (i, _), own in zip(rows, tokens, strict=True):
        if i not in (2, None):
            seen.update(tuple(own[k - n:k]) for n in range(1, 4) for k in range(n, len(own) + 1))
    types = [g for g in seen if len(g) == 1 and g != ("<s>",)]
    total = sum(seen[g] for g in types)

    def probability(gram):
        if len(gram) == 1:
            return (seen[gram] + 0.1) / (total + 0.1 * (len(types) + 1))
        context = seen[gram[:-1]]
        return (seen[gram] + 2 * probability(gram[1:])) / (context + 2)

    got = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.score, 6), round(r.base_score, 6))
                 for r in score_texts(docs, learn, order=order, weight=2.0).collect())
    score = lambda own, n: round(sum(math.log10(probability(tuple(own[max(0, k - n):k]))) for k in range(2, len(own) + 1)), 6)
    wanted = sorted((i or 0, len(own) - 1, sum(seen[(w,)] > 0 for w in own[1:]), total, score(own, order), score(own, 1))
                    for (i, _), own in zip(rows, tokens, strict=True))
    for a, b in zip(got, wanted, strict=True):
        assert a == pytest.approx(b, abs=1e-5)
    assert score_texts(nothing, learn).count() == 0


def made_up(seed, syllables, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_toxic_texts_are_found_on_held_out_rows(spark, docs, nothing):
    # Labels and the insulting word are made up for this test.
    texts = [(i, made_up(i, ["ba", "do", "ki", "lu"], 40) + (" grumbleworth" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").union(spark.createDataFrame([(1, None), (0, 1)], "doc_id long, toxic int"))
    kept = held_out("doc_id", 4, 2)
    scored = score_toxicity(table, labels, learn=~kept).where(kept).join(table, "doc_id")
    assert scored.where("predicted <> toxic").count() == 0 and scored.count() > 50
    odd = score_toxicity(docs, labels).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert score_toxicity(nothing, labels).count() == 0
    assert score_toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_languages_on_held_out_and_mixed_texts(spark, docs, nothing):
    kinds = {"aa": ["ba", "do", "ki"], "bb": ["sch", "ung", "ein"], "cc": ["éa", "oix", "que"]}
    table = spark.createDataFrame([(i, made_up(i, kinds[k], 30), k) for i in range(240) for k in [sorted(kinds)[i % 3]]],
                                  "doc_id long, text string, lang string")
    mixed = spark.createDataFrame([(-1, made_up(1, kinds["aa"], 30) + " " + made_up(2, kinds["bb"], 10), None), (-2, None, "aa"), (-3, "12 !", "bb"),
                                   (-4, "½ ² Ⅳ 12", "bb")], table.schema)
    kept = held_out("doc_id", 4, 2)
    found = identify_languages(table.union(mixed), learn=~kept).join(table.select("doc_id", "lang"), "doc_id", "left")
    assert found.where("lang <> lang_pred").count() == 0
    got = {r.doc_id: r for r in found.where("doc_id < 0").collect()}
    assert got[-1].lang_pred == "aa" and got[-1].shares["bb"] == pytest.approx(0.25, abs=0.05)
    assert got[-2].lang_pred == got[-3].lang_pred == got[-4].lang_pred == "und"
    assert identify_languages(docs).count() == docs.count() and identify_languages(nothing).count() == 0


def test_word_languages_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(4)
    tagger = Tagger(["aa", "bb", "cc"])
    tagger.transitions = rng.normal(size=(3, 3)).astype(np.float32)
    counts = np.array([4, 0, 1, 6])
    emissions = rng.normal(size=(11, 3)).astype(np.float32)
    wanted = np.zeros((11, 3))
    for start, count in zip(np.cumsum(counts) - counts, counts, strict=True):
        for path in itertools.product(range(3), repeat=count):
            weight = math.exp(sum(emissions[start + i, k] for i, k in enumerate(path))
                              + sum(tagger.transitions[a, b] for a, b in itertools.pairwise(path)))
            for i, k in enumerate(path):
                wanted[start + i, k] += weight
    assert np.allclose(tagger.marginals(emissions, counts), wanted / wanted.sum(axis=1, keepdims=True), atol=1e-5)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    luhn = sum(sum(divmod(int(c) * 2, 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in found.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_formats_equal_plain_matching(spark, docs, nothing):
    # All addresses and numbers are made up for this test.
    rng = random.Random(3)
    parts = ["a", "b.", "@", "x@y.z", "..", "1", "23", "4 5", "-", "+", "(377) ", "10.0.0.1", ".", "255", "256", " ", "é", "4111111111111111",
             "4111-1111 1111 1111", "+1 (377) 555-0271", "_", "%", "\n", ""]
    texts = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))) for i in range(1500)] + [(-1, None), (-2, "9" * 50000), (-3, "a" * 50000)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(table).collect()}
    for i, text in texts:
        wanted = [(k, m.start(), m.end()) for k, p in PATTERNS.items() if i != -3 for m in re.finditer(p, text or "") if valid(k, m[0])]
        assert [tuple(s) for s in got[i].base] == wanted
        assert set(wanted) <= {tuple(s) for s in got[i].spans}
    assert find_personal_data(docs).count() == docs.count() and find_personal_data(nothing).count() == 0
    one = spark.createDataFrame([("mail a@b.cd now", [("email", 5, 11)])], "t string, s array<struct<kind:string,start:int,end:int>>")
    assert one.select(redact("t", "s")).first()[0] == "mail [EMAIL] now"


def test_a_rare_language_is_learned_too(spark):
    kinds = {"aa": ["ba", "do", "ki"], "bb": ["sch", "ung", "ein"], "cc": ["éa", "oix", "que"]}
    spread = ["cc" if i % 500 == 7 else "aa" if i % 2 else "bb" for i in range(4000)]
    table = spark.createDataFrame([(i, made_up(i, kinds[k], 20), k) for i, k in enumerate(spread)], "doc_id long, text string, lang string")
    found = identify_languages(table, learn=F.col("doc_id") < 3000, sample=40).join(table, "doc_id")
    assert found.where("lang = 'cc'").count() == 8 and found.where("lang <> lang_pred").count() == 0
