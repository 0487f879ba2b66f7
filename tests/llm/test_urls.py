"""Address rules in filter cascades against looking at every rule."""

import random
import re

import pytest

from riskline.llm.url_filters import drop_blocked, filter_urls

RULES = "host string, path string, verdict string"


def plain_verdict(url, rules, otherwise):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fitting = [(len(h + p), len(h), h + p, v) for h, p, v in rules
               if h and v and p is not None and ("." + host).endswith("." + h) and path.startswith(p)]
    *_, rule, verdict = max(fitting, default=(None, otherwise))
    return host, path, rule, verdict


@pytest.mark.parametrize("count", [0, 1, 300])
def test_verdicts_equal_those_of_all_rules(spark, count):
    rng = random.Random(count)
    # Addresses and rules are made up for this test.
    hosts = [".".join(rng.choices(["a", "b", "c", "example", "org"], k=rng.randint(1, 4))) for _ in range(60)]
    urls = [rng.choice(["http://", "HTTPS://", "x"]) + rng.choice(hosts).replace("b", "B")
            + rng.choice(["", "/", "/a/b", "/a?x=/a/", "/ab#y", "?a", "/É/a"]) for _ in range(2000)]
    urls += [None, "", "://", "http:///a", "http://a.b.:80/a", "http://a/\n/a", "a://b://c/a"]
    rules = [(rng.choice(hosts), rng.choice(["", "/", "/a", "/a/b", "/É"]), rng.choice(["allow", "block"])) for _ in range(count)]
    odd = [(None, "/", "block"), ("a", None, "block"), ("", "/", "block"), ("a", "/", None)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    got = filter_urls(pages, spark.createDataFrame(rules + odd, RULES), otherwise="block")
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: plain_verdict(url, rules, "block") for i, url in enumerate(urls)}


def test_blocked_pages_go_and_the_others_keep_their_columns(spark):
    # Made-up addresses; the further columns have names that the filter uses itself.
    rows = [(1, "http://x.org/a", "own", "k"), (1, "http://x.org/a", "own", "k"), (2, "http://y.org/a", None, "k"), (None, None, "own", "k")]
    pages = spark.createDataFrame(rows, "page_id long, url string, judged string, key string")
    rules = spark.createDataFrame([("x.org", "/a", "block")] * 2, RULES)
    assert sorted(map(tuple, drop_blocked(pages, rules).collect()), key=repr) == sorted(rows[2:], key=repr)
    assert drop_blocked(pages.limit(0), rules).columns == pages.columns
    assert filter_urls(pages.limit(0), rules).count() == 0
