"""Allow and block rules for page addresses, held in cascades of Bloom filters.

A rule is a host and the start of a path. It fits its host and all subdomains of
it. Every address has a few keys that a rule could have: the ends of its host, each
joined with the starts of its path. Together they are the corpus's complete key
universe, so a cascade can tell exactly which of them are rules: its first filter
holds the rules, the next one the keys that the first lets through by mistake, the
one after that the rules that the second lets through, and so on until no mistake
is left. Judging the addresses then needs no join.

A cascade takes about 1.5 * log2(keys / rules) + 4 bits a rule. It grows with the list
of rules and hardly with the pages, and its size is checked before it goes to the executors.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The most bits of one filter (128 MB). More rules than fit are refused.
MOST_BITS = 2**30


class Filter(NamedTuple):
    """A Bloom filter: its bits in 64-bit words, how many of them a key sets, and the salt of its hashes."""
    words: Column
    bits: int
    hashes: int
    salt: int

    def holds(self, key: Column) -> Column:
        """Whether all bits of the key are set."""
        def is_set(nth: Column) -> Column:
            at = bit(key, nth, self.bits, self.salt)
            return F.getbit(F.get(self.words, word(at)), (at % 64).cast("int")) == 1
        return F.forall(F.sequence(F.lit(0), F.lit(self.hashes - 1)), is_set)


def bit(key: Column, nth: Column, bits: int, salt: int) -> Column:
    """The position of a key's nth bit."""
    mixed = F.xxhash64(key, F.lit(salt))
    step = F.shiftrightunsigned(mixed, 33).bitwiseOR(F.lit(1))
    return (mixed.bitwiseAND(F.lit(2**31 - 1)) + step * nth) % F.lit(bits)


def word(position: Column) -> Column:
    return F.shiftright(position, 6).cast("int")


def fill(keys: DataFrame, count: int, passing: float, salt: int) -> Filter:
    """A filter of all rows of ``key`` that lets about the share ``passing`` of other keys through."""
    hashes = max(1, round(-math.log2(passing)))
    bits = max(64, math.ceil(count * hashes / math.log(2)))
    if bits > MOST_BITS:
        raise ValueError(f"{count} rules need a filter of {bits} bits, more than {MOST_BITS}")
    at = keys.select(F.explode(F.sequence(F.lit(0), F.lit(hashes - 1))).alias("nth"), "key").select(
        bit(F.col("key"), F.col("nth"), bits, salt).alias("at"))
    words = [0] * (bits // 64 + 1)
    for place, value in at.groupBy(word(F.col("at")).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, int(at % 64))"))).collect():
        words[place] = value
    # A text that Spark turns into one constant while it plans the query.
    return Filter(F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>"), bits, hashes, salt)


def cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that together tell exactly which keys of the universe are listed.

    Both tables have a column ``key`` and may repeat keys. The universe is read twice; after
    the first filter only the few keys that pass it are looked at again.
    """
    listed = listed.select("key").distinct()
    count = listed.count()
    if not count:
        return []
    others = max(1, universe.agg(F.approx_count_distinct("key")).first()[0])
    filters = [fill(listed, count, min(0.5, count / others / math.sqrt(2)), salt=0)]
    passing = universe.where(filters[0].holds(F.col("key"))).select("key").distinct()
    sides = stored(passing.join(listed.withColumn("is_listed", F.lit(True)), "key", "full"), "passing-keys")
    sides = {True: sides.where("is_listed"), False: sides.where("is_listed IS NULL")}
    turn = False
    while count := sides[turn].count():
        filters.append(fill(sides[turn], count, 0.5, salt=len(filters)))
        turn = not turn
        sides[turn] = sides[turn].where(filters[-1].holds(F.col("key")))
    return filters


def listed_in(key: Column, filters: list[Filter]) -> Column:
    """Whether a key of the universe is listed: filters of listed and unlisted keys take turns."""
    found = F.lit(False)
    for one in reversed(filters):
        found = one.holds(key) & ~found
    return found


def split_address(url: str) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both are empty if it is null or has no ``://``."""
    mark = F.locate("://", F.col(url))
    rest = F.when(mark > 0, F.substring(F.col(url), mark + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add a struct ``judged`` of host, path, rule and verdict to every page.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``). Of the rules that
    fit an address the longest one decides, host and path counted together; of equally long ones
    that with the longer host. A rule that is listed with both verdicts blocks. Addresses that
    no rule fits, empty and null ones too, get the verdict ``otherwise``. Rules with a null are skipped.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).where(F.col("host") != "").select(
        F.translate("host", CAPITALS, SMALL).alias("host"), "path", "verdict")
    host, path = split_address(url)
    located = pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path")))
    shapes = rules.select(labels("host").alias("labels"), F.length("path").alias("chars"), "verdict").distinct().collect()
    if not shapes:
        return located.withColumn("judged", F.struct(
            "judged.host", "judged.path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict")))

    def candidate(shape: Column) -> Column:
        end = F.call_function("substring_index", F.col("judged.host"), F.lit("."), -shape["labels"])
        rule = F.concat(end, F.substring("judged.path", F.lit(1), shape["chars"]))
        fits = (labels("judged.host") >= shape["labels"]) & (F.length("judged.path") >= shape["chars"])
        # In this order the greatest one decides.
        return F.when(fits, F.struct(F.length(rule).alias("length"), F.length(end).alias("host_length"),
                                     rule.alias("rule"), shape["verdict"].alias("verdict")))

    def key(candidate: Column) -> Column:
        return F.concat_ws(" ", candidate["verdict"], candidate["rule"])

    # Only keys shaped like some rule can be one.
    candidates = F.array_compact(F.transform(F.array(*[
        F.struct(*[F.lit(value).alias(name) for name, value in shape.asDict().items()]) for shape in shapes]), candidate))
    filters = cascade(rules.select(F.concat_ws(" ", "verdict", F.concat("host", "path")).alias("key")),
                      located.select(F.explode(F.transform(candidates, key)).alias("key")))
    deciding = F.array_max(F.filter(candidates, lambda c: listed_in(key(c), filters)))
    return located.withColumn("deciding", deciding).withColumn("judged", F.struct(
        "judged.host", "judged.path", "deciding.rule",
        F.coalesce("deciding.verdict", F.lit(otherwise)).alias("verdict"))).drop("deciding")


def filter_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url: str = "url",
                otherwise: str = "allow") -> DataFrame:
    """Host, path, deciding rule (host and path in one) and verdict of every page; see ``judge``."""
    named = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"))
    return judge(named, rules, "url", otherwise).select(F.col("id").alias(id_column), "judged.*")


def drop_blocked(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """The pages whose address isn't blocked, with all their columns."""
    named = pages.select(F.struct("*").alias("page"), F.col(url).alias("url"))
    return judge(named, rules, "url", otherwise).where(F.col("judged.verdict") != "block").select("page.*")
