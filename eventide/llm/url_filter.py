"""URL verdicts from host and path rules and an exact block list.

The block list is stored as a cascade of Bloom filters. The first filter
holds the listed keys; the second holds those unlisted keys of the corpus
that the first wrongly accepts; the third the listed keys that the second
wrongly accepts, and so on until nothing is wrong. Over the hosts it was
built from the answer is exact, and judging a page needs no join: the
filters travel with the query as a few arrays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Site names that the default block list holds, as one label of a host name.
LISTED_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for null or a URL without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, or null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        answer = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        choice = F.when(fits, answer).otherwise(choice)
    return choice


@dataclass(frozen=True)
class Level:
    """One Bloom filter of the cascade: its words of 64 bits as a one-row table."""

    number: int
    bits: int
    words: DataFrame

    def positions(self, key: Column, hashes: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(h)), F.lit(self.bits)) for h in range(hashes)]

    def accepts(self, key: Column, hashes: int) -> Column:
        words = self.words.scalar()
        tests = [
            F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
            for p in self.positions(key, hashes)
        ]
        return reduce(lambda a, b: a & b, tests)


class BloomCascade:
    """Exact membership in a listed part of a known set of keys.

    ``keys`` has the columns ``key`` (each once, not null) and ``listed``.
    The filters take about ``bits_per_key`` bits for each listed key, so the
    size of the list bounds them, not the size of the corpus. A list that
    needs more than ``max_megabytes`` for one filter is refused with an error.
    """

    def __init__(self, keys: DataFrame, bits_per_key: int = 10, hashes: int = 5, max_megabytes: int = 256):
        self.hashes, self.levels = hashes, []
        spark = keys.sparkSession
        while True:
            number = len(self.levels)
            wanted = keys.filter(F.col("listed") == F.lit(number % 2 == 0))
            for level in self.levels:
                wanted = wanted.filter(level.accepts(F.col("key"), hashes))
            count = wanted.count()
            if count == 0 and number:
                return
            size = 64 * max(1, math.ceil(count * bits_per_key / 64))
            if size > max_megabytes * 8_000_000:
                raise ValueError(f"{count} keys need a filter of over {max_megabytes} MB; split the list")
            level = Level(number, size, None)
            position = F.explode(F.array(*level.positions(F.col("key"), hashes))).alias("position")
            filled = (
                wanted.select(position)
                .groupBy(F.floor(F.col("position") / 64).cast("int").alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(position % 64 as int))")).alias("bits"))
                .collect()
            )
            words = [0] * (size // 64)
            for row in filled:
                words[row["word"]] = row["bits"]
            table = spark.createDataFrame([(words,)], "words array<bigint>")
            self.levels.append(Level(number, size, table))

    def contains(self, key: Column) -> Column:
        """True for listed keys, false for the others the cascade was built from."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.accepts(key, self.hashes), answer).otherwise(F.lit(level.number % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: list[Rule], listed_hosts: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides. Without one, a page is blocked if its
    host is in ``listed_hosts`` (column ``host``) and allowed otherwise; a
    page without a host is allowed. Repeated pages give repeated rows.
    """
    host, path = host_and_path(F.col("url"))
    hosts = pages.select(host.alias("key")).filter("key <> ''").distinct()
    listed = listed_hosts.select(F.col("host").alias("key")).filter("key is not null").distinct()
    keys = stored(hosts.join(listed.withColumn("found", F.lit(True)), "key", "left").select("key", F.col("found").isNotNull().alias("listed")))
    cascade = BloomCascade(keys)
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("choice", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = (F.col("host") != "") & cascade.contains(F.col("host"))
    otherwise = F.when(blocked, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path",
        F.col("choice.rule").alias("rule"),
        F.coalesce(F.col("choice.verdict"), otherwise).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all of ``pages`` under ``RULES`` and the hosts of ``LISTED_SITES``."""
    pages = read(spark, folder, "pages")
    host, _ = host_and_path(F.col("url"))
    listed = pages.select(host.alias("host")).distinct().filter(
        F.arrays_overlap(F.split("host", r"\."), F.array(*map(F.lit, LISTED_SITES)))
    )
    return judge_urls(pages, RULES, listed)
