"""Filter web pages by address: explicit rules first, then an exact list of blocked hosts.

The list is a cascade of Bloom filters. The first encodes the listed keys; the
second encodes the other keys of the corpus that pass the first by mistake; the
third the listed keys that pass the second by mistake, and so on until no
mistake is left. Over the keys that it was built for, the cascade answers
exactly, without a join and in a few bits per listed key. Long lists are split
by a hash of the key, each part with a cascade of its own.

The list of the job on a whole table holds hosts that are blocked for their name
and hosts with many pages of noise, which no address reveals.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek import config

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bits per key and probes of each level, and the size that a cascade's first level is split to keep, in 64-bit
#: words (8 MB).
BITS_PER_KEY, PROBES, MOST_WORDS = 10, 5, 1 << 20

#: Words between hyphens or dots that mark a host as advertising, gambling or drug selling.
BLOCKED_WORDS = ("ads", "bets", "casino", "pills")

#: Runs of symbols in a page's source. A page is noise if a quarter of its words come with one, and a host is
#: blocked if one page in twenty is noise.
SYMBOLS, NOISY_WORDS, NOISY_PAGES = r"[#$%*=~|]{3,}|(?:&amp;){3,}", 0.25, 0.05


class Rule(NamedTuple):
    """Block or allow a host with its subdomains, for paths that start with ``path``."""
    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """The host in small letters; empty where the address is null or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty like ``host_of``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """A struct of the longest fitting rule's text and verdict, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _places(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * PROBES + probe), key), F.lit(64 * words)) for probe in range(PROBES)]


class Cascade:
    """Exact membership of a corpus's keys in a list, as a column expression."""

    def __init__(self, levels: list[tuple[DataFrame, int]]):
        self.levels = levels

    @classmethod
    def build(cls, keys: DataFrame) -> Cascade:
        """Build from all keys of a corpus: ``key`` (distinct, not null) and ``listed`` (boolean)."""
        spark, levels = keys.sparkSession, []
        inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
        while count := inside.count():
            words = max(1, math.ceil(count * BITS_PER_KEY / 64))
            place = F.explode(F.array(*_places(F.col("key"), len(levels), words)))
            bits = (inside.select(place.alias("place"))
                    .select(F.expr("cast(place div 64 as long)").alias("word"),
                            F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bits"))
                    .union(spark.range(words).select("id", F.lit(0).cast("long")))
                    .groupBy("word").agg(F.bit_or("bits").alias("bits")))
            # One row of numbers, a few bits for each key of this part of the list.
            row = config.cut_lineage(bits.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("all"))
                                     .select(F.col("all.bits").alias("bits")), "level")
            levels.append((row, words))
            wrong = config.cut_lineage(
                outside.where(cls._passes(F.col("key"), len(levels) - 1, *levels[-1])), "wrong")
            inside, outside = wrong, inside
        return cls(levels)

    @staticmethod
    def _passes(key: Column, level: int, row: DataFrame, words: int) -> Column:
        bits, passed = row.scalar(), F.lit(True)
        for place in _places(key, level, words):
            word = F.get(bits, F.floor(place / 64).cast("int"))
            passed = passed & (F.getbit(word, (place % 64).cast("int")) == 1)
        return passed

    def contains(self, key: Column) -> Column:
        """True for listed keys. The first level that a key fails decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._passes(key, level, *self.levels[level]), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def mark_listed(rows: DataFrame, key: str, keys: DataFrame, out: str, most_words: int = MOST_WORDS) -> DataFrame:
    """Add whether each row's key is listed. ``keys`` are as ``Cascade.build`` takes them and hold all keys of the rows.

    Each part of a long list is a job of its own, so that tasks never hold
    more than one part's filters.
    """
    listed = keys.where("listed").count()
    parts = max(1, math.ceil(listed * BITS_PER_KEY / 64 / most_words))
    part = lambda name, number: F.pmod(F.xxhash64(F.lit("part"), name), F.lit(parts)) == number
    if parts == 1:
        return rows.withColumn(out, Cascade.build(keys).contains(F.col(key)))
    return reduce(DataFrame.unionByName, [config.cut_lineage(rows.where(part(key, number)).withColumn(
        out, Cascade.build(keys.where(part("key", number))).contains(F.col(key))), "part") for number in range(parts)])


def noisy_hosts(pages: DataFrame) -> DataFrame:
    """Hosts of which many pages are noise: ordinary words buried in runs of symbols."""
    html = F.coalesce("html", F.lit(""))
    words = F.length(html) - F.length(F.replace(html, F.lit(" "))) + 1
    noise = (F.regexp_count(html, F.lit(SYMBOLS)) >= NOISY_WORDS * words).cast("double")
    return pages.groupBy(host_of(F.col("url")).alias("host")).agg(F.avg(noise).alias("noise")).where(
        (F.col("noise") >= NOISY_PAGES) & (F.col("host") != "")).select("host")


def blocked_host(host: Column, words: tuple[str, ...] = BLOCKED_WORDS) -> Column:
    """Whether one of the words between a host's hyphens and dots is blocked."""
    return F.arrays_overlap(F.split(host, "[-.]"), F.array(*map(F.lit, words)))


def judge(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES,
          most_words: int = MOST_WORDS) -> DataFrame:
    """Add host, path, rule and verdict to pages.

    The longest fitting rule decides; without one, hosts in ``listed`` (column
    ``host``) are blocked and all others allowed. Null addresses and those
    without ``://`` have an empty host and path and are allowed. Columns of the
    four names are replaced; repeated rows are each judged.
    """
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    marked = (pages.select(F.col("host").alias("key"), F.lit(False).alias("listed"), F.lit(True).alias("seen"))
              .union(listed.where(F.col("host").isNotNull()).select("host", F.lit(True), F.lit(False)))
              .groupBy("key").agg(F.max("listed").alias("listed"), F.max("seen").alias("seen"))
              .where("seen").drop("seen"))
    keys = config.cut_lineage(marked, "hosts")
    pages = mark_listed(pages, "host", keys, "_blocked", most_words)
    choice = longest_rule(F.col("host"), F.col("path"), rules)
    return pages.withColumn("_rule", choice).withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce(F.col("_rule.verdict"), F.when(F.col("_blocked"), "block").otherwise("allow")),
    }).drop("_rule", "_blocked")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address, with hosts listed for blocked words in their name or for noisy pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    named = pages.select(host_of(F.col("url")).alias("host")).where(blocked_host(F.col("host"))).distinct()
    found = judge(pages.select("page_id", "url"), named.union(noisy_hosts(pages)))
    return found.select("page_id", "host", "path", "rule", "verdict")
