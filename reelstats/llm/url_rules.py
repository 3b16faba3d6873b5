"""Allow and block rules for URLs, found through an index of their rarest words.

Every rule is a regular expression with the words that any URL it fits must contain. The
rule is filed under the one of these that fewest URLs have. A URL's own words then fetch
the few rules that may fit it, and only those expressions run.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.frames import unused_name

ALLOW, BLOCK = "allow", "block"
_BREAKS = "[^A-Za-z0-9]+"
_RULES = ("array<struct<id: int, rule: string, verdict: string, pattern: string, words: array<string>, "
          "length: int>>")


class Rule(NamedTuple):
    """``pattern`` is searched in host and path, written together, of URLs that have all
    ``words``. Rules with a ``name`` go before others, then longer ones before shorter."""

    name: str | None
    verdict: str
    pattern: str
    words: list[str]
    length: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host, its subdomains and the paths below, written `example.org/news/`."""
    host, slash, path = site.partition("/")
    # The last word of a path may go on in the URL, so it can't be looked up.
    words = host.split(".") + re.split(_BREAKS, path)[:-1]
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{_literal(host.lower() + slash + path)}",
                [w for w in words if w], len(site))


def host_word_rule(verdict: str, word: str) -> Rule:
    """A rule for hosts that have ``word`` between dots or hyphens."""
    return Rule(None, verdict, rf"^(?:[^/]*[.-])?{_literal(word)}(?:[.-]|/|$)", [word], len(word))


def _literal(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


#: Words of host names that sell, gamble, deceive or show adult content.
BLOCKED_HOST_WORDS = """
    adult bet betting casino cams escort gambling hentai malware payday phishing pills poker porn porno
    sex slots spam spamfarm torrent viagra warez xxx
""".split()


def words(text) -> F.Column:
    return F.array_remove(F.array_distinct(F.split(text, _BREAKS)), "")


def with_address(pages: DataFrame, url: str, host: str, path: str) -> DataFrame:
    """Add a URL's host (A-Z lower-cased) and path; both are empty without a `://`."""
    value = F.coalesce(F.col(url), F.lit(""))
    rest = F.when(F.locate("://", value) > 0, F.expr("substring({0}, locate('://', {0}) + 3)".format(
        f"coalesce(`{url}`, '')"))).otherwise("")
    name = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return pages.withColumns({
        host: F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        path: F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def matching_rules(spark: SparkSession, addresses: DataFrame, rules: list[Rule]) -> DataFrame:
    """The winning rule of each distinct `address` that any rule fits: `address`, `rule`,
    `verdict`."""
    rows = [{"id": i, "rule": r.name, **r._asdict()} for i, r in enumerate(rules)]
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), _RULES)))
    distinct = addresses.select("address").distinct()
    found = distinct.select("address", F.explode(words(F.col("address"))).alias("word"))
    needed = table.select("id", F.explode("words").alias("word"))
    counts = found.join(needed.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = (needed.join(counts, "word", "left").groupBy("id").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))["word"].alias("word")))
    index = table.drop("words").join(rarest, "id")
    best = F.struct(F.col("rule").isNotNull().alias("named"), "length", F.col("verdict") == BLOCK,
                    "rule", "verdict")
    return (found.join(index, "word").where(F.rlike("address", "pattern"))
            .groupBy("address").agg(F.max(best).alias("best"))
            .select("address", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row.

    The longest site rule that fits wins; without one, blocked host words decide, else
    ``default``. ``rule`` names the site rule and is NULL without one. NULL URLs and those
    without a `://` have an empty host and path and get ``default``. If a column's name is
    taken, an underscore is added to the new one's.
    """
    host, path, rule, verdict = (unused_name(pages, n) for n in ("host", "path", "rule", "verdict"))
    parsed = with_address(pages, url, host, path)
    address = unused_name(parsed, "address")
    parsed = parsed.withColumn(address, F.concat(host, path))
    every = rules + [host_word_rule(BLOCK, w) for w in BLOCKED_HOST_WORDS]
    matched = matching_rules(pages.sparkSession, parsed.select(F.col(address).alias("address")), every).toDF(
        address, rule, verdict)
    return (parsed.join(matched, address, "left")
            .withColumn(verdict, F.coalesce(verdict, F.lit(default))).drop(address)
            .select(*pages.columns, host, path, rule, verdict))
