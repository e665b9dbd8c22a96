"""URL verdicts from rules that are indexed by a literal token, so that a URL meets few regular expressions."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import lower_ascii, stored

SEPARATORS = "[^A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for addresses (host and path, without scheme) that match ``pattern``.

    ``tokens`` are alphanumeric strings that stand complete, between other
    characters, in every matching address; with none, the rule is tried on
    every URL. ``address`` is set for rules that name a host and path.
    """

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    address: str | None = None


def host_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host, its subdomains and all paths that start with ``path``."""
    complete = re.sub("[A-Za-z0-9]+$", "", path)  # the last token of a path may go on in a URL
    tokens = tuple(t for t in re.split(SEPARATORS, f"{host}/{complete}") if t)
    return UrlRule(verdict, rf"^([^/]*\.)?{re.escape(host + path)}", tokens, host + path)


def host_word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for hosts that have ``word`` between dots and hyphens."""
    return UrlRule(verdict, rf"^([^/]*[.-])?{re.escape(word)}([.-]|/|$)", (word,))


#: Words that hosts of spam, gambling and adult sites carry.
BLOCKED_HOST_WORDS = ("spam", "casino", "poker", "porn", "xxx", "escort", "viagra", "malware", "phishing", "warez")


def _address(url: Column) -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def rule_table(spark: SparkSession, rules: list[UrlRule]) -> DataFrame:
    """The rules as a stored table, so that plans don't grow with them."""
    fields = "verdict:string,pattern:string,tokens:array<string>,address:string"
    parsed = F.from_json(F.lit(json.dumps([asdict(r) for r in rules])), f"array<struct<{fields}>>")
    return stored(spark.range(1).select(F.inline(parsed)), "url-rules")


def judge_urls(pages: DataFrame, rules: list[UrlRule] | DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every row's URL.

    ``rules`` are a list or a table like ``rule_table``'s, of any length.
    Rules with an address win over other patterns, longer ones over shorter
    ones, and "block" over "allow" where both are equally long. A URL that no
    rule matches is allowed. A null URL, or one without "://", has an empty
    host and path. URLs are judged once each and the verdicts joined back, so
    repeated rows and URLs of a busy host cost little. Columns of ``pages``
    other than ``key`` and ``url`` are not read.
    """
    asked = pages.select(pages[key].alias("key"), pages[url].alias("url"))
    host, path = _address(F.col("url"))
    tokens = F.explode(F.array_union(F.split("address", SEPARATORS), F.array(F.lit(""))))
    urls = stored(
        asked.filter("url IS NOT NULL").select("url").distinct().withColumn("address", F.concat(host, path)), "urls"
    )
    located = urls.select("url", "address", tokens.alias("token"))

    table = rules if isinstance(rules, DataFrame) else rule_table(pages.sparkSession, rules)
    rule_tokens = table.select(
        "verdict", "pattern", table["address"].alias("rule"), F.explode_outer("tokens").alias("token")
    ).fillna("", "token")
    counts = located.join(rule_tokens.select("token").distinct(), "token").groupBy("token").count()
    index = stored(
        rule_tokens.join(counts, "token", "left")
        .groupBy("verdict", "pattern", "rule")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token"))["token"].alias("token")),
        "url-rule-index",
    )

    priority = F.struct(
        F.col("rule").isNotNull().alias("named"),
        F.coalesce(F.length("rule"), F.length("pattern")).alias("length"),
        (F.col("verdict") == "block").alias("blocks"),
        "rule", "verdict", "pattern",
    )
    judged = stored(
        located.join(index, "token")
        .filter(F.regexp_like("address", F.col("pattern")))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.verdict", "best.pattern"),
        "url-verdicts",
    )
    return asked.join(judged, "url", "left").select(
        F.col("key").alias(key),
        host.alias("host"),
        path.alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        "pattern",
    )
