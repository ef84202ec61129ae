"""Judging URLs by a list of host and path rules.

A rule is a host and the start of a path, such as ``example.net/en/``.  It
fits its host and all subdomains.  Each rule is indexed under its rarest
literal token, a host label or a whole path segment.  A URL's own tokens fetch
the rules that could fit, and only those run their regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = "[./]"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_index(rules: DataFrame) -> DataFrame:
    """Rules (rule, verdict) with the pattern they stand for and their rarest token.

    A rule's last path segment may go on in a URL unless a slash ends it, so it
    is no token.  A rule without any token is found under the empty one, which
    every URL has.
    """
    pattern = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), F.regexp_replace("rule", r"([^\p{L}\p{N}_/])", r"\\$1"))
    split = F.split("rule", SEPARATORS)
    whole = F.filter(F.slice(split, 1, F.size(split) - 1), lambda t: t != "")
    tokens = (
        rules.dropna(subset=["rule"])
        .distinct()
        .withColumn("pattern", pattern)
        .withColumn("token", F.explode(F.when(F.size(whole) > 0, F.array_distinct(whole)).otherwise(F.array(F.lit("")))))
    )
    uses = tokens.groupBy("token").agg(F.count("*").alias("uses"))
    return (
        tokens.join(uses, "token")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(F.struct("uses", "token"))["token"].alias("token"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """pages with ``host``, ``path``, ``rule`` and ``verdict``.

    Of the rules that fit, the longest wins, and of equally long ones the first
    in alphabetical order.  Where none fits, ``rule`` is null and ``verdict``
    is ``default``; so it is for null URLs and those without ``://``, whose
    host and path are empty.  Columns of these names are replaced.  Rules are
    matched once for each URL, and a URL that many rows share is no hot key:
    its matches are summed up before the shuffle.
    """
    pages = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    address = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.split(address, SEPARATORS), F.array(F.lit(""))))
    fitting = (
        pages.select("host", "path", F.explode(tokens).alias("token"))
        .join(rule_index(rules), "token")
        .where(F.rlike(address, F.col("pattern")))
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.length("rule")).alias("short"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", F.col("best.verdict").alias("verdict"))
    )
    return (
        pages.drop("rule", "verdict")
        .join(fitting, ["host", "path"], "left")
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    )
