"""Allow and block rules for URLs, found by equality joins on short hashes.

A rule is a host and the beginning of a path.  It fits its host and all subdomains
when the URL's path begins with the rule's.  Each URL is expanded into the host
suffixes and path prefixes that some rule could have, judged by their number of
labels and characters.  Their hashes meet the rules' on a short prefix, the full
digest confirms the match, and the longest matching rule decides.  Equal addresses
are expanded once.  All work is done with SQL functions in the JVM.

Defined results for unusual rows: a missing URL, and one without "://", has an empty
host and path.  Of equally long rules the one with the longer host wins, then a block.
Rules without a host are ignored, and missing rule paths are empty.
Repeated rows each get the same result.  Without rules every URL gets the default.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import shuffled

ALLOW, BLOCK = "allow", "block"
# Hexadecimal digits of a digest that take part in the join.
SHORT = 8
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def address(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL."""
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, _ADDRESS, 1)), F.regexp_extract(url, _ADDRESS, 2)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _digests(expression: Column) -> list[Column]:
    digest = F.sha2(expression, 256)
    return [F.substring(digest, 1, SHORT).alias("short"), digest.alias("digest")]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has the columns host, path and verdict ("allow" or "block").  ``rule``
    is the host and path of the rule that decided, or null.
    """
    known = rules.where("host != ''").select(_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    # One row per number of labels and characters: as many as there are kinds of rules, not rules.
    shapes = known.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("size")).distinct().collect()
    host, path = address(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    expressions = F.array(*(F.when((_labels(F.col("host")) >= labels) & (F.length("path") >= size), F.concat(
        F.substring_index("host", ".", -labels), F.substring("path", 1, size))) for labels, size in shapes)).cast("array<string>")
    asked = rows.select("host", "path").distinct().select("host", "path", F.explode(F.array_compact(expressions)).alias("expression"))
    listed = known.select(F.concat("host", "path").alias("rule"), "verdict", F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
        (F.col("verdict") == BLOCK).alias("blocks")).alias("rank"), *_digests(F.concat("host", "path")))
    hits = asked.select("host", "path", *_digests(F.col("expression"))).join(
        listed.withColumnRenamed("digest", "confirmed"), "short").where("digest = confirmed")
    found = hits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), "rank").alias("best"))
    return shuffled(rows).join(found, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
