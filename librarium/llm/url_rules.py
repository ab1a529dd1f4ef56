"""Allow and block rules for URLs, looked up by hashed host and path expressions.

A rule names a host, which covers its subdomains, and the start of a path.
Each URL is expanded into the host-suffix and path-prefix expressions that a
rule of the given set could have, and each expression is looked up by the
first characters of its digest. The full digest confirms a hit, and the
longest rule decides. The rules are joined, never sent as a whole: a set of
any size works, and a small one is broadcast by its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that the join compares.
PREFIX_DIGITS = 8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` holds ``host``, ``path`` and ``verdict``. A rule fits its host
    and all subdomains where the URL's path starts with the rule's. Of several,
    the longest text of host and path wins, then the longer host, then
    ``block``. Without a rule, ``rule`` is null and the verdict is ``default``.
    A null URL has an empty host and path. Repeated rows are all kept; other
    columns are ignored.
    """
    known = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
        F.col("verdict").alias("rule_verdict"), _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"))
    # The shapes that rules have: a few numbers, however many rules there are.
    shapes = known.agg(F.sort_array(F.collect_set("labels")), F.sort_array(F.collect_set("path_length"))).first()
    urls = pages.select(F.col(id_column).alias("id"), F.coalesce(url_host(F.col(url_column)), F.lit("")).alias("host"),
                        F.coalesce(url_path(F.col(url_column)), F.lit("")).alias("path"))
    if not shapes[0]:
        return urls.select(F.col("id").alias(id_column), "host", "path", F.lit(None).cast("string").alias("rule"),
                           F.lit(default).alias("verdict"))
    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in shapes[0]]))
    prefixes = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in shapes[1]]))
    looked_up = (urls.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
                     .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
                     .select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest"))
                     .withColumn("start", F.left("digest", F.lit(PREFIX_DIGITS))))
    rank = F.struct(F.length("rule").alias("length"), "host_length", (F.col("rule_verdict") == "block").alias("blocks"),
                    "rule", "rule_verdict")
    # One row per digest prefix; a prefix holds the few rules whose digests happen to start alike.
    ranked = known.groupBy("rule_digest").agg(F.max(rank).alias("rank"))
    by_start = (ranked.groupBy(F.left("rule_digest", F.lit(PREFIX_DIGITS)).alias("start"))
                      .agg(F.collect_list(F.struct("rule_digest", "rank")).alias("alike")))
    confirmed = F.filter("alike", lambda rule: rule["rule_digest"] == F.col("digest"))
    best = (looked_up.join(by_start, "start").select("host", "path", F.explode(confirmed).alias("hit"))
                     .groupBy("host", "path").agg(F.max("hit.rank").alias("best")))
    return (urls.join(best, ["host", "path"], "left")
                .select(F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
                        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))
