"""Judge URLs by lists of host and path rules.

Each URL becomes the expressions that a rule for it could have: every suffix
of its host with every prefix of its path. Expressions and rules meet in an
equi-join on a short hash prefix. Full digests then confirm the match, and
the longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX = 8  # 32 bits of the SHA-256 digest


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _runs(last: Column, make) -> Column:
    """``make(i)`` for i from 1 to ``last``; empty when ``last`` is 0."""
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), make)) \
        .otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """``key, host, path, rule, verdict`` for each row of ``pages``.

    ``rules`` has ``host, path, verdict`` (allow or block). A rule fits its
    host and all subdomains. Its path must be empty or begin with ``/``; one
    that ends with ``/`` fits every path below it, any other the same path
    only. The longest host and path wins, then the longer host, then block.
    Without a fitting rule, ``rule`` is null and ``verdict`` is ``default``.
    Repeated rows come back as often as they were there; null urls have an
    empty host and path. Other columns of either table are ignored.
    """
    rules = rules.select(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         (F.col("verdict") == "block").cast("long").alias("block")).na.drop()
    # no URL needs more labels or folders than the longest rule has: two numbers
    labels, folders = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)),
        F.coalesce(F.max(F.size(F.split("path", "/")) - 1), F.lit(0))).first()
    rules = rules.select(
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"),
        (F.shiftleft(F.length("host").cast("long") + F.length("path"), 32)
         + F.shiftleft(F.length("host").cast("long"), 1) + F.col("block")).alias("weight"))
    rules = rules.withColumn("prefix", F.substring("digest", 1, PREFIX_HEX))

    host_parts, path_parts = F.split("host", r"\.", -1), F.split("path", "/", -1)
    hosts = _runs(F.least(F.size(host_parts), F.lit(labels)),
                  lambda i: F.array_join(F.slice(host_parts, F.size(host_parts) - i + 1, i), "."))
    below = _runs(F.least(F.size(path_parts) - 1, F.lit(folders)),
                  lambda i: F.concat(F.array_join(F.slice(path_parts, F.lit(1), i), "/"), F.lit("/")))
    paths = F.array_distinct(F.concat(F.array(F.lit(""), F.col("path")), below))

    judged = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"))
    expressions = (judged
                   .select("*", F.posexplode_outer(hosts).alias("host_no", "a_host"), paths.alias("paths"))
                   .select("*", F.posexplode("paths").alias("path_no", "a_path")).drop("paths")
                   .withColumn("digest", F.sha2(F.concat_ws("\n", "a_host", "a_path"), 256))
                   .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX)))
    first = (F.coalesce("host_no", F.lit(0)) == 0) & (F.col("path_no") == 0)
    # one row per prefix, so that no expression is repeated by the join
    listed = rules.groupBy("prefix").agg(F.collect_set(F.struct("digest", "weight")).alias("listed"))
    confirmed = F.array_max(F.transform(F.filter("listed", lambda r: r["digest"] == F.col("digest")),
                                  lambda r: r["weight"]))
    best = (expressions.join(listed, "prefix", "left").withColumn("weight", confirmed)
            .groupBy("key", "host", "path")
            .agg(F.max("weight").alias("weight"), F.count(F.when(first, 1)).cast("int").alias("copies")))
    host_length = F.shiftright(F.col("weight").bitwiseAND((1 << 32) - 1), 1).cast("int")
    length = F.shiftright("weight", 32).cast("int")
    rule = F.concat(F.expr("right(host, h)"), F.expr("left(path, n - h)"))
    return (best.withColumn("h", host_length).withColumn("n", length)
            .withColumn("rule", F.when(F.col("weight").isNotNull(), rule))
            .withColumn("verdict", F.when(F.col("weight").isNull(), default)
                        .when(F.col("weight") % 2 == 1, "block").otherwise("allow"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(F.col("key").alias(key), "host", "path", "rule", "verdict"))
