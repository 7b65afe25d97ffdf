"""Allow and block rules for addresses, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path; it holds for the host, all its subdomains and every
path with that start. Each address is expanded into the expressions that a rule could have: a
suffix of its host with as many labels as some rule's host, and a prefix of its path as long as
that rule's. Expressions meet rules in an equi-join on the first four bytes of their SHA-256
digests, the full digests confirm the match, and the longest matching rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str | Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str | Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has text columns ``host``, ``path`` and ``verdict``; rules without a host are void,
    and of equal rules the one with the lesser verdict counts (allow before block). Addresses
    without a rule, null ones included, get a null ``rule`` and the verdict ``default``. Columns of
    ``pages`` with the names of the new ones are replaced.
    """
    rules = (rules.where(F.col("host") != "")
             .select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .groupBy("host", "path").agg(F.min("verdict").alias("verdict")))
    shapes = rules.select(labels("host").alias("labels"), F.length("path").alias("letters")).distinct().collect()
    keyed = rules.select(F.concat("host", "path").alias("rule"), "verdict")
    keyed = keyed.withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, 8))

    pages = pages.drop("host", "path", "rule", "verdict")
    known = pages.select(F.col(url).alias("address")).distinct()  # copies of an address are judged once
    known = known.withColumns({"host": host_of("address"), "path": path_of("address")})
    forms = [F.when((labels("host") >= shape["labels"]) & (F.length("path") >= shape["letters"]),
                    F.concat(F.substring_index("host", ".", -shape["labels"]), F.substring("path", 1, shape["letters"])))
             for shape in shapes]
    empty = F.array().cast("array<string>")
    expressions = (known.select("address", F.explode(F.array_compact(F.array(*forms)) if forms else empty).alias("form"))
                   .withColumn("form_digest", F.sha2("form", 256))
                   .withColumn("short", F.substring("form_digest", 1, 8)))
    matches = (expressions.join(keyed, "short").where("form_digest = digest")
               .groupBy("address").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
               .select("address", "best.rule", "best.verdict"))
    return (pages.join(matches, F.col(url) == F.col("address"), "left").drop("address")
            .withColumns({"host": host_of(url), "path": path_of(url),
                          "verdict": F.coalesce("verdict", F.lit(default))}))
