"""URL filtering by host and path rules.

A URL is expanded into expressions: every suffix of its host with as many labels as some
rule's host, combined with every prefix of its path that is as long as some rule's path. Expressions
meet the rules in an equi-join on the first 32 bits of their SHA-256 digest; the whole
digest then confirms the hit. Of the rules that fit, the longest wins.

Each distinct (host, path) is expanded once, however many pages have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (verdict, host, path)
DEFAULT_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
DEFAULT_VERDICT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def split_url(url):
    """(host, path) of a URL column: the host follows the first ``://`` and has A-Z in lower
    case, the path follows the host up to ``?``, ``#`` or the end. Both are empty when the
    URL is NULL or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row per page: (page_id, host, path, rule, verdict).

    ``rules`` has (verdict, host, path). A rule fits its host and all subdomains when the
    URL's path starts with the rule's. Equally long rules: the longer host wins, then
    ``block``. Pages that no rule fits have a NULL rule and the default verdict.
    """
    rules = rules.select("verdict", "host", "path").dropna().distinct()

    def sizes(size):  # different sizes of the rules, bounded by the longest rule
        return sorted(r.n for r in rules.select(size.alias("n")).distinct().collect())

    cuts, depths = sizes(F.length("path")), sizes(F.size(F.split("host", r"\.")))
    text = F.concat("host", "path")
    known = rules.select(
        text.alias("rule"), "verdict", F.length("host").alias("host_length"), F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("_digest")
    ).withColumn("_prefix", F.substring("_digest", 1, 8))

    split = pages.select("page_id", *[c.alias(n) for c, n in zip(split_url(F.col("url")), ("host", "path"))])
    distinct = split.select("host", "path").distinct().where("host <> ''")
    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in depths]))
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in cuts]), lambda p: p.isNotNull())
    expressions = (
        distinct.withColumn("_suffix", F.explode(suffixes))
        .withColumn("_start", F.explode(prefixes))
        .select("host", "path", F.sha2(F.concat_ws("\n", "_suffix", "_start"), 256).alias("_whole"))
        .withColumn("_short", F.substring("_whole", 1, 8))
    )
    hits = expressions.join(known, expressions["_short"] == known["_prefix"]).where("_whole = _digest")
    rank = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")
    best = hits.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.max(rank).alias("_best"))
    judged = split.join(best, (split["host"] == best["_host"]) & (split["path"] == best["_path"]), "left")
    return judged.select(
        "page_id", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict")
    )
