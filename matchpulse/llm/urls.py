"""URL filters: a configured list of host and path rules, and mined combinations of URL tokens.

Where no rule of the list fits, a URL is judged by association rules.  FP-growth finds token
combinations that are frequent among labelled URLs; those that are bad often enough, and often
enough among the bad, block.  Rules are matched through an inverted index from token to rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import ascii_lower, stored

BAD = "=bad"
RULES_SCHEMA = "rule_id long, tokens array<string>, confidence double, support double"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    ``rules`` is a configured list of (host, path, verdict).  A rule fits its host and all subdomains if the
    path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: its host's labels and their parts, and the words of its path and query.

    Numbers are left out, as they name single pages.
    """
    host = F.transform(F.split(url_host(url), r"[.\-]"), lambda t: F.concat(F.lit("host:"), t))
    rest = F.regexp_extract(F.lower(url), r"(?s)^.*?://[^/?#]*(.*)", 1)
    words = F.filter(F.split(rest, r"[^\p{L}\p{N}]+"), lambda t: (t != "") & ~t.rlike(r"^\p{N}+$"))
    return F.coalesce(F.array_distinct(F.concat(F.filter(host, lambda t: t != "host:"), words)),
                      F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, url_col: str = "url", bad_col: str = "bad", min_support: float = 0.002,
               min_confidence: float = 0.6, min_rows: int = 5) -> DataFrame:
    """Token combinations whose labelled URLs are bad with at least ``min_confidence``.

    A combination with the label must cover ``min_support`` of the labelled rows, and at least ``min_rows``.  A rule
    that contains a more general one is pruned.  Rows with a null label are left out; without labels there are no rules.
    """
    baskets = stored(labelled.filter(F.col(bad_col).isNotNull()).select(F.array_union(
        url_tokens(F.col(url_col)), F.when(F.col(bad_col), F.array(F.lit(BAD))).otherwise(
            F.array().cast("array<string>"))).alias("items")), "url-baskets")
    n = baskets.count()
    if not n:
        return labelled.sparkSession.createDataFrame([], RULES_SCHEMA)
    support = min(1.0, max(min_support, min_rows / n))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = stored(model.associationRules.filter(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.array_sort("antecedent").alias("tokens"),
        "confidence", "support"), "url-rules")
    # A shorter rule that is part of a longer one shares a token with it.
    index = rules.select("rule_id", F.explode("tokens").alias("token"), F.size("tokens").alias("size"))
    general = index.alias("a").join(index.alias("b"), "token").filter("a.size < b.size").groupBy(
        F.col("a.rule_id").alias("short"), F.col("b.rule_id").alias("rule_id")).agg(
        F.count("*").alias("shared"), F.first("a.size").alias("size")).filter("shared = size")
    return rules.join(general.select("rule_id").distinct(), "rule_id", "left_anti").select(
        "rule_id", "tokens", "confidence", "support")


def match_rules(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """The distinct URLs that hold all tokens of some rule."""
    postings = rules.select("rule_id", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    tokens = urls.select(url_col).distinct().withColumn("token", F.explode(url_tokens(F.col(url_col))))
    return tokens.join(postings, "token").groupBy(url_col, "rule_id").agg(
        F.count("*").alias("held"), F.first("size").alias("size")).filter("held = size").select(url_col).distinct()


def judge_urls(pages: DataFrame, listed: Sequence[tuple[str, str, str]], mined: DataFrame,
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each row.

    The list decides first; elsewhere a URL is blocked if a mined rule matches it.  A null URL, or one without
    ``://``, has an empty host and path, fits no rule, and is allowed.  Columns of those names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    bad = match_rules(pages, mined, url_col).select(F.col(url_col).alias("_bad"))
    url = F.col(url_col)
    placed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    placed = placed.withColumn("_listed", listed_rule(F.col("host"), F.col("path"), listed))
    return placed.join(bad, url == F.col("_bad"), "left").select(
        *pages.columns, "host", "path", F.col("_listed.rule").alias("rule"),
        F.coalesce("_listed.verdict", F.when(F.col("_bad").isNotNull(), "block").otherwise("allow")).alias("verdict"))
