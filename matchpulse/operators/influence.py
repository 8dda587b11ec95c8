"""Influence of authors in the graph of who reposts whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.functions import json as J
from matchpulse.session import run_dir
from matchpulse.sources.versions import replace_table


def repost_links(processed: DataFrame) -> DataFrame:
    """Distinct (``reposter``, ``author``) pairs of different users."""
    post = J.parsed_object(F.col("full_tweet"))
    return processed.select(
        J.any_at(post, "$.user.id_str", "string").alias("reposter"),
        J.any_at(post, "$.retweeted_status.user.id_str", "string").alias("author")).filter(
        "reposter != author").distinct()


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """PageRank of every linked user: ``user_id``, ``reposters`` and ``influence`` (all sum to 1).

    A user without outgoing links passes their value on to everybody alike.  That scales all values by one factor, so
    it is left out of the rounds and made up for at the end.  Each round passes on only what the last one
    added, and is stored, so a lost executor never repeats earlier rounds.  The rounds end when none adds more than
    ``tolerance`` to any value, relative to that value.
    """
    spark = links.sparkSession
    work = run_dir(spark, "influence")
    links = replace_table(links, f"{work}/links")
    outgoing = links.groupBy("reposter").agg(F.count(F.lit(1)).alias("_links"))
    shares = replace_table(links.join(outgoing, "reposter").select(
        "reposter", "author", (damping / F.col("_links")).alias("share")), f"{work}/shares")
    ends = F.explode(F.array(F.struct(F.col("reposter").alias("user_id"), F.lit(0).alias("n")),
                             F.struct(F.col("author").alias("user_id"), F.lit(1).alias("n"))))
    scores = links.select(ends.alias("end")).groupBy("end.user_id").agg(F.sum("end.n").alias("reposters")).select(
        "user_id", "reposters", F.lit(1.0).alias("value"), F.lit(1.0).alias("gain"))
    while True:
        passed = shares.join(scores.filter("gain > 0").select(F.col("user_id").alias("reposter"), "gain"), "reposter").groupBy(
            F.col("author").alias("user_id")).agg(F.sum(F.col("gain") * F.col("share")).alias("_passed"))
        gain = F.coalesce("_passed", F.lit(0.0))
        scores = replace_table(scores.join(passed, "user_id", "left").select(
            "user_id", "reposters", (F.col("value") + gain).alias("value"), gain.alias("gain")), f"{work}/scores")
        most, total = scores.agg(F.max(F.col("gain") / F.col("value")), F.sum("value")).first()
        if (most or 0) <= tolerance:
            return scores.select("user_id", "reposters", (F.col("value") / F.lit(total)).alias("influence"))
