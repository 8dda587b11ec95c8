"""Keyword search pages over attributed posts, with keyset cursors.

A search returns each match's most recent English posts (highest ids first), 50 per
page.  The cursor for the next page is the lowest id returned minus one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.functions import json as J
from matchpulse.operators.ranking import numbered_within


def english_posts(attributed: DataFrame, lang: str = "en") -> DataFrame:
    """One row per (match, post id) for posts with an integer id in one language, with
    the text of the post's earliest received line (ties: smaller line)."""
    posts = (attributed.filter("is_post")
             .withColumn("post_id", J.number_at(F.col("_v"), "$.id"))
             .filter(F.col("post_id").isNotNull()))
    first_text = posts.groupBy("post_id").agg(
        F.min(F.struct("received_at", "line", J.any_at(F.col("_v"), "$.text", "string").alias("text")))
        .alias("_f")).select("post_id", F.col("_f.text").alias("text"))
    members = (posts.filter(J.string_at(F.col("_v"), "$.lang") == lang)
               .select(F.explode("match_ids").alias("match_id"), "post_id").distinct())
    return members.join(first_text, "post_id")


def search_page(posts: DataFrame, cursors: DataFrame | None = None, page_size: int = 50) -> DataFrame:
    """The next ``page_size`` posts per match at or below each match's ``max_id`` cursor.

    The per-match limit is applied before the window's shuffle (Spark's window group
    limit), so a busy match ships at most ``page_size`` rows per partition.
    """
    if cursors is not None:
        posts = posts.join(cursors, "match_id", "left").filter(
            F.col("max_id").isNull() | (F.col("post_id") <= F.col("max_id"))).drop("max_id")
    w = Window.partitionBy("match_id").orderBy(F.col("post_id").desc())
    return (posts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= page_size)
            .select("match_id", F.col("rank").cast("int"), "post_id", "text"))


def next_cursors(page: DataFrame) -> DataFrame:
    return page.groupBy("match_id").agg((F.min("post_id") - 1).alias("max_id"))


def backfill_pages(posts: DataFrame, page_size: int = 50) -> DataFrame:
    """Every post with the page that returns it when paging by cursor until a page is empty.

    Paging by cursor visits posts in id order, so the page is fixed by the post's rank:
    ``1 + (rank - 1) div page_size``.  Ranks are computed without sorting a whole match
    in one task.
    """
    ranked = numbered_within(posts.select("match_id", "post_id"), "match_id", [F.col("post_id").desc()], "r")
    return ranked.select("match_id", "post_id",
                         (F.lit(1) + F.floor((F.col("r") - 1) / F.lit(page_size))).cast("int").alias("page"))
