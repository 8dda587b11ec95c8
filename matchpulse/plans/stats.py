"""Match statistics jobs over the processed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.functions import json as J
from matchpulse.functions.time import window_end
from matchpulse.operators import stats as S
from matchpulse.operators.authors import shared_authors
from matchpulse.plans.dimension import current_matches
from matchpulse.session import run_dir
from matchpulse.sources.tables import read_table
from matchpulse.sources.topics import table_stream
from matchpulse.streaming.jobs import start_closed_match_stats


def _processed(spark, root):
    return read_table(spark, root, "processed_posts")


def match_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """The flagship statistics as a batch over the whole processed table.

    The streaming job (``matchpulse.streaming.jobs.start_match_stats``) applies the same operator
    to the topic batch by batch; over a finished table both give these rows.
    """
    return S.match_stats(_processed(spark, root), current_matches(spark, root))


def match_detail(spark: SparkSession, root: str) -> DataFrame:
    m = current_matches(spark, root)
    return S.match_detail(S.match_totals(_processed(spark, root), m), m)


def engagement_rankings(spark: SparkSession, root: str) -> DataFrame:
    return S.engagement_rankings(match_detail(spark, root))


def team_engagement_totals(spark: SparkSession, root: str) -> DataFrame:
    m = current_matches(spark, root)
    return S.team_totals(S.match_totals(_processed(spark, root), m), m)


def match_sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    return S.sentiment_share(_processed(spark, root), current_matches(spark, root))


def language_mix_per_match(spark: SparkSession, root: str) -> DataFrame:
    return S.language_mix(_processed(spark, root), current_matches(spark, root))


def daily_match_volume(spark: SparkSession, root: str) -> DataFrame:
    return S.daily_volume(_processed(spark, root), current_matches(spark, root))


def top_reposted_posts(spark: SparkSession, root: str) -> DataFrame:
    return S.top_reposted(_processed(spark, root), current_matches(spark, root))


def orphan_match_rows(spark: SparkSession, root: str) -> DataFrame:
    return S.orphan_rows(_processed(spark, root), current_matches(spark, root))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return S.late_rows(_processed(spark, root))


def enqueue_latency_report(spark: SparkSession, root: str) -> DataFrame:
    return S.enqueue_latency(_processed(spark, root))


def original_post_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per match in which each original post counts once."""
    return S.original_engagement(_processed(spark, root), current_matches(spark, root))


def post_volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Windows whose mentions exceed three times the match's trailing median."""
    return S.volume_spikes(_processed(spark, root), current_matches(spark, root))


def author_match_graph(spark: SparkSession, root: str) -> DataFrame:
    """How many authors each pair of matches shares."""
    return shared_authors(S.base_rows(_processed(spark, root), current_matches(spark, root)))


def closed_match_stats(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Statistics of closed windows as a stream appends them, with one row for each row that came too late.

    ``work`` keeps the stream's state between runs; without it, each run starts afresh.
    """
    work = work or run_dir(spark, "closed-windows")
    start_closed_match_stats(table_stream(spark, root, "processed_posts"), lambda: current_matches(spark, root),
                             f"{work}/stats", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/stats/closed").drop("batch_id")


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct authors per match and window (HyperLogLog sketches of 2^14 registers)."""
    rows = S.base_rows(_processed(spark, root), current_matches(spark, root))
    author = J.any_at(J.parsed_object(F.col("full_tweet")), "$.user.id_str", "string")
    return rows.groupBy(F.col("idEvent").alias("match_id"), window_end("enqueued_time").alias("WindowEnd")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(F.hll_sketch_agg(author, 14)).cast("double").alias("authors"))


def approx_follower_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate follower quantiles per match (Greenwald-Khanna summaries, rank error 0.01%)."""
    rows = S.base_rows(_processed(spark, root), current_matches(spark, root))
    f = J.any_at(J.parsed_object(F.col("full_tweet")), "$.user.followers_count", "bigint")
    agg = rows.select("idEvent", f.alias("f")).filter(F.col("f").isNotNull()).groupBy(
        F.col("idEvent").alias("match_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("f", [0.5, 0.9, 0.99], 10000).alias("q"))
    return agg.select("match_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))



def _with_dim(sql: str) -> str:
    from matchpulse.plans.dimension import MATCH_DIMENSION_SQL
    return f"WITH m AS ({MATCH_DIMENSION_SQL}),\n" + sql


# DuckDB SQL for the flagship, used as an independent check.  Counts are digits with
# optional outer spaces; windows are (end - 5 minutes, end]; team hits test each
# non-empty space-separated word of the team name, case-insensitively.
MATCH_STATS_SQL = _with_dim("""
b AS (
  SELECT p.*, m.homeTeamName, m.awayTeamName,
         CASE WHEN regexp_matches(p.retweet_count, '^\\s*[0-9]+\\s*$') THEN TRY_CAST(trim(p.retweet_count) AS BIGINT) END AS rts,
         CASE WHEN regexp_matches(p.favorite_count, '^\\s*[0-9]+\\s*$') THEN TRY_CAST(trim(p.favorite_count) AS BIGINT) END AS favs,
         CAST(coalesce(len(list_filter(string_split(m.homeTeamName, ' '), lambda w: w <> '' AND contains(lower(p.full_text), lower(w)))) > 0, false) AS INT) AS home_hit,
         CAST(coalesce(len(list_filter(string_split(m.awayTeamName, ' '), lambda w: w <> '' AND contains(lower(p.full_text), lower(w)))) > 0, false) AS INT) AS away_hit,
         make_timestamp(((epoch_us(p.enqueued_time) - 1) // 300000000 + 1) * 300000000) AS WindowEnd
  FROM processed_posts p JOIN m ON p.idEvent = m.idEvent
  WHERE p.category = 'Football'),
g AS (
  SELECT WindowEnd, idEvent, positive, neutral, negative, count(*) AS match_mentions,
         CAST(sum(rts) AS BIGINT) AS match_rts, CAST(sum(favs) AS BIGINT) AS match_favorites,
         CAST(sum(positive) AS BIGINT) AS match_positive_count, CAST(sum(neutral) AS BIGINT) AS match_neutral_count,
         CAST(sum(negative) AS BIGINT) AS match_negative_count,
         CAST(sum(home_hit) AS BIGINT) AS home_mentions, CAST(sum(home_hit * favs) AS BIGINT) AS home_favorites,
         CAST(sum(home_hit * rts) AS BIGINT) AS home_rts,
         CAST(sum(away_hit) AS BIGINT) AS away_mentions, CAST(sum(away_hit * favs) AS BIGINT) AS away_favorites,
         CAST(sum(away_hit * rts) AS BIGINT) AS away_rts
  FROM b GROUP BY ALL)
SELECT g.idEvent AS match_id, m.strEvent AS match_name, m.dateEvent AS match_date, match_mentions, match_rts,
       match_favorites, match_positive_count, match_neutral_count, match_negative_count,
       m.strStadium AS match_stadium, m.strReferee AS match_referee, m.strThumb AS match_thumb,
       m.homeTeamName AS home_name, home_mentions, home_favorites, home_rts, m.homeTeamBadge AS home_logo,
       m.awayTeamName AS away_name, away_mentions, away_favorites, away_rts, m.awayTeamBadge AS away_logo,
       WindowEnd
FROM g JOIN m ON g.idEvent = m.idEvent
""")

MATCH_SENTIMENT_SHARE_SQL = _with_dim("""
b AS (SELECT p.* FROM processed_posts p WHERE p.category = 'Football' AND p.idEvent IN (SELECT idEvent FROM m)),
c AS (SELECT idEvent AS match_id, count(*) AS rows,
             count(*) FILTER (WHERE positive + neutral + negative = 1) AS scored,
             count(*) FILTER (WHERE positive = 1) AS positive, count(*) FILTER (WHERE neutral = 1) AS neutral,
             count(*) FILTER (WHERE negative = 1) AS negative
      FROM b GROUP BY idEvent)
SELECT *, CASE WHEN scored > 0 THEN positive / scored END AS positive_share,
       CASE WHEN scored > 0 THEN neutral / scored END AS neutral_share,
       CASE WHEN scored > 0 THEN negative / scored END AS negative_share
FROM c
""")

LANGUAGE_MIX_SQL = _with_dim("""
b AS (SELECT p.* FROM processed_posts p WHERE p.idEvent IN (SELECT idEvent FROM m))
SELECT idEvent AS match_id, language, count(*) AS rows, count(*) FILTER (WHERE category = 'Football') AS football_rows
FROM b GROUP BY idEvent, language
""")

ORPHAN_ROWS_SQL = _with_dim("""
b AS (SELECT p.* FROM processed_posts p WHERE p.category = 'Football'
      AND (p.idEvent IS NULL OR p.idEvent NOT IN (SELECT idEvent FROM m)))
SELECT idEvent, count(*) AS rows, min(enqueued_time) AS first_time, max(enqueued_time) AS last_time
FROM b GROUP BY idEvent
""")

LATE_ROWS_SQL = """
WITH o AS (
  SELECT sequence_number, enqueued_time, idEvent, category,
         make_timestamp(((epoch_us(enqueued_time) - 1) // 300000000 + 1) * 300000000) AS window_end,
         max(enqueued_time) OVER (ORDER BY sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 MINUTE AS watermark
  FROM processed_posts)
SELECT * FROM o WHERE watermark IS NOT NULL AND window_end <= watermark
"""

# Posts, not rows, carry engagement here: reposts repeat the original's running totals.
ORIGINAL_ENGAGEMENT_SQL = _with_dim("""
b AS (
  SELECT idEvent AS match_id, coalesce(full_tweet ->> '$.retweeted_status.id_str', full_tweet ->> '$.id_str') AS post_id,
         CASE WHEN regexp_matches(retweet_count, '^\\s*[0-9]+\\s*$') THEN TRY_CAST(trim(retweet_count) AS BIGINT) END AS rts,
         CASE WHEN regexp_matches(favorite_count, '^\\s*[0-9]+\\s*$') THEN TRY_CAST(trim(favorite_count) AS BIGINT) END AS favs
  FROM processed_posts
  WHERE category = 'Football' AND idEvent IN (SELECT idEvent FROM m) AND json_valid(full_tweet)),
p AS (SELECT match_id, post_id, max(rts) AS rts, max(favs) AS favs FROM b WHERE post_id IS NOT NULL GROUP BY ALL)
SELECT match_id, count(*) AS posts, CAST(sum(rts) AS BIGINT) AS rts, CAST(sum(favs) AS BIGINT) AS favorites
FROM p GROUP BY match_id
""")

VOLUME_SPIKES_SQL = _with_dim("""
w AS (
  SELECT idEvent AS match_id, make_timestamp(((epoch_us(enqueued_time) - 1) // 300000000 + 1) * 300000000) AS WindowEnd,
         count(*) AS mentions
  FROM processed_posts WHERE category = 'Football' AND idEvent IN (SELECT idEvent FROM m) GROUP BY ALL),
t AS (
  SELECT *, median(mentions) OVER (PARTITION BY match_id ORDER BY WindowEnd
                                   ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS trailing_median
  FROM w)
SELECT *, coalesce(mentions > 3 * trailing_median, false) AS is_spike FROM t
""")

SHARED_AUTHORS_SQL = _with_dim("""
a AS (
  SELECT DISTINCT idEvent, full_tweet ->> '$.user.id_str' AS author FROM processed_posts
  WHERE category = 'Football' AND idEvent IN (SELECT idEvent FROM m) AND json_valid(full_tweet))
SELECT x.idEvent AS match_a, y.idEvent AS match_b, count(*) AS shared_authors
FROM a x JOIN a y ON x.author = y.author AND x.idEvent < y.idEvent GROUP BY ALL
""")
