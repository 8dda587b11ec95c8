"""Feed jobs: ingestion, attribution reports, de-duplication, recency and search."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.operators import feed as FD
from matchpulse.operators import ledger as L
from matchpulse.operators import recency as R
from matchpulse.operators import search as SR
from matchpulse.plans.dimension import build_match_keywords
from matchpulse.session import run_dir
from matchpulse.sources.tables import read_table
from matchpulse.sources.versions import read_current, replace_table


def attributed_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line classified; posts attributed with the keywords in force when received."""
    return FD.attributed_posts(read_table(spark, root, "feed_lines"), read_table(spark, root, "fixture_feed"),
                               read_table(spark, root, "team_feed"), read_table(spark, root, "team_aliases"))


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """Attributed posts, one row per post and match, as published to the raw topic."""
    return FD.ingest_rows(attributed_feed(spark, root))


def attribution_coverage(spark: SparkSession, root: str) -> DataFrame:
    return FD.attribution_coverage(attributed_feed(spark, root))


def keyword_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    return FD.keyword_hit_counts(read_table(spark, root, "feed_lines"), build_match_keywords(spark, root))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return FD.feed_quality(read_table(spark, root, "feed_lines"))


def dedupe_against_ledger(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """New posts of the feed (one row per new id), whose ids are added to the ledger.

    The ledger is the landed ``seen_ids`` with what earlier runs appended under ``ledger`` (a new one unless named).
    """
    ledger = ledger or run_dir(spark, "seen-ids")
    seen = read_table(spark, root, "seen_ids").select("value").unionByName(L.read_ledger(spark, ledger).select("value"))
    fresh = replace_table(L.dedupe_against(read_table(spark, root, "feed_lines"), seen), run_dir(spark, "new-posts"))
    L.append_ids(fresh, ledger, uuid.uuid4().hex[:12], 0)
    return fresh


def dedupe_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each post id once, from its earliest line: what the de-duplicating stream emits over
    the whole feed (``matchpulse.streaming.jobs.start_dedupe`` runs it incrementally)."""
    return L.first_line_per_id(L.posts_with_ids(read_table(spark, root, "feed_lines")))


def compact_seen_ledger(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The landed seen ids, each once, stored as a new version that readers switch to in one step."""
    return replace_table(L.compact(read_table(spark, root, "seen_ids")), store or run_dir(spark, "compact-ids"))


def filter_recent(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_recent(read_table(spark, root, "feed_lines"))


def load_increment(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Posts accepted by the daily runs since the high-water mark under ``store``, which then moves on.

    The mark is the latest time at which a line read so far was received, so lines that land later on the same day are
    loaded by the next run.  Without a stored mark all days are loaded.  The mark is written after the posts, so a run
    that is lost repeats.
    """
    store = store or run_dir(spark, "daily-load")
    lines = read_table(spark, root, "feed_lines")
    mark = read_current(spark, f"{store}/mark")
    if mark is not None:
        lines = lines.filter(F.col("received_at") > F.lit(mark.first()["received_at"]))
    accepted = replace_table(R.daily_increments(lines), f"{store}/posts")
    last = lines.agg(F.max("received_at").alias("received_at")).filter("received_at IS NOT NULL")
    if not last.isEmpty():
        replace_table(last, f"{store}/mark")
    return accepted


def _english(spark, root):
    return SR.english_posts(attributed_feed(spark, root))


def search_match_posts(spark: SparkSession, root: str) -> DataFrame:
    return SR.search_page(_english(spark, root))


def next_page_cursors(spark: SparkSession, root: str) -> DataFrame:
    return SR.next_cursors(search_match_posts(spark, root))


def paged_search_backfill(spark: SparkSession, root: str) -> DataFrame:
    return SR.backfill_pages(_english(spark, root))


# DuckDB SQL checks.
FEED_QUALITY_SQL = """
WITH v AS (
  SELECT line, CASE WHEN ltrim(line, ' \t\n\r') LIKE '{%' AND json_valid(line) THEN line END AS j
  FROM feed_lines),
k AS (
  SELECT line, j,
    CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
         WHEN j IS NULL THEN 'malformed'
         WHEN json_exists(j, '$.delete') THEN 'delete'
         WHEN json_exists(j, '$.limit') THEN 'limit'
         WHEN json_type(j, '$.text') = 'VARCHAR' THEN 'post'
         ELSE 'other' END AS kind
  FROM v)
SELECT kind, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
       CASE WHEN kind = 'post' THEN count(DISTINCT CASE WHEN json_type(j, '$.id_str') = 'VARCHAR'
                                                        THEN j ->> '$.id_str' END) END AS distinct_ids
FROM k GROUP BY kind
"""

DEDUPE_AGAINST_LEDGER_SQL = """
WITH v AS (
  SELECT received_at, line, CASE WHEN ltrim(line, ' \t\n\r') LIKE '{%' AND json_valid(line) THEN line END AS j
  FROM feed_lines),
p AS (
  SELECT received_at, line, j ->> '$.id_str' AS id_str FROM v
  WHERE json_type(j, '$.text') = 'VARCHAR' AND json_type(j, '$.id_str') = 'VARCHAR'),
n AS (SELECT * FROM p WHERE id_str NOT IN (SELECT value FROM seen_ids))
SELECT id_str, received_at, line FROM (
  SELECT *, row_number() OVER (PARTITION BY id_str ORDER BY received_at, line) AS rn FROM n) WHERE rn = 1
"""

COMPACT_LEDGER_SQL = "SELECT DISTINCT value FROM seen_ids"
