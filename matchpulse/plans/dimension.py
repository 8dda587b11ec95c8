"""Dimension jobs: the match dimension, its keywords and the feed histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.functions.time import utc_date
from matchpulse.operators import dimension as D
from matchpulse.session import run_dir
from matchpulse.sources.files import (
    read_all_snapshots, read_csv_table, read_latest_snapshot, write_dimension_snapshot)
from matchpulse.sources.tables import read_table
from matchpulse.sources.versions import read_current, replace_table


def current_matches(spark: SparkSession, root: str) -> DataFrame:
    return D.build_matches(read_table(spark, root, "fixture_feed"), read_table(spark, root, "team_feed"))


def build_match_dimension(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The current match dimension with each match's comma-joined keywords.

    It is written under ``store`` as a CSV snapshot dated by the latest fixture pull; snapshots of other days stay.
    """
    day = read_table(spark, root, "fixture_feed").agg(F.to_date(F.max("pulled_at"))).first()[0]
    store = store or run_dir(spark, "match-dimension")
    write_dimension_snapshot(current_matches(spark, root), store, day or dt.date.min)
    return read_latest_snapshot(spark, store, D.MATCH_COLUMNS)


def parse_team_aliases(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_alias_lines(read_table(spark, root, "team_aliases"))


def build_match_keywords(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Keyword pieces of every current match plus their team-alias variants, stored as the keyword table."""
    return replace_table(D.expand_keywords(current_matches(spark, root), parse_team_aliases(spark, root)),
                         store or run_dir(spark, "match-keywords"))


def publish_snapshot(spark: SparkSession, root: str, day: dt.date, store: str) -> None:
    """The refresh of one day: the match dimension and its keywords, from what was pulled up to that UTC date."""
    fixtures, teams = (read_table(spark, root, t).filter(utc_date("pulled_at") <= F.lit(day))
                       for t in ("fixture_feed", "team_feed"))
    path = write_dimension_snapshot(D.build_matches(fixtures, teams), f"{store}/matches", day)
    matches = read_csv_table(spark, path, D.MATCH_COLUMNS)
    replace_table(D.expand_keywords(matches, parse_team_aliases(spark, root)), f"{store}/keywords/snapshot_date={day}")


def publish_dimension_snapshots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the daily refresh for every date with a fixture pull, and return all snapshots as stored.

    Dates are few however many posts there are, and each has its own snapshot and keyword table under ``store``.
    """
    store = store or run_dir(spark, "daily-dimension")
    days = read_table(spark, root, "fixture_feed").select(utc_date("pulled_at").alias("day")).distinct().orderBy("day")
    for row in days.collect():
        publish_snapshot(spark, root, row.day, store)
    return read_all_snapshots(spark, f"{store}/matches", D.MATCH_COLUMNS)


def match_search_queries(spark: SparkSession, root: str) -> DataFrame:
    return current_matches(spark, root).select("idEvent", D.search_query(F.col("keywords")).alias("query"))


def track_list(spark: SparkSession, root: str) -> DataFrame:
    return D.track_list(build_match_keywords(spark, root))


def team_badges(spark: SparkSession, root: str) -> DataFrame:
    return D.team_badges(read_table(spark, root, "team_feed"))


def _merge(spark, root, table, key, attributes, store):
    store = store or run_dir(spark, f"{table}-history")
    return replace_table(D.merge_history(read_current(spark, store), read_table(spark, root, table), key, attributes), store)


def upsert_match_dimension(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge every fixture pull, in time order, into the history kept under ``store`` (a new one unless named)."""
    return _merge(spark, root, "fixture_feed", "idEvent", D.FIXTURE_ATTRIBUTES, store)


def upsert_team_dimension(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge every team pull into the history kept under ``store`` (a new one unless named)."""
    return _merge(spark, root, "team_feed", "idTeam", D.TEAM_ATTRIBUTES, store)


def fixture_changes(spark: SparkSession, root: str) -> DataFrame:
    return D.attribute_changes(read_table(spark, root, "fixture_feed"), "idEvent", D.FIXTURE_ATTRIBUTES)


def load_lexicons(spark: SparkSession, root: str) -> DataFrame:
    """The on-topic and off-topic term bags, repeats kept, null terms dropped."""
    return read_table(spark, root, "topic_terms").filter(F.col("term").isNotNull()).select("lexicon", "term")


# The current dimension in DuckDB SQL, used as an independent check of the job.
MATCH_DIMENSION_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idEvent ORDER BY pulled_at DESC) AS rn
                 FROM fixture_feed) WHERE rn = 1),
t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idTeam ORDER BY pulled_at DESC) AS rn
                 FROM team_feed) WHERE rn = 1)
SELECT f.idEvent, f.strEvent, f.dateEvent, h.strStadium, f.strThumb, f.strReferee,
       f.idHomeTeam, h.strTeam AS homeTeamName, h.strTeamBadge AS homeTeamBadge,
       f.idAwayTeam, a.strTeam AS awayTeamName, a.strTeamBadge AS awayTeamBadge,
       concat_ws(',', f.strEvent, h.strStadium, f.strReferee, h.strTeam, a.strTeam) AS keywords
FROM f JOIN t h ON f.idHomeTeam = h.idTeam JOIN t a ON f.idAwayTeam = a.idTeam
"""

MATCH_SEARCH_QUERIES_SQL = f"""
WITH m AS ({MATCH_DIMENSION_SQL})
SELECT idEvent,
       coalesce(array_to_string(list_transform(list_filter(string_split(keywords, ','), lambda k: k <> ''),
                                              lambda k: '(' || k || ')'), ' OR '), '') AS query
FROM m
"""

TEAM_BADGES_SQL = """
SELECT idTeam, arg_max(strTeam, pulled_at) AS team_name,
       coalesce(list_sort(list_distinct(list(strTeamBadge) FILTER (WHERE strTeamBadge IS NOT NULL))), []) AS badges,
       arg_max(strTeamBadge, pulled_at) AS current_badge
FROM team_feed GROUP BY idTeam
"""

LEXICON_SQL = "SELECT lexicon, term FROM topic_terms WHERE term IS NOT NULL"

# Each day's dimension from what had been pulled by then.
DAILY_SNAPSHOTS_SQL = """
WITH d AS (SELECT DISTINCT CAST(pulled_at AS DATE) AS snapshot_date FROM fixture_feed),
f AS (SELECT d.snapshot_date, x.* FROM d JOIN fixture_feed x ON CAST(x.pulled_at AS DATE) <= d.snapshot_date
      QUALIFY row_number() OVER (PARTITION BY d.snapshot_date, idEvent ORDER BY pulled_at DESC) = 1),
t AS (SELECT d.snapshot_date, x.* FROM d JOIN team_feed x ON CAST(x.pulled_at AS DATE) <= d.snapshot_date
      QUALIFY row_number() OVER (PARTITION BY d.snapshot_date, idTeam ORDER BY pulled_at DESC) = 1)
SELECT f.snapshot_date, f.idEvent, f.strEvent, f.dateEvent, h.strStadium, f.strThumb, f.strReferee,
       f.idHomeTeam, h.strTeam AS homeTeamName, h.strTeamBadge AS homeTeamBadge,
       f.idAwayTeam, a.strTeam AS awayTeamName, a.strTeamBadge AS awayTeamBadge,
       concat_ws(',', f.strEvent, h.strStadium, f.strReferee, h.strTeam, a.strTeam) AS keywords
FROM f JOIN t h ON f.idHomeTeam = h.idTeam AND f.snapshot_date = h.snapshot_date
JOIN t a ON f.idAwayTeam = a.idTeam AND f.snapshot_date = a.snapshot_date
"""
