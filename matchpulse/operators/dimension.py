"""The match dimension: fixtures joined to their teams, with search keywords.

Fixture and team feeds are daily and weekly pulls of a sports API.  Their size follows
the number of leagues tracked (20 teams and 15 listed fixtures per league), not the post
volume, so joins between them stay small; Spark's adaptive execution still measures the
sides before it broadcasts one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIXTURE_ATTRIBUTES = ("strEvent", "dateEvent", "strTime", "strThumb", "strReferee",
                      "idHomeTeam", "idAwayTeam", "idLeague", "intRound")
TEAM_ATTRIBUTES = ("strTeam", "strTeamShort", "strAlternate", "strTeamBadge", "strStadium",
                   "intStadiumCapacity", "idLeague", "strLeague")
MATCH_COLUMNS = ("idEvent", "strEvent", "dateEvent", "strStadium", "strThumb", "strReferee",
                 "idHomeTeam", "homeTeamName", "homeTeamBadge", "idAwayTeam", "awayTeamName",
                 "awayTeamBadge", "keywords")


def with_absent(df: DataFrame, *columns: str) -> DataFrame:
    """The given columns; those that a feed doesn't have are null."""
    return df.select(*(c if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns))


def latest_per_key(df: DataFrame, key: str, order_col: str = "pulled_at") -> DataFrame:
    """Each key's row from its latest ``order_col``.

    An aggregate (``max_by``) rather than a ranking window, so a key repeated in many
    pulls is reduced map-side before the shuffle.
    """
    cols = df.columns
    return (df.groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_r"))
              .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def derive_keywords(strEvent: Column, strStadium: Column, strReferee: Column,
                    home: Column, away: Column) -> Column:
    """Comma-joined search terms: match name, stadium, referee, home and away team.

    Null fields are skipped, empty strings kept (an empty referee leaves ``,,``).
    """
    return F.concat_ws(",", strEvent, strStadium, strReferee, home, away)


def _team_side(teams: DataFrame, prefix: str) -> DataFrame:
    return teams.select(
        F.col("idTeam").alias(f"_{prefix}Id"),
        F.col("strTeam").alias(f"{prefix}TeamName"),
        F.col("strTeamBadge").alias(f"{prefix}TeamBadge"),
        F.col("strStadium").alias(f"_{prefix}Stadium"),
        *[F.col(c).alias(f"_{prefix}{c}") for c in ("valid_from", "valid_to") if c in teams.columns])


def join_teams(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Inner-join each fixture to its home and away team and derive the dimension columns.

    A fixture whose home or away team is unknown is dropped.
    """
    home = _team_side(teams, "home")
    away = _team_side(teams, "away")
    joined = (fixtures
              .join(home, F.col("idHomeTeam") == F.col("_homeId"), "inner")
              .join(away, F.col("idAwayTeam") == F.col("_awayId"), "inner"))
    return joined.withColumn("strStadium", F.col("_homeStadium")).withColumn(
        "keywords", derive_keywords(F.col("strEvent"), F.col("strStadium"), F.col("strReferee"),
                                    F.col("homeTeamName"), F.col("awayTeamName")))


def build_matches(fixture_feed: DataFrame, team_feed: DataFrame) -> DataFrame:
    """The current match dimension: every fixture ever listed, from its latest pull,
    joined to each team's latest pull."""
    fixtures = latest_per_key(with_absent(fixture_feed, "idEvent", "strEvent", "dateEvent", "strThumb", "strReferee",
                                                  "idHomeTeam", "idAwayTeam", "pulled_at"), "idEvent")
    teams = latest_per_key(with_absent(team_feed, "idTeam", "strTeam", "strTeamBadge", "strStadium", "pulled_at"),
                           "idTeam")
    return join_teams(fixtures, teams).select(*MATCH_COLUMNS)


def parse_alias_lines(team_aliases: DataFrame) -> DataFrame:
    """Ragged ``team,alias,alias,...`` lines to ``(line_no, team, aliases)``.

    Fields are kept exactly as written; empty fields are dropped from the alias list and
    empty lines are skipped.
    """
    parts = F.split(F.col("line"), ",", -1)
    return (team_aliases.filter(F.col("line") != "")
            .select("line_no",
                    F.element_at(parts, 1).alias("team"),
                    F.filter(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))),
                             lambda a: a != "").alias("aliases")))


def expand_keywords(matches: DataFrame, alias_lines: DataFrame, extra_keys: tuple = ()) -> DataFrame:
    """Original keyword pieces plus one variant per alias line, alias and original piece
    containing that line's team name (case-sensitive), with every occurrence replaced.

    Variants come from originals only.  Repeats are kept.  ``extra_keys`` are carried
    from ``matches`` onto every row (used for versioned keyword sets).
    """
    keep = ("idEvent",) + tuple(extra_keys)
    originals = (matches.select(*keep, F.explode(F.split(F.col("keywords"), ",", -1)).alias("keyword"))
                        .filter(F.col("keyword") != ""))
    entries = (alias_lines.filter(F.col("team") != "")
               .select("team", F.explode("aliases").alias("alias")))
    variants = (originals.join(entries, F.col("keyword").contains(F.col("team")), "inner")
                .select(*keep, F.replace(F.col("keyword"), F.col("team"), F.col("alias")).alias("keyword"),
                        F.col("team").alias("alias_of")))
    return originals.withColumn("alias_of", F.lit(None).cast("string")).unionByName(variants)


def search_query(keywords: Column) -> Column:
    """``(a) OR (b)`` over the non-empty comma-separated pieces; empty string if none."""
    pieces = F.filter(F.split(keywords, ",", -1), lambda k: k != "")
    return F.array_join(F.transform(pieces, lambda k: F.concat(F.lit("("), k, F.lit(")"))), " OR ")


def track_list(keyword_rows: DataFrame) -> DataFrame:
    """Distinct keywords with how many rows and distinct matches carry each."""
    return keyword_rows.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("idEvent").alias("matches"))


def team_badges(team_feed: DataFrame) -> DataFrame:
    """Per team: sorted distinct badge URLs over all pulls, plus the latest name and badge."""
    return team_feed.groupBy("idTeam").agg(
        F.max_by(F.struct("strTeam", "strTeamBadge"), F.col("pulled_at")).alias("_last"),
        F.array_sort(F.collect_set("strTeamBadge")).alias("badges")).select(
        "idTeam", F.col("_last.strTeam").alias("team_name"), "badges",
        F.col("_last.strTeamBadge").alias("current_badge"))


def _changed(cols: tuple, prev_prefix: str = "_prev_") -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(prev_prefix + c))
    return cond


def version_history(feed: DataFrame, key: str, attributes: tuple, time_col: str = "pulled_at") -> DataFrame:
    """Type-2 history: consecutive pulls with equal attributes (null-safe, exact) form one
    version; a return to earlier values opens a new one.

    Each version has ``valid_from`` (its first pull), ``valid_to`` (the next version's
    start, null for the last) and ``is_current``.  The windows are per key, so their size
    is the number of pulls of one fixture or team.
    """
    pulls = feed.select(key, *attributes, time_col).dropDuplicates([key, time_col])
    w = Window.partitionBy(key).orderBy(time_col)
    prev = pulls.select("*", *[F.lag(c).over(w).alias("_prev_" + c) for c in attributes],
                        F.lag(time_col).over(w).alias("_prev_t"))
    starts = prev.filter(F.col("_prev_t").isNull() | _changed(attributes)).select(
        key, *attributes, F.col(time_col).alias("valid_from"))
    return starts.select("*", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
                         .alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def merge_history(history: DataFrame | None, pull: DataFrame, key: str, attributes: tuple,
                  time_col: str = "pulled_at") -> DataFrame:
    """Merge newer pulls into a stored history; merging the same pull twice changes nothing.

    Stored versions act as pulls at their ``valid_from``; pulls must arrive in time order.  A pull from before a
    key's newest stored version was merged already and is left out.
    """
    incoming = pull.select(key, *attributes, F.col(time_col))
    if history is not None:
        newest = history.filter("is_current").select(F.col(key).alias("_key"), F.col("valid_from").alias("_newest"))
        incoming = incoming.join(newest, F.col(key) == F.col("_key"), "left").filter(
            F.col("_newest").isNull() | (F.col(time_col) > F.col("_newest"))).drop("_key", "_newest")
        incoming = history.select(key, *attributes, F.col("valid_from").alias(time_col)).unionByName(incoming)
    return version_history(incoming, key, attributes, time_col)


def attribute_changes(feed: DataFrame, key: str, attributes: tuple, time_col: str = "pulled_at") -> DataFrame:
    """One row per (key, pull, field) whose value differs from the previous pull listing the key."""
    pulls = feed.select(key, *attributes, time_col).dropDuplicates([key, time_col])
    w = Window.partitionBy(key).orderBy(time_col)
    diffs = F.array(*[F.struct(F.lit(c).alias("field"), F.lag(c).over(w).alias("old_value"),
                               F.col(c).alias("new_value")) for c in attributes])
    return (pulls.select(key, time_col, F.lag(time_col).over(w).alias("previous_pulled_at"),
                         diffs.alias("_d"))
            .filter(F.col("previous_pulled_at").isNotNull())
            .select(key, time_col, F.explode("_d").alias("_c"), "previous_pulled_at")
            .filter(~F.col("_c.old_value").eqNullSafe(F.col("_c.new_value")))
            .select(key, time_col, "_c.field", "_c.old_value", "_c.new_value", "previous_pulled_at"))


def _valid_intervals(df: DataFrame, key: str, time_col: str = "pulled_at") -> DataFrame:
    w = Window.partitionBy(key).orderBy(time_col)
    return df.select("*", F.col(time_col).alias("valid_from"), F.lead(time_col).over(w).alias("valid_to"))


def match_versions(fixture_feed: DataFrame, team_feed: DataFrame) -> DataFrame:
    """Dimension rows with the interval ``[valid_from, valid_to)`` in which each applies.

    At a time t the fixtures in force are those listed in their league's latest pull at or
    before t, each joined to its teams' latest pulls at or before t.  Intervals are cut
    where either team's pull changes; a null ``valid_to`` is open-ended.
    """
    fixtures = fixture_feed.select("idEvent", *FIXTURE_ATTRIBUTES, "pulled_at").dropDuplicates(
        ["idEvent", "pulled_at"])
    league_pulls = _valid_intervals(fixture_feed.select("idLeague", "pulled_at").distinct(), "idLeague")
    listed = fixtures.join(league_pulls, ["idLeague", "pulled_at"], "inner").drop("pulled_at")
    teams = _valid_intervals(
        team_feed.select("idTeam", "strTeam", "strTeamBadge", "strStadium", "pulled_at")
        .dropDuplicates(["idTeam", "pulled_at"]), "idTeam").drop("pulled_at")

    def overlap_join(left: DataFrame, side: str, id_col: str) -> DataFrame:
        t = _team_side(teams, side)
        lf, lt = F.col("valid_from"), F.col("valid_to")
        tf, tt = F.col(f"_{side}valid_from"), F.col(f"_{side}valid_to")
        cond = ((F.col(id_col) == F.col(f"_{side}Id"))
                & (lt.isNull() | (tf < lt)) & (tt.isNull() | (tt > lf)))
        return (left.join(t, cond, "inner")
                .withColumn("valid_from", F.greatest(lf, tf))
                .withColumn("valid_to", F.least(lt, tt))
                .drop(f"_{side}valid_from", f"_{side}valid_to"))

    both = overlap_join(overlap_join(listed, "home", "idHomeTeam"), "away", "idAwayTeam")
    both = both.withColumn("strStadium", F.col("_homeStadium")).withColumn(
        "keywords", derive_keywords(F.col("strEvent"), F.col("strStadium"), F.col("strReferee"),
                                    F.col("homeTeamName"), F.col("awayTeamName")))
    return both.select(*MATCH_COLUMNS, "valid_from", "valid_to")


def keyword_versions(fixture_feed: DataFrame, team_feed: DataFrame, alias_lines: DataFrame) -> DataFrame:
    """Each match's lower-cased keywords (``kw``) with the interval in which they apply.

    A null ``valid_to`` is open-ended.  The result is dimension-sized.
    """
    keywords = expand_keywords(match_versions(fixture_feed, team_feed), alias_lines, extra_keys=("valid_from", "valid_to"))
    return keywords.select("idEvent", F.lower("keyword").alias("kw"), "valid_from", "valid_to").distinct()
