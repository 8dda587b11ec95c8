"""Match statistics over the processed topic and the reports built on them.

The flagship groups on-topic rows by five-minute window, match and sentiment flags.
All aggregates are algebraic (count, sum), so a match holding a large share of rows is
combined map-side before the shuffle.  Descriptive match columns are joined after
aggregation (late materialisation), keeping the shuffled rows narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.functions import json as J
from matchpulse.functions.text import digits_to_long, team_mentioned
from matchpulse.functions.time import parse_created_at, seconds_between, utc_date, utc_hour, window_end

STATS_COLUMNS = (
    "match_id", "match_name", "match_date", "match_mentions", "match_rts", "match_favorites",
    "match_positive_count", "match_neutral_count", "match_negative_count", "match_stadium",
    "match_referee", "match_thumb", "home_name", "home_mentions", "home_favorites", "home_rts",
    "home_logo", "away_name", "away_mentions", "away_favorites", "away_rts", "away_logo", "WindowEnd")


def on_topic(processed: DataFrame, category: str = "Football") -> DataFrame:
    """Rows of one category with both counts read as whole numbers (digits, else null)."""
    return processed.filter(F.col("category") == category).withColumn(
        "rts", digits_to_long("retweet_count")).withColumn("favs", digits_to_long("favorite_count"))


def with_team_hits(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Inner-join rows to the match names on the exact match id and flag team mentions."""
    names = matches.select(F.col("idEvent").alias("_mid"), "homeTeamName", "awayTeamName")
    return (rows.join(names, F.col("idEvent") == F.col("_mid"), "inner").drop("_mid")
            .withColumn("_low", F.lower("full_text"))
            .withColumn("home_hit", team_mentioned("_low", "homeTeamName"))
            .withColumn("away_hit", team_mentioned("_low", "awayTeamName")).drop("_low"))


def engagement_aggs(prefix: str = "match_") -> list:
    return [
        F.count(F.lit(1)).alias(f"{prefix}mentions"),
        F.sum("rts").alias(f"{prefix}rts"),
        F.sum("favs").alias(f"{prefix}favorites"),
        F.sum("positive").cast("bigint").alias(f"{prefix}positive_count"),
        F.sum("neutral").cast("bigint").alias(f"{prefix}neutral_count"),
        F.sum("negative").cast("bigint").alias(f"{prefix}negative_count"),
        F.sum("home_hit").cast("bigint").alias("home_mentions"),
        F.sum(F.col("home_hit") * F.col("favs")).alias("home_favorites"),
        F.sum(F.col("home_hit") * F.col("rts")).alias("home_rts"),
        F.sum("away_hit").cast("bigint").alias("away_mentions"),
        F.sum(F.col("away_hit") * F.col("favs")).alias("away_favorites"),
        F.sum(F.col("away_hit") * F.col("rts")).alias("away_rts"),
    ]


def decorate(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Join aggregated rows back to the dimension for names, date, venue and images."""
    d = matches.select(
        F.col("idEvent").alias("match_id"), F.col("strEvent").alias("match_name"),
        F.col("dateEvent").alias("match_date"), F.col("strStadium").alias("match_stadium"),
        F.col("strReferee").alias("match_referee"), F.col("strThumb").alias("match_thumb"),
        F.col("homeTeamName").alias("home_name"), F.col("homeTeamBadge").alias("home_logo"),
        F.col("awayTeamName").alias("away_name"), F.col("awayTeamBadge").alias("away_logo"))
    return stats.join(d, "match_id", "inner")


def match_stats(processed: DataFrame, matches: DataFrame, window_seconds: int = 300,
                time_col: str = "enqueued_time") -> DataFrame:
    """Per window ``(end - size, end]``, match and sentiment flags: mentions and sums of
    reposts, favourites and flags for the match and each team (23 columns)."""
    rows = with_team_hits(on_topic(processed), matches)
    agg = (rows.groupBy(window_end(time_col, window_seconds).alias("WindowEnd"),
                        F.col("idEvent").alias("match_id"), "positive", "neutral", "negative")
           .agg(*engagement_aggs()))
    return decorate(agg, matches).select(*STATS_COLUMNS)


def match_totals(processed: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match: the flagship's sums over all windows and sentiment groups.

    Computed from base rows in one aggregate, which equals summing the windowed rows.
    """
    rows = with_team_hits(on_topic(processed), matches)
    return rows.groupBy(F.col("idEvent").alias("match_id")).agg(*engagement_aggs())


def match_detail(totals: DataFrame, matches: DataFrame) -> DataFrame:
    d = decorate(totals, matches)
    return d.select(
        "match_id", "match_name", "match_date", "home_name", "away_name",
        F.col("match_mentions").alias("mentions"), F.col("match_rts").alias("rts"),
        F.col("match_favorites").alias("favorites"), F.col("match_positive_count").alias("positive"),
        F.col("match_neutral_count").alias("neutral"), F.col("match_negative_count").alias("negative"),
        "home_mentions", "home_favorites", "home_rts", "away_mentions", "away_favorites", "away_rts")


def engagement_rankings(detail: DataFrame) -> DataFrame:
    """Rank matches, home teams and away teams by mentions, favourites and reposts.

    Works from per-match totals (one row per match), so the ranking windows see a
    dimension-sized input.  Ties share a rank; null values get a null rank.
    """
    entries = []
    for entity, name_col, cols in (
            ("match", "match_name", ("mentions", "favorites", "rts")),
            ("home", "home_name", ("home_mentions", "home_favorites", "home_rts")),
            ("away", "away_name", ("away_mentions", "away_favorites", "away_rts"))):
        for metric, col in zip(("mentions", "favorites", "rts"), cols):
            entries.append(F.struct(F.lit(entity).alias("entity"), F.lit(metric).alias("metric"),
                                    F.col(name_col).alias("name"), F.col(col).cast("bigint").alias("v")))
    flat = detail.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    sums = flat.groupBy("entity", "metric", "name").agg(F.sum("v").alias("value"))
    w = Window.partitionBy("entity", "metric").orderBy(F.col("value").desc_nulls_last())
    return sums.select("entity", "metric", "name", "value",
                       F.when(F.col("value").isNotNull(), F.rank().over(w)).cast("int").alias("rank"))


def team_totals(totals: DataFrame, matches: DataFrame) -> DataFrame:
    """Per team over all its matches, home and away together."""
    m = matches.select(F.col("idEvent").alias("match_id"), "idHomeTeam", "homeTeamName",
                       "idAwayTeam", "awayTeamName")
    t = totals.join(m, "match_id", "inner")
    sides = F.array(
        F.struct(F.col("idHomeTeam").alias("team_id"), F.col("homeTeamName").alias("team_name"),
                 F.col("home_mentions").alias("mentions"), F.col("home_favorites").alias("favorites"),
                 F.col("home_rts").alias("rts")),
        F.struct(F.col("idAwayTeam").alias("team_id"), F.col("awayTeamName").alias("team_name"),
                 F.col("away_mentions").alias("mentions"), F.col("away_favorites").alias("favorites"),
                 F.col("away_rts").alias("rts")))
    flat = t.select("match_id", F.explode(sides).alias("s")).select("match_id", "s.*")
    return flat.groupBy("team_id").agg(
        F.max("team_name").alias("team_name"), F.countDistinct("match_id").alias("matches"),
        F.sum("mentions").alias("mentions"), F.sum("favorites").alias("favorites"),
        F.sum("rts").alias("rts"))


def base_rows(processed: DataFrame, matches: DataFrame) -> DataFrame:
    """On-topic rows whose match id is in the dimension (exact), counts parsed."""
    ids = matches.select(F.col("idEvent").alias("_mid"))
    return on_topic(processed).join(ids, F.col("idEvent") == F.col("_mid"), "left_semi")


def sentiment_share(processed: DataFrame, matches: DataFrame) -> DataFrame:
    rows = base_rows(processed, matches)
    flags = F.col("positive") + F.col("neutral") + F.col("negative")
    agg = rows.groupBy(F.col("idEvent").alias("match_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(flags == 1).alias("scored"),
        F.count_if(F.col("positive") == 1).alias("positive"),
        F.count_if(F.col("neutral") == 1).alias("neutral"),
        F.count_if(F.col("negative") == 1).alias("negative"))
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.col("scored"))
    return agg.select("*", share("positive").alias("positive_share"), share("neutral").alias("neutral_share"),
                      share("negative").alias("negative_share"))


def language_mix(processed: DataFrame, matches: DataFrame) -> DataFrame:
    ids = matches.select(F.col("idEvent").alias("_mid"))
    rows = processed.join(ids, F.col("idEvent") == F.col("_mid"), "left_semi")
    return rows.groupBy(F.col("idEvent").alias("match_id"), "language").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("category") == "Football").alias("football_rows"))


def tweet(processed: DataFrame) -> DataFrame:
    """Add ``_t``: the variant of ``full_tweet`` when it parses as a JSON object."""
    return processed.withColumn("_t", J.parsed_object(F.col("full_tweet")))


def daily_volume(processed: DataFrame, matches: DataFrame) -> DataFrame:
    rows = tweet(base_rows(processed, matches))
    return rows.groupBy(F.col("idEvent").alias("match_id"), utc_date("enqueued_time").alias("day")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct(J.any_at(F.col("_t"), "$.id_str", "string")).alias("distinct_posts"),
        F.sum("rts").alias("rts"), F.sum("favs").alias("favorites"))


def original_post_id() -> Column:
    """Id of the post that a row shows: the original of a repost, else the post itself."""
    return F.coalesce(J.any_at(F.col("_t"), "$.retweeted_status.id_str", "string"),
                      J.any_at(F.col("_t"), "$.id_str", "string"))


def top_reposted(processed: DataFrame, matches: DataFrame, k: int = 10) -> DataFrame:
    """Per match, the ``k`` original posts with the most reposts.

    Post-level maxima are aggregated first; the ranking window then runs on distinct
    posts, and Spark applies the per-match limit before the window's shuffle.
    """
    rows = tweet(base_rows(processed, matches)).filter(F.col("_t").isNotNull() & F.col("rts").isNotNull())
    per_post = (rows.withColumn("post_id", original_post_id()).filter(F.col("post_id").isNotNull())
                .groupBy(F.col("idEvent").alias("match_id"), "post_id")
                .agg(F.max("rts").alias("retweet_count"),
                     F.min_by("full_text", F.struct((-F.col("rts")).alias("r"), "sequence_number")).alias("full_text")))
    w = Window.partitionBy("match_id").orderBy(F.col("retweet_count").desc(),
                                               F.col("post_id").try_cast("decimal(38,0)").asc(), "post_id")
    return (per_post.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("match_id", F.col("rank").cast("int"), "post_id", "retweet_count", "full_text"))


def original_engagement(processed: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match: distinct original posts, and the sums of the highest counts that each reached.

    A repost carries the original's running totals, so summing rows would count them again and again.
    """
    rows = tweet(base_rows(processed, matches)).withColumn("post_id", original_post_id())
    per_post = rows.filter(F.col("post_id").isNotNull()).groupBy(F.col("idEvent").alias("match_id"), "post_id").agg(
        F.max("rts").alias("rts"), F.max("favs").alias("favs"))
    return per_post.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("rts").alias("rts"), F.sum("favs").alias("favorites"))


def volume_spikes(processed: DataFrame, matches: DataFrame, multiple: float = 3.0, trailing: int = 12) -> DataFrame:
    """Per match and window with mentions: is it above ``multiple`` times the median of the last ``trailing`` ones?

    Rows are counted per window first, so the ranking window sees at most one row per match and five minutes.
    """
    windows = base_rows(processed, matches).groupBy(
        F.col("idEvent").alias("match_id"), window_end("enqueued_time").alias("WindowEnd")).agg(
        F.count(F.lit(1)).alias("mentions"))
    before = Window.partitionBy("match_id").orderBy("WindowEnd").rowsBetween(-trailing, -1)
    ordered = windows.withColumn("_last", F.array_sort(F.collect_list("mentions").over(before)))
    n = F.size("_last")
    middle = [F.get("_last", F.floor(i / 2).cast("int")) for i in (n - 1, n)]
    return ordered.withColumn("trailing_median", (middle[0] + middle[1]) / 2).select(
        "match_id", "WindowEnd", "mentions", "trailing_median",
        F.coalesce(F.col("mentions") > multiple * F.col("trailing_median"), F.lit(False)).alias("is_spike"))


def orphan_rows(processed: DataFrame, matches: DataFrame) -> DataFrame:
    ids = matches.select(F.col("idEvent").alias("_mid"))
    rows = on_topic(processed).join(ids, F.col("idEvent") == F.col("_mid"), "left_anti")
    return rows.groupBy("idEvent").agg(F.count(F.lit(1)).alias("rows"),
                                       F.min("enqueued_time").alias("first_time"),
                                       F.max("enqueued_time").alias("last_time"))


def with_watermark(rows: DataFrame, window_seconds: int = 300, delay_seconds: int = 60,
                   bucket_width: int = 1 << 20, seen: int | None = None) -> DataFrame:
    """Add ``window_end``, ``watermark`` (the latest time before a row, minus the delay) and ``is_late``.

    The running maximum over sequence order is computed without a single-task window:
    sequence numbers are cut into fixed-width ranges (at most ``bucket_width`` rows each,
    as sequence numbers are unique), each range's maximum is combined into a prefix over
    the ranges, and a running window inside each range adds the rest.  ``seen`` is the latest
    time, in microseconds, of rows that came before all of these.
    """
    ranged = rows.withColumn("_b", F.floor(F.col("sequence_number") / F.lit(bucket_width)))
    per_bucket = ranged.groupBy("_b").agg(F.max("enqueued_time").alias("_bmax"))
    prior = per_bucket.select("_b", F.max("_bmax").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    local = Window.partitionBy("_b").orderBy("sequence_number").rowsBetween(Window.unboundedPreceding, -1)
    timed = ranged.withColumn("_local", F.max("enqueued_time").over(local)).join(prior, "_b")
    latest = F.greatest("_prior", "_local", F.timestamp_micros(F.lit(seen).cast("long")))
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    return timed.withColumn("watermark", latest - delay).withColumn(
        "window_end", window_end("enqueued_time", window_seconds)).withColumn(
        "is_late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))).drop("_b", "_local", "_prior")


def late_rows(processed: DataFrame) -> DataFrame:
    """Rows arriving after their window closed under a watermark of max time seen minus delay."""
    rows = processed.select("sequence_number", "enqueued_time", "idEvent", "category")
    return with_watermark(rows).filter("is_late").select(*rows.columns, "window_end", "watermark")


def enqueue_latency(processed: DataFrame) -> DataFrame:
    """Hourly creation-to-enqueue latency: rows, measured rows, exact nearest-rank p50/p95, max.

    Latencies are counted per whole second first.  Only those in the second that holds a percentile are
    then ranked, so no task sorts an hour's rows.
    """
    t = tweet(processed)
    created = parse_created_at(J.any_at(F.col("_t"), "$.created_at", "string"))
    rows = t.select(utc_hour("enqueued_time").alias("hour"),
                    seconds_between(F.col("enqueued_time"), created).alias("lat"))
    per_hour = rows.groupBy("hour").agg(F.count(F.lit(1)).alias("rows"), F.count("lat").alias("measured"),
                                        F.max("lat").alias("max_s"))
    timed = rows.filter(F.col("lat").isNotNull()).withColumn("second", F.floor("lat"))
    by_second = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    seconds = timed.groupBy("hour", "second").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "upto", F.sum("n").over(by_second)).join(per_hour.select("hour", "measured"), "hour")
    ranks = F.array(*[F.struct(F.lit(q).alias("q"), F.expr(f"(measured * {q} + 99) div 100").alias("rank"))
                      for q in (50, 95)])
    rank, before = F.col("r.rank"), F.col("upto") - F.col("n")
    holding = seconds.withColumn("r", F.explode(ranks)).filter((rank > before) & (rank <= F.col("upto"))).select(
        "hour", "second", "r.q", (rank - before).alias("rank"))
    inside = Window.partitionBy("hour", "q").orderBy("lat").rowsBetween(Window.unboundedPreceding, 0)
    values = timed.join(holding, ["hour", "second"]).groupBy("hour", "q", "rank", "lat").agg(F.count(F.lit(1)).alias("n"))
    found = values.withColumn("upto", F.sum("n").over(inside)).filter(F.col("upto") >= F.col("rank")).groupBy("hour").agg(
        *[F.min(F.when(F.col("q") == q, F.col("lat"))).alias(f"p{q}_s") for q in (50, 95)])
    return per_hour.join(found, "hour", "left").select("hour", "rows", "measured", "p50_s", "p95_s", "max_s")
