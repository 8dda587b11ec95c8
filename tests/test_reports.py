"""Report values over four small rows, made up for the test."""

import datetime as dt
import json

import pytest
from matchpulse.operators import dimension as D
from matchpulse.operators import recency as R
from matchpulse.operators import stats as S


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def post(id_, user, followers, text, tags=(), original=None):
    body = {"id_str": id_, "text": text, "entities": {"hashtags": [{"text": t} for t in tags]},
            "user": {"id_str": user, "name": user.upper(), "screen_name": f"@{user}", "location": None,
                     "verified": followers > 1000, "followers_count": followers}}
    return json.dumps(body | ({"retweeted_status": {"id_str": original}} if original else {}))


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, at(2, 10, 1), "m1", "Port win", "3", "1", post("p1", "u1", 20_000, "Port win", ("Goal", "goal", "X"))),
            (2, at(2, 10, 2), "m1", "RT Port", "5", "2", post("p2", "u2", 50, "RT Port", ("goal",), "p1")),
            (3, at(3, 11), "m2", "bay", "n/a", None, post("p3", "u1", 30_000, "bay")),
            (4, at(2, 10, 3), "m2", "RT Port", "7", "4", post("p2", "u2", 50, "RT Port", ("x",), "p1"))]
    return spark.createDataFrame(data, "sequence_number long, enqueued_time timestamp, idEvent string, full_text string, "
                                 "retweet_count string, favorite_count string, full_tweet string").selectExpr(
        "*", "'Football' AS category", "0 AS positive", "0 AS neutral", "0 AS negative", "idEvent AS event_id").persist()


@pytest.fixture(scope="module")
def matches(spark):
    port, bay = ("t1", "Port Town", None), ("t2", "San Bay", None)
    data = [("m1", "Port Town vs San Bay", "2026-03-02", None, None, None, *port, *bay, ""),
            ("m2", "San Bay vs Port Town", "2026-03-03", None, None, None, *bay, *port, "")]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in D.MATCH_COLUMNS))


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_posts_count_once_or_by_row(rows, matches):
    assert values(S.original_engagement(rows, matches)) == [("m1", 1, 5, 2), ("m2", 2, 7, 4)]
    assert values(S.top_reposted(rows, matches)) == [("m1", 1, "p1", 5, "RT Port"), ("m2", 1, "p1", 7, "RT Port")]
    assert values(S.daily_volume(rows, matches)) == [
        ("m1", dt.date(2026, 3, 2), 2, 2, 8, 3), ("m2", dt.date(2026, 3, 2), 1, 1, 7, 4),
        ("m2", dt.date(2026, 3, 3), 1, 1, None, None)]


def test_totals_and_rankings(rows, matches):
    totals = S.match_totals(rows, matches)
    assert values(S.team_totals(totals, matches)) == [("t1", "Port Town", 2, 3, 7, 15), ("t2", "San Bay", 2, 1, 0, 0)]
    ranks = S.engagement_rankings(S.match_detail(totals, matches)).filter("entity = 'match' AND metric != 'favorites'")
    assert values(ranks, "metric", "name", "value", "rank") == [
        ("mentions", "Port Town vs San Bay", 2, 1), ("mentions", "San Bay vs Port Town", 2, 1),
        ("rts", "Port Town vs San Bay", 8, 1), ("rts", "San Bay vs Port Town", 7, 2)]


def test_spikes_compare_with_earlier_windows_only(spark, matches):
    counts = [2, 4, 9, 10]  # medians before each: none, 2, 3, 4
    data = [("m1", at(2, hour)) for hour, n in enumerate(counts) for _ in range(n)]
    rows = spark.createDataFrame(data, "idEvent string, enqueued_time timestamp").selectExpr(
        "*", "'Football' AS category", "'1' AS retweet_count", "'1' AS favorite_count")
    assert values(S.volume_spikes(rows, matches).orderBy("WindowEnd"), "mentions", "trailing_median", "is_spike") == sorted(
        [(2, None, False), (4, 2.0, False), (9, 3.0, False), (10, 4.0, False)], key=str)
    assert values(S.volume_spikes(rows, matches, multiple=2.9).filter("is_spike"), "mentions") == [(9,)]


def test_fixture_changes_name_each_field(spark):
    pulls = spark.createDataFrame([("m1", None, "19:00", at(1, 6)), ("m1", "Ref", "19:00", at(2, 6)), ("m1", "Ref", "20:00", at(3, 6))],
                                  "idEvent string, strReferee string, strTime string, pulled_at timestamp")
    assert values(D.attribute_changes(pulls, "idEvent", ("strReferee", "strTime")), "field", "old_value", "new_value") == [
        ("strReferee", None, "Ref"), ("strTime", "19:00", "20:00")]


def test_old_posts_are_dropped(spark):
    def line(created):
        return json.dumps({"text": "a", "created_at": created})

    lines = spark.createDataFrame([
        (at(2, 12), line("Mon Mar 02 11:00:00 +0000 2026")), (at(2, 12), line("Mon Mar 02 10:59:59 +0000 2026")),
        (at(2, 12), line("Mon Mar 02 13:30:00 +0200 2026")), (at(2, 12), line("yesterday")), (at(2, 12), "{}"),
        (at(3, 0, 5), line("Mon Mar 02 23:59:59 +0000 2026"))], "received_at timestamp, line string")
    recent = [r.line for r in R.filter_recent(lines).collect()]
    assert len(recent) == 3 and not any("10:59:59" in x for x in recent)
    # The last post was created before the midnight that opens its own day's run.
    assert R.daily_increments(lines).count() == 3
