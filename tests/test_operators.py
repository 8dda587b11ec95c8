"""Edge cases of the operators on small tables built inside each test.

All names, texts and ids below are made up for the tests.
"""

import datetime as dt
import gzip
import json

from pyspark.sql import functions as F

from matchpulse.functions.text import digits_to_long, normalize
from matchpulse.functions.time import parse_created_at, window_end
from matchpulse.operators import dimension as D
from matchpulse.operators import messages as MS
from matchpulse.operators import stats as S

UTC = dt.timezone.utc


def test_keywords_skip_nulls_keep_empties(spark):
    df = spark.createDataFrame([("A vs B", "Park", None, "A", "B"), ("A vs B", "Park", "", "A", "B")],
                               "e string, s string, r string, h string, a string")
    out = [r[0] for r in df.select(D.derive_keywords(*[F.col(c) for c in df.columns])).collect()]
    assert out == ["A vs B,Park,A,B", "A vs B,Park,,A,B"]


def test_search_query_drops_empty_pieces(spark):
    df = spark.createDataFrame([("a,,,b,",), (",,",)], "k string")
    assert [r[0] for r in df.select(D.search_query(F.col("k"))).collect()] == ["(a) OR (b)", ""]


def test_alias_variants_replace_every_occurrence(spark):
    matches = spark.createDataFrame([("1", "Oak vs Elm,Oak")], "idEvent string, keywords string")
    aliases = D.parse_alias_lines(spark.createDataFrame([(1, "Oak,Acorns,"), (2, "")], "line_no long, line string"))
    rows = sorted((r.keyword, r.alias_of) for r in D.expand_keywords(matches, aliases).collect())
    assert rows == sorted([("Oak vs Elm", None), ("Oak", None), ("Acorns vs Elm", "Oak"), ("Acorns", "Oak")])


def test_alias_lines_keep_fields_as_written(spark):
    df = spark.createDataFrame([(1, "Port Oak, Oaks,,the oaks,")], "line_no long, line string")
    r = D.parse_alias_lines(df).first()
    assert r.team == "Port Oak" and r.aliases == [" Oaks", "the oaks"]


def test_version_history_reopens_on_return_to_old_values(spark):
    t = [dt.datetime(2026, 3, d, tzinfo=UTC) for d in (1, 2, 3, 3)]
    feed = spark.createDataFrame([("9", "x", t[0]), ("9", "y", t[1]), ("9", "x", t[2]), ("9", "x", t[3])],
                                 "idEvent string, strReferee string, pulled_at timestamp")
    h = D.version_history(feed, "idEvent", ("strReferee",)).orderBy("valid_from").collect()
    assert [(r.strReferee, r.is_current) for r in h] == [("x", False), ("y", False), ("x", True)]
    again = D.merge_history(D.version_history(feed, "idEvent", ("strReferee",)), feed, "idEvent", ("strReferee",))
    assert again.count() == 3


def test_counts_are_digits_only(spark):
    df = spark.createDataFrame([(" 12 ",), ("n/a",), ("3.0",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(digits_to_long("c")).collect()] == [12, None, None, None, None]


def test_normalize_folds_five_vowels_only(spark):
    df = spark.createDataFrame([("ÁÉÍÓÚ Ññ Çü",)], "t string")
    assert df.select(normalize("t")).first()[0] == "aeiou ññ çü"


def test_windows_are_left_open(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 5, 0, tzinfo=UTC),),
                                (dt.datetime(2024, 1, 1, 0, 5, 1, tzinfo=UTC),)], "t timestamp")
    ends = [r[0].replace(tzinfo=None) for r in df.select(window_end("t")).collect()]
    assert ends == [dt.datetime(2024, 1, 1, 0, 5), dt.datetime(2024, 1, 1, 0, 10)]


def test_created_at_honours_offset(spark):
    df = spark.createDataFrame([("Sun Mar 15 21:04:09 +0100 2026",), ("garbage",)], "c string")
    vals = [r[0] for r in df.select(F.unix_seconds(parse_created_at("c"))).collect()]
    assert vals[0] == int(dt.datetime(2026, 3, 15, 20, 4, 9, tzinfo=UTC).timestamp()) and vals[1] is None


def _processed_row(idEvent, text, rts, favs, pos=0, neu=0, neg=0, t=None, cat="Football"):
    t = t or dt.datetime(2026, 3, 2, 12, 1, tzinfo=UTC)
    return (1, 0, t, idEvent, text, rts, favs, pos, neu, neg, "en", cat, "{}")


PROCESSED = ("sequence_number long, partition_id int, enqueued_time timestamp, idEvent string, full_text string, "
             "retweet_count string, favorite_count string, positive int, neutral int, negative int, "
             "language string, category string, full_tweet string")


def _matches(spark):
    cols = ", ".join(f"{c} string" for c in D.MATCH_COLUMNS)
    return spark.createDataFrame([("7", "Port Oak vs Port Elm", "2026-03-02", "Park", None, "", "1", "Port Oak",
                                   None, "2", "Port Elm", None, "")], cols)


def test_team_words_match_anywhere_and_null_sums(spark):
    rows = spark.createDataFrame([_processed_row("7", "great support", "n/a", "1", pos=1),
                                  _processed_row("7", None, "2", "x")], PROCESSED)
    out = S.match_stats(rows, _matches(spark)).orderBy("match_positive_count").collect()
    assert len(out) == 2
    unscored, scored = out
    assert scored.home_mentions == 1 and scored.away_mentions == 1 and scored.match_rts is None
    assert unscored.home_mentions == 0 and unscored.match_favorites is None and unscored.match_rts == 2


def test_unpack_lines_and_quarantine(spark):
    good = gzip.compress(b'[]\n[{"event_id":"1","full_text":"a","retweet_count":2},{"event_id":"2"}]\n'
                         b'{"event_id":"3","retweet_count":"4"}\n')
    bad_json = gzip.compress(b'[{"event_id":"1"}]\nnot json\n')
    plain = b'{"event_id":"5"}'
    t = dt.datetime(2026, 3, 2, tzinfo=UTC)
    msgs = spark.createDataFrame([(1, t, bytearray(good)), (2, t, bytearray(bad_json)), (3, t, bytearray(plain))],
                                 "sequence_number long, enqueued_time timestamp, body binary")
    dec = MS.decoded_messages(msgs)
    rows = sorted((r.line_index, r.element_index, r.event_id, r.retweet_count) for r in MS.unpack(dec).collect())
    assert rows == [(1, 0, "1", 2), (1, 1, "2", None), (2, 0, "3", None)]
    status = {r.sequence_number: r.status for r in MS.audit(dec).collect()}
    assert status == {1: "ok", 2: "bad_json", 3: "bad_gzip"}


def test_tagged_property_cleanup(spark):
    msgs = spark.createDataFrame([(1, {"adfEventId": "ab-12_X"}, bytearray(b'{"full_text":"t","retweet_count":"3"}')),
                                  (2, None, bytearray(b"{}"))],
                                 "sequence_number long, properties map<string,string>, body binary")
    out = MS.tagged_posts(msgs).collect()
    assert [(r.event_id, r.full_text, r.retweet_count) for r in out] == [("12_X", "t", None)]


def test_latency_percentiles_are_nearest_rank(spark):
    created = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=UTC)
    body = json.dumps({"created_at": "Mon Mar 02 12:00:00 +0000 2026"})
    lags = [1.1, 1.2, 1.2, 1.9, 2.5, 3.0, 3.1, 3.2, 40.0, 41.5]
    rows = [(body, created + dt.timedelta(seconds=s)) for s in lags] + [("{}", created)]
    out = S.enqueue_latency(spark.createDataFrame(rows, "full_tweet string, enqueued_time timestamp")).collect()
    assert [(r.rows, r.measured, r.p50_s, r.p95_s, r.max_s) for r in out] == [(11, 10, 2.5, 41.5, 41.5)]


def test_copies_of_a_body_point_to_the_first_across_hours(spark):
    body, other = (bytearray(gzip.compress(b, mtime=0)) for b in (b"[]", b"{}"))
    rows = [(5, 1, body), (9, 1, body), (3, 2, body), (7, 4, body), (8, 4, other)]
    df = spark.createDataFrame([(n, dt.datetime(2026, 3, 2, h, tzinfo=UTC), b) for n, h, b in rows],
                               "sequence_number long, enqueued_time timestamp, body binary")
    found = {r.sequence_number: r.duplicate_of for r in MS.audit(MS.decoded_messages(df)).collect()}
    assert found == {5: None, 9: 5, 3: 5, 7: 3, 8: None}


def test_expanded_bodies_keep_what_cannot_be_read(spark):
    df = spark.createDataFrame([('{"a":1,"b":{"c":"x"}}',), ('{"a":"y"}',), ("oops",)], "body string")
    out = {(r.a, r.b and r.b.c, r.unreadable_body) for r in MS.expand_json(df, "body").collect()}
    assert out == {("1", "x", None), ("y", None, None), (None, None, "oops")}
