"""Loads that go on where the last one stopped, keywords with their intervals, and unusual messages."""

import datetime as dt
import gzip
import json
import os

import pandas as pd
from pyspark.sql import functions as F
from matchpulse.functions.time import parse_created_at
from matchpulse.operators import dimension as D
from matchpulse.operators import ledger as L
from matchpulse.operators import messages as MS
from matchpulse.plans import feed, topic

KEYWORDS = "kw string, idEvent string, valid_from timestamp, valid_to timestamp"


def at(hour, day=3):
    return dt.datetime(2026, 3, day, hour)


def test_posts_that_land_later_on_the_same_day_are_loaded_once(spark, tmp_path):
    def land(*hours):  # posts made up for the test
        rows = [(at(h), json.dumps({"text": f"post {h}", "created_at": at(h).strftime("%a %b %d %H:%M:%S +0000 %Y")})) for h in hours]
        spark.createDataFrame(rows, "received_at timestamp, line string").write.mode("append").parquet(
            str(tmp_path / "feed_lines.parquet"))

    def load():
        return sorted(r.received_at.hour for r in feed.load_increment(spark, str(tmp_path), str(tmp_path / "store")).collect())

    land(9, 10)
    assert load() == [9, 10]
    land(15, 16)
    assert load() == [15, 16] and load() == []


def test_a_batch_reads_only_the_spans_of_its_ids(spark, tmp_path):
    path = str(tmp_path / "ledger")
    old, new, odd = "1000000000000000001", "2000000000000000002", "not a number"

    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "id_str string")

    L.append_ids(ids(old, odd), path, "s", 0)
    L.append_ids(ids(new), path, "s", 1)
    L.append_ids(ids(new), path, "s", 1)  # a retried batch
    assert sorted(r.value for r in L.read_ledger(spark, path).collect()) == [old, new, odd]
    near = L.read_ledger(spark, path, ids=ids("2000000000000000003"))
    assert [r.value for r in near.collect()] == [new] and len(near.inputFiles()) == 1
    assert not L.read_ledger(spark, path, ids=ids("3000000000000000000")).collect()
    L.compact_ledger(spark, path)
    assert [r.value for r in L.read_ledger(spark, path, "s", 1, ids(old, new)).collect()] == [old]


def test_only_real_weekdays_are_read(spark):
    days = spark.createDataFrame([("Tue Mar 03 09:00:00 +0000 2026",), ("Xyz Mar 03 09:00:00 +0000 2026",)], "c string")
    assert [r[0] for r in days.select(parse_created_at("c").isNotNull()).collect()] == [True, False]


def test_status_of_unusual_bodies(spark):
    bodies = [gzip.compress(b) for b in (b'[1]\n[{"event_id": "m"}, 2]', b"\xff\xfe", b"7", b"[]")] + [b"none"]
    rows = spark.createDataFrame([(i, at(1), bytearray(b)) for i, b in enumerate(bodies)],
                                 "sequence_number long, enqueued_time timestamp, body binary")
    decoded = MS.decoded_messages(rows)
    assert [r.status for r in decoded.orderBy("sequence_number").collect()] == ["ok", "bad_json", "bad_json", "ok", "bad_gzip"]
    assert [r.event_id for r in MS.unpack(decoded).orderBy("line_index", "element_index").collect()] == [None, "m", None]


def test_matches_without_a_column_have_nulls(spark, small_root):
    fixtures, teams = (spark.read.parquet(f"{small_root}/{t}.parquet") for t in ("fixture_feed", "team_feed"))
    matches = D.build_matches(fixtures.drop("strReferee"), teams.drop("strTeamBadge"))
    assert matches.count() and not matches.filter(F.coalesce("strReferee", "homeTeamBadge").isNotNull()).count()


def test_tagged_posts_are_exported_once(spark, small_root, tmp_path):
    first = topic.tagged_posts_export(spark, small_root, str(tmp_path / "work")).count()
    assert first and topic.tagged_posts_export(spark, small_root, str(tmp_path / "work")).count() == first


def test_a_topic_is_exported_by_streams_side_by_side(spark, tmp_path):
    schema = "sequence_number long, enqueued_time timestamp, properties map<string,string>, body binary"

    def land(first, last):  # messages made up for the test
        rows = [(i, at(1), {"match": f"M{i}"}, bytearray(b'{"retweet_count": 1}')) for i in range(first, last)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / "tagged_messages.parquet"))

    def export():
        return sorted(r.event_id for r in topic.tagged_posts_export(spark, str(tmp_path), str(tmp_path / "work")).collect())

    def batches():
        return [len(list(folder.glob("[0-9]*"))) for folder in (tmp_path / "work" / "checkpoint").glob("*/commits")]

    land(0, 1000)
    assert export() == sorted(f"M{i}" for i in range(1000))
    assert len(batches()) > 1 and max(batches()) < 10 <= sum(batches())
    land(1000, 1010)
    assert export() == sorted(f"M{i}" for i in range(1010))
