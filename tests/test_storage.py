"""Stored files keep values exactly, and jobs refuse folders that executors can't share."""

import datetime as dt
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from matchpulse.operators.ledger import append_ids, compact_ledger, read_ledger
from matchpulse.plans import dimension, feed, topic
from matchpulse.session import shared_dir
from matchpulse.sources.versions import read_current, replace_table


def test_cluster_without_shared_folder_is_an_error():
    context = SimpleNamespace(master="spark://host:7077", _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(
        getCheckpointDir=lambda: SimpleNamespace(isDefined=lambda: False))))
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_histories_and_keywords_merge_twice_without_change(spark, small_root, tmp_path):
    for job in (dimension.upsert_match_dimension, dimension.upsert_team_dimension):
        store = str(tmp_path / job.__name__)
        first = Counter(job(spark, small_root, store).collect())
        assert Counter(job(spark, small_root, store).collect()) == first
    keywords = dimension.build_match_keywords(spark, small_root, str(tmp_path / "keywords"))
    assert Counter(read_current(spark, str(tmp_path / "keywords")).collect()) == Counter(keywords.collect())


def test_daily_load_goes_on_from_the_stored_mark(spark, small_root, tmp_path):
    store = str(tmp_path / "load")
    assert feed.load_increment(spark, small_root, store).count() > 0
    assert feed.load_increment(spark, small_root, store).count() == 0


def test_ids_once_returned_are_in_the_ledger(spark, small_root, tmp_path):
    ledger = str(tmp_path / "ledger")
    new = feed.dedupe_against_ledger(spark, small_root, ledger).count()
    assert new > 0 and feed.dedupe_against_ledger(spark, small_root, ledger).count() == 0
    assert compact_ledger(spark, ledger).count() == new
    assert feed.dedupe_against_ledger(spark, small_root, ledger).count() == 0


def test_retried_batch_does_not_see_its_own_ids_even_after_compaction(spark, tmp_path):
    path = str(tmp_path / "ledger")
    for batch, ids in enumerate(("ab", "cd")):
        append_ids(spark.createDataFrame([(i,) for i in ids], "id_str string"), path, "s", batch)
    compact_ledger(spark, path)

    def seen(*args):
        return {r.value for r in read_ledger(spark, path, *args).collect()}

    assert seen("s", 1) == {"a", "b"} and seen("other", 0) == seen() == {"a", "b", "c", "d"}


def test_interrupted_write_is_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    (tmp_path / "table" / "version=2").mkdir()
    assert read_current(spark, path).count() == 3
    replace_table(read_current(spark, path).limit(1), path)
    assert read_current(spark, path).count() == 1


def test_unreadable_messages_are_stored_with_their_reason(spark, data_root, tmp_path):
    topic.unpack_raw_messages(spark, data_root, str(tmp_path / "bad"))
    audit = topic.raw_message_audit(spark, data_root).filter("status <> 'ok'")
    bad = read_current(spark, str(tmp_path / "bad")).filter("reason IS NOT NULL")
    assert {r.sequence_number for r in bad.collect()} == {r.sequence_number for r in audit.collect()}
