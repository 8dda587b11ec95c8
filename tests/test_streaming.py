"""Streaming jobs give the batch results over the same landed tables."""

import time
from collections import Counter

from pyspark.sql import functions as F
from matchpulse.operators import stats as S
from matchpulse.plans import dimension, stats
from tests.compare import spark_rows


def same(a, b):
    return Counter(spark_rows(a)[1]) == Counter(spark_rows(b)[1])


def test_closed_windows_do_not_depend_on_batches(spark, small_root, tmp_path):
    table = spark.read.parquet(f"{small_root}/processed_posts.parquet").orderBy("sequence_number")
    whole = stats.closed_match_stats(spark, small_root)
    landed, work, rows = tmp_path / "in", str(tmp_path / "work"), table.collect()
    landed.mkdir()
    for name in ("fixture_feed", "team_feed"):
        (landed / f"{name}.parquet").symlink_to(f"{small_root}/{name}.parquet")
    for k in range(0, len(rows), len(rows) // 3 + 1):  # each part lands after the stream has read the one before
        spark.createDataFrame(rows[k:k + len(rows) // 3 + 1], table.schema).coalesce(1).write.mode("append").parquet(
            str(landed / "processed_posts.parquet"))
        parts = stats.closed_match_stats(spark, str(landed), work)
    assert same(parts, whole)

    late = stats.late_rows_report(spark, small_root)
    matches = dimension.current_matches(spark, small_root)
    on_time = S.match_stats(table.join(late, "sequence_number", "left_anti"), matches)
    end = table.selectExpr("max(enqueued_time) - INTERVAL 1 MINUTE").first()[0]
    closed = whole.filter("late_sequence_number IS NULL").drop("late_sequence_number")
    assert closed.count() and same(closed, on_time.filter(F.col("WindowEnd") <= F.lit(end)))
    counted = S.base_rows(table, matches).join(late, "sequence_number", "left_semi")
    assert same(whole.filter("late_sequence_number IS NOT NULL").select("late_sequence_number", "match_mentions"),
                counted.selectExpr("sequence_number AS late_sequence_number", "1L AS match_mentions"))
