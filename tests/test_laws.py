"""Laws that tie jobs together, checked on the landed tables."""

from pyspark.sql import functions as F

from matchpulse.operators import messages as MS
from matchpulse.plans import dimension, feed, stats, topic


def test_pack_round_trip_and_bounds(spark, data_root):
    rows = topic.unpack_raw_messages(spark, data_root)
    packed = MS.pack(rows, ("sequence_number", "line_index"), "enqueued_time").cache()
    bounds = packed.select(
        F.max(F.when(F.col("posts") > 1, F.length("body"))).alias("max_multi"),
        F.max(F.unix_micros("last_time") - F.unix_micros("first_time")).alias("span")).first()
    assert (bounds.max_multi or 0) <= 1024 and bounds.span < 1_000_000
    back = MS.unpack(MS.decoded_messages(packed.select(
        F.monotonically_increasing_id().alias("sequence_number"), F.col("first_time").alias("enqueued_time"),
        "body")))
    cols = ["event_id", "full_text", "retweet_count", "favorite_count", "full_tweet"]
    assert back.select(cols).exceptAll(rows.select(cols)).count() == 0
    assert rows.select(cols).exceptAll(back.select(cols)).count() == 0
    assert packed.agg(F.sum("rows")).first()[0] == rows.count()


def test_coverage_sums(spark, data_root):
    c = feed.attribution_coverage(spark, data_root)
    bad = c.filter((F.col("blank_lines") + F.col("reject_lines") + F.col("post_lines") != F.col("lines"))
                   | (F.col("unattributed") + F.col("single_match") + F.col("multi_match") != F.col("post_lines")))
    assert bad.count() == 0
    assert c.agg(F.sum("lines")).first()[0] == spark.read.parquet(f"{data_root}/feed_lines.parquet").count()


def test_detail_equals_sum_of_windows(spark, data_root):
    windows = stats.match_stats_stream(spark, data_root).groupBy("match_id").agg(
        F.sum("match_mentions").alias("mentions"), F.sum("home_rts").alias("home_rts"))
    detail = stats.match_detail(spark, data_root).select("match_id", "mentions", "home_rts")
    assert windows.exceptAll(detail).count() == 0 and detail.exceptAll(windows).count() == 0


def test_backfill_pages_cover_search(spark, data_root):
    page1 = feed.search_match_posts(spark, data_root)
    back = feed.paged_search_backfill(spark, data_root)
    first = back.filter("page = 1").select("match_id", "post_id")
    assert first.exceptAll(page1.select("match_id", "post_id")).count() == 0
    assert back.groupBy("match_id", "post_id").count().filter("count > 1").count() == 0


def test_next_page_is_disjoint(spark, data_root):
    from matchpulse.operators import search as SR
    posts = SR.english_posts(feed.attributed_feed(spark, data_root))
    p1 = SR.search_page(posts)
    p2 = SR.search_page(posts, SR.next_cursors(p1))
    assert p1.select("match_id", "post_id").intersect(p2.select("match_id", "post_id")).count() == 0


def test_ledger_dedupe_is_idempotent(spark, data_root, tmp_path):
    from matchpulse.operators import ledger as L
    lines = spark.read.parquet(f"{data_root}/feed_lines.parquet")
    path = str(tmp_path / "ledger")

    def run(batch):
        fresh = L.dedupe_against(lines, L.read_ledger(spark, path, "feed", batch))
        rows = fresh.collect()
        L.append_ids(spark.createDataFrame(rows, fresh.schema), path, "feed", batch)
        return len(rows)

    first = run(0)
    assert first > 0 and run(0) == first and run(1) == 0


def test_keywords_are_non_empty(spark, data_root):
    kw = dimension.build_match_keywords(spark, data_root)
    assert kw.filter(F.col("keyword") == "").count() == 0
    m = dimension.build_match_dimension(spark, data_root)
    assert m.groupBy("idEvent").count().filter("count > 1").count() == 0
