"""Access to the landed Parquet tables, one folder holding one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchpulse.session import configure

FEED_TABLES = (
    "fixture_feed", "team_feed", "team_aliases", "topic_terms", "feed_lines", "seen_ids",
    "raw_messages", "processed_posts", "tagged_messages", "labelled_posts",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table (``<root>/<name>.parquet``)."""
    configure(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
