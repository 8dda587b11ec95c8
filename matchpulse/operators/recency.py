"""Recency filters on a post's creation time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.functions import json as J
from matchpulse.functions.time import MICROS_PER_DAY, ceil_to, parse_created_at


def posts_with_created(lines: DataFrame) -> DataFrame:
    """Posts (JSON objects with a string text) with ``created`` parsed from ``created_at``."""
    v = J.parsed_object(F.col("line"))
    return (lines.withColumn("_v", v).filter(J.json_type(F.col("_v"), "$.text") == "STRING")
            .withColumn("created", parse_created_at(J.any_at(F.col("_v"), "$.created_at", "string")))
            .drop("_v"))


def filter_recent(lines: DataFrame, max_age_seconds: int = 3600) -> DataFrame:
    """Keep posts created at most ``max_age_seconds`` before receipt (or after it)."""
    p = posts_with_created(lines).filter(F.col("created").isNotNull())
    age = F.unix_micros("received_at") - F.unix_micros("created")
    return p.filter(age <= F.lit(max_age_seconds * 1_000_000)).select("received_at", "created", "line")


def daily_increments(lines: DataFrame) -> DataFrame:
    """Posts accepted by daily runs at each UTC midnight T, each reading lines received in
    (T - 1 day, T] and accepting posts created in the same interval.

    Every line belongs to exactly one run (the midnight closing its receipt day), so the
    whole history is one row-wise filter.
    """
    p = posts_with_created(lines).withColumn("run_at", ceil_to("received_at", MICROS_PER_DAY))
    day = F.make_dt_interval(F.lit(1))
    ok = (F.col("created") > F.col("run_at") - day) & (F.col("created") <= F.col("run_at"))
    return p.filter(ok).select("run_at", "received_at", "created", "line")
