"""Bus messages: unpacking, auditing and packing gzipped bodies, and tagged messages.

A raw-topic body is gzip of text lines; each line is a JSON array of attributed rows
(one per match the post was attributed to), or a bare object standing for an array of
one.  Only the gzip codec runs in Python (an Arrow-batched pandas UDF); splitting,
parsing and validation are Spark array and JSON expressions over one message per row,
so a message is checked whole without any shuffle.
"""

from __future__ import annotations

import gzip
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchpulse.functions import json as J
from matchpulse.functions.codec import gunzip_text
from matchpulse.functions.time import MICROS_PER_HOUR, window_end

ELEMENT_SCHEMA = T.StructType([
    T.StructField("full_tweet", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
])
LINE_SCHEMA = T.ArrayType(ELEMENT_SCHEMA)
TAGGED_SCHEMA = ("sequence_number bigint, property_key string, event_id string, full_text string, retweet_count bigint, "
                 "favorite_count bigint")


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Add ``lines`` (non-blank body lines, each with its parse) and ``status``.

    ``status`` is ``bad_gzip`` when the body does not fully unzip, ``bad_json`` when it isn't UTF-8 or a non-blank
    line is not a JSON array or object, else ``ok``.  An array's elements that aren't objects have only null fields.
    """
    g = messages.withColumn("_g", gunzip_text(F.col("body")))
    lines = F.filter(F.split(F.col("_g.text"), "\n", -1), lambda l: ~l.rlike(r"^\s*$"))
    parsed = F.transform(lines, lambda l: F.struct(
        l.alias("line"),
        F.when(J.parse(l).isNotNull() & F.regexp_replace(l, r"^\s+", "").rlike(r"^[\[{]"),
               F.coalesce(F.from_json(l, LINE_SCHEMA), F.transform(
                   F.from_json(l, "array<string>"), lambda e: F.from_json(e, ELEMENT_SCHEMA)))).alias("elements")))
    with_lines = g.withColumn("lines", parsed)
    bad_line = F.exists("lines", lambda x: x["elements"].isNull())
    return with_lines.withColumn(
        "status", F.when(F.col("_g.error") != "bad_utf8", F.lit("bad_gzip"))
        .when(F.col("_g.error").isNotNull() | bad_line, F.lit("bad_json")).otherwise(F.lit("ok"))).withColumn(
        "reason", F.coalesce(F.col("_g.error"), F.when(bad_line, F.lit("bad_json")))).drop("_g")


def unpack(decoded: DataFrame, metadata: tuple = ("sequence_number", "enqueued_time")) -> DataFrame:
    """One attributed row per array element of readable messages.

    ``line_index`` counts non-blank lines from 0 and ``element_index`` elements from 0.  The message's
    ``metadata`` columns are kept on every row.
    """
    ok = decoded.filter(F.col("status") == "ok")
    per_line = ok.select(*metadata, F.posexplode("lines").alias("line_index", "l"))
    per_elem = per_line.select(*metadata, "line_index", F.posexplode("l.elements").alias("element_index", "e"))
    return per_elem.select(
        *metadata, F.col("line_index").cast("int"),
        F.col("element_index").cast("int"), "e.event_id", "e.full_text", "e.retweet_count",
        "e.favorite_count", "e.full_tweet")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages that give no rows, with their sequence number and reason."""
    return decoded.filter(F.col("status") != "ok").select("sequence_number", "enqueued_time", "reason")


def audit(decoded: DataFrame) -> DataFrame:
    """Per message: status, line/empty-line/element counts and the earlier copy it repeats.

    ``duplicate_of`` is the smallest sequence number among earlier messages (by enqueue
    time, then sequence number) with identical body bytes, compared by their SHA-256.  Copies are ranked
    within an hour and hours are combined after that, so one much repeated body spreads over tasks.
    """
    ok = F.col("status") == "ok"
    copy_key = (F.coalesce(F.sha2("body", 256), F.lit("")).alias("_digest"),
                F.coalesce(F.floor(F.unix_micros("enqueued_time") / F.lit(MICROS_PER_HOUR)), F.lit(-1)).alias("_hour"))
    counted = decoded.select(
        "sequence_number", "enqueued_time", *copy_key, "status",
        F.when(ok, F.size("lines")).alias("lines"),
        F.when(ok, F.size(F.filter("lines", lambda x: x["line"].rlike(r"^\s*\[\]\s*$")))).alias("empty_lines"),
        F.when(ok, F.aggregate("lines", F.lit(0), lambda acc, x: acc + F.size(x["elements"]))).alias("rows"))
    hours = decoded.select("sequence_number", *copy_key).groupBy("_digest", "_hour").agg(
        F.min("sequence_number").alias("_first"))
    before = hours.select("_digest", "_hour", F.min("_first").over(
        Window.partitionBy("_digest").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    w = (Window.partitionBy("_digest", "_hour").orderBy("enqueued_time", "sequence_number")
         .rowsBetween(Window.unboundedPreceding, -1))
    ranked = counted.withColumn("_within", F.min("sequence_number").over(w)).join(before, ["_digest", "_hour"])
    return ranked.select("sequence_number", "status", F.col("lines").cast("int"),
                          F.col("empty_lines").cast("int"), F.col("rows").cast("int"),
                          F.least("_within", "_before").alias("duplicate_of"))


def expand_json(df: DataFrame, column: str) -> DataFrame:
    """The keys of all JSON objects in ``column`` as columns, their types merged over all rows.

    Values whose types can't be merged become JSON text.  Texts that aren't objects are kept in
    ``unreadable_body``.
    """
    body = J.parsed_object(F.col(column))
    merged = df.select(F.schema_of_variant_agg(body)).first()[0]
    if not merged.startswith("OBJECT<") or merged == "OBJECT<>":
        return df.select(F.col(column).alias("unreadable_body"))
    schema = re.sub(r"\b(VOID|VARIANT)\b(?=[,>])", "STRING", re.sub(r"\bOBJECT<", "STRUCT<", merged))
    parsed = df.select(F.when(body.isNotNull(), F.from_json(column, schema)).alias("_post"),
                       F.when(body.isNull(), F.col(column)).alias("unreadable_body"))
    return parsed.select("_post.*", "unreadable_body")


def tagged_posts(messages: DataFrame) -> DataFrame:
    """One row per message property: the match id cleaned to ``A-Z0-9_`` and the JSON body.

    Counts must be JSON numbers; a body that is not a JSON object gives null fields.
    """
    body = F.col("body").cast("string")
    v = J.parsed_object(body)
    return messages.select(
        "sequence_number", F.explode("properties").alias("property_key", "_value"),
        F.try_variant_get(v, "$.full_text", "string").alias("full_text"),
        J.number_at(v, "$.retweet_count").alias("retweet_count"),
        J.number_at(v, "$.favorite_count").alias("favorite_count")).select(
        "sequence_number", "property_key",
        F.regexp_replace(F.col("_value"), "[^A-Z0-9_]", "").alias("event_id"),
        "full_text", "retweet_count", "favorite_count")


def published(packed: DataFrame, batch_id: int) -> DataFrame:
    """Packed bodies as topic messages: sequence number, partition and enqueue time beside each body.

    The number is made of the batch (21 bits), the partition (20 bits) and the place in it (22 bits).  A message is enqueued
    when its last post arrives.
    """
    partition = F.spark_partition_id()
    place = F.monotonically_increasing_id().bitwiseAND((1 << 22) - 1)
    return packed.select(
        (F.lit(batch_id << 42) + partition.cast("long") * (1 << 22) + place).alias("sequence_number"),
        partition.alias("partition_id"), F.col("last_time").alias("enqueued_time"), "body")


PACKED_SCHEMA = T.StructType([
    T.StructField("body", T.BinaryType()),
    T.StructField("first_time", T.TimestampType()),
    T.StructField("last_time", T.TimestampType()),
    T.StructField("posts", T.IntegerType()),
    T.StructField("rows", T.IntegerType()),
])


def _packer(max_bytes: int, max_micros: int):
    def pack_partition(batches):
        lines: list[str] = []
        times: list = []
        rows, edge = 0, None
        body = b""
        out = []

        def close():
            if lines:
                out.append((body, times[0], times[-1], len(lines), rows))

        for pdf in batches:
            for line, t, n, now in zip(pdf["line"], pdf["t"], pdf["n"], pdf["edge"]):
                candidate = gzip.compress(("\n".join(lines + [line]) + "\n").encode("utf-8"), mtime=0)
                too_late = bool(lines) and (t - times[0]) / pd.Timedelta(microseconds=1) >= max_micros
                if lines and (too_late or now != edge or len(candidate) > max_bytes):
                    close()
                    lines, times, rows = [], [], 0
                    candidate = gzip.compress((line + "\n").encode("utf-8"), mtime=0)
                edge = now
                lines.append(line)
                times.append(t)
                rows += int(n)
                body = candidate
            if out:
                yield pd.DataFrame(out, columns=["body", "first_time", "last_time", "posts", "rows"])
                out = []
        close()
        if out:
            yield pd.DataFrame(out, columns=["body", "first_time", "last_time", "posts", "rows"])
    return pack_partition


def pack(rows: DataFrame, post_keys: tuple, time_col: str, max_bytes: int = 1024,
         max_seconds: int = 1, partitions: int | None = None, window_seconds: int | None = None) -> DataFrame:
    """Batch attributed rows into gzipped bodies, one JSON array line per post.

    Posts are range-partitioned and sorted by time, then each partition is cut into
    bodies in order: a body closes when its next post would be ``max_seconds`` or more
    after its first, or would push its compressed size over ``max_bytes`` (a single
    post is always accepted).  A partition boundary also closes a body, so every body
    holds posts consecutive in time, and no task holds more than one time range.  With
    ``window_seconds``, no body holds posts of two time windows of that length.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    elem = F.struct(*[F.col(c) for c in ELEMENT_SCHEMA.fieldNames()])
    posts = rows.groupBy(*post_keys).agg(
        F.min(time_col).alias("t"),
        F.to_json(F.collect_list(elem)).alias("line"),
        F.count(F.lit(1)).alias("n"))
    edge = F.unix_micros(window_end("t", window_seconds)) if window_seconds else F.lit(0).cast("long")
    ordered = posts.withColumn("edge", edge).repartitionByRange(n, "t").sortWithinPartitions("t", "line")
    return ordered.mapInPandas(_packer(max_bytes, max_seconds * 1_000_000), PACKED_SCHEMA)
