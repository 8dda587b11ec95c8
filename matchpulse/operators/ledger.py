"""The seen-id ledger: dropping posts already sent, and keeping the ledger compact.

The ledger is a Parquet table that keeps, with each id, the stream and batch that appended it.  It has a folder for
each span of ids.  Ids grow with time, so a batch of new posts meets few spans and reads only these, however long the
ledger is.  Inside a span each batch rewrites only its own folder, and a retried batch never counts its own ids as seen.
The membership test is an anti-join that Spark plans as a shuffle or a broadcast by measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.functions import json as J
from matchpulse.sources import versions as V

LEDGER_SCHEMA = "value string, stream string, batch_id long"
SPAN = 10**15


def posts_with_ids(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects with a string ``text`` and a string ``id_str``."""
    v = J.parsed_object(F.col("line"))
    return (lines.withColumn("_v", v)
            .filter(J.json_type(F.col("_v"), "$.text") == "STRING")
            .withColumn("id_str", J.string_at(F.col("_v"), "$.id_str"))
            .filter(F.col("id_str").isNotNull()).drop("_v"))


def first_line_per_id(posts: DataFrame) -> DataFrame:
    """Each id's earliest received line, ties broken by the smaller line (byte order).

    ``min`` over a struct is algebraic, so an id re-sent many times is reduced map-side.
    """
    return posts.groupBy("id_str").agg(F.min(F.struct("received_at", "line")).alias("_f")).select(
        "id_str", "_f.received_at", "_f.line")


def drop_seen(posts: DataFrame, seen_ids: DataFrame) -> DataFrame:
    return posts.join(seen_ids.select(F.col("value").alias("id_str")), "id_str", "left_anti")


def dedupe_against(lines: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """New posts: not in the ledger, one row per id (its first line)."""
    return first_line_per_id(drop_seen(posts_with_ids(lines), seen_ids))


def compact(ledger: DataFrame) -> DataFrame:
    """Each id once, compared exactly as strings."""
    return ledger.select("value").distinct()


def span_of(id_str: Column) -> Column:
    """The span of ids that an id lies in, about two days of posts; -1 for what is no number."""
    return F.coalesce(F.floor(id_str.try_cast("decimal(38, 0)") / SPAN).cast("long"), F.lit(-1))


def read_ledger(spark: SparkSession, path: str, stream: str | None = None, before_batch: int = 0,
                ids: DataFrame | None = None) -> DataFrame:
    """The ledger's rows.  With ``stream``, without those that this stream's batches from ``before_batch`` on appended.

    With ``ids`` (a column ``id_str``), only the spans that hold them are read.  A ledger has few thousand spans at most.
    """
    folder = V.current_version(spark, path)
    spans = set(V.folder_names(spark, folder, "span=")) if folder else set()
    if ids is not None and spans:
        spans &= {f"span={r.span}" for r in ids.select(span_of(F.col("id_str")).alias("span")).distinct().collect()}
    if not spans:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    rows = spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(
        *(f"{folder}/{span}" for span in sorted(spans)))
    return rows if stream is None else rows.filter((F.col("stream") != stream) | (F.col("batch_id") < before_batch))


def _write_spans(rows: DataFrame, folder: str, writer: str) -> None:
    """Write rows of the ledger's columns below each span, in place of what the same writer left there."""
    spans = rows.withColumns({"span": span_of(F.col("value")), "writer": F.lit(writer)})
    (spans.repartition("span").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("span", "writer").parquet(folder))


def append_ids(ids: DataFrame, path: str, stream: str, batch_id: int) -> None:
    """Add a batch's new ids; re-running the batch replaces them.

    ``ids`` must be stored already: a lazy result that reads this ledger would lose its input.
    """
    spark = ids.sparkSession
    if V.current_version(spark, path) is None:
        reset_ledger(spark, path)
    _write_spans(ids.select(F.col("id_str").alias("value"), F.lit(stream).alias("stream"),
                            F.lit(batch_id).cast("long").alias("batch_id")),
                 V.current_version(spark, path), f"{stream}-{batch_id}")


def reset_ledger(spark: SparkSession, path: str) -> None:
    """Start an empty ledger; only ever called on explicit request, or for the first batch."""
    V.mark_complete(spark, V.next_version(spark, path))


def compact_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the stored ledger with each id once, in one file for each span, and switch to it in one step.

    Run it while no batch appends.  An id keeps the batch that appended it, so a batch that is retried after this
    still doesn't count its own ids as seen.
    """
    folder = V.next_version(spark, path)
    once = read_ledger(spark, path).groupBy("value").agg(F.min(F.struct("batch_id", "stream")).alias("by"))
    _write_spans(once.select("value", "by.stream", "by.batch_id"), folder, "compacted")
    V.mark_complete(spark, folder)
    return read_ledger(spark, path)
