"""Jobs over the bus topics: raw (attributed, gzipped) and tagged messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.operators import authors as A
from matchpulse.operators import classify as C
from matchpulse.operators import messages as MS
from matchpulse.plans.dimension import load_lexicons
from matchpulse.plans.text import saved_sentiment_model, saved_topic_model
from matchpulse.session import run_dir
from matchpulse.sources.files import EXACT_CSV
from matchpulse.sources.tables import read_table
from matchpulse.sources.topics import land_partitions, last_sequence_number, topic_partitions, topic_stream
from matchpulse.sources.versions import replace_table
from matchpulse.streaming.jobs import finish, start_tagged_export


def decoded_raw(spark: SparkSession, root: str) -> DataFrame:
    return MS.decoded_messages(read_table(spark, root, "raw_messages"))


def unpacked(spark: SparkSession, root: str) -> DataFrame:
    return MS.unpack(decoded_raw(spark, root))


def unpack_raw_messages(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """One attributed row per array element of every readable raw-topic message.

    Unreadable messages go to the ``quarantine`` table with their sequence number and reason.
    """
    decoded = decoded_raw(spark, root)
    replace_table(MS.quarantine(decoded), quarantine or run_dir(spark, "unreadable-messages"))
    return MS.unpack(decoded)


def raw_message_audit(spark: SparkSession, root: str) -> DataFrame:
    return MS.audit(decoded_raw(spark, root))


def pack_messages(spark: SparkSession, root: str) -> DataFrame:
    """Re-pack the unpacked raw-topic rows into size- and time-bounded gzipped bodies."""
    return MS.pack(unpacked(spark, root), ("sequence_number", "line_index"), "enqueued_time")


def tagged_posts_export(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Rows of the older producer's messages, appended as headered CSV files by streams of up to 100 messages a batch.

    Each partition of the topic has its own stream and folder of files.  With ``work``, a later run lands and exports only
    messages after those of the runs before.
    """
    work, messages = work or run_dir(spark, "tagged-posts"), read_table(spark, root, "tagged_messages")
    topic, schema = f"{work}/topic", messages.schema
    if topic_partitions(spark, topic):
        messages = messages.filter(F.col("sequence_number") > last_sequence_number(spark, topic, schema))
    land_partitions(messages, topic)
    names = topic_partitions(spark, topic)
    finish(start_tagged_export(topic_stream(spark, f"{topic}/{name}", schema, f"{work}/start"),
                               f"{work}/rows/{name}", f"{work}/checkpoint/{name}") for name in names)
    # Folders are read one by one, as only then Spark leaves out files of unfinished batches.
    read = spark.read.schema(MS.TAGGED_SCHEMA).options(**{**EXACT_CSV, "emptyValue": ""})
    return reduce(DataFrame.unionByName, (read.csv(f"{work}/rows/{name}") for name in names),
                  spark.createDataFrame([], MS.TAGGED_SCHEMA))


def multi_match_posts(spark: SparkSession, root: str) -> DataFrame:
    return A.multi_match_posts(unpacked(spark, root))


def influencer_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rows by verified authors above 10,000 followers: what the influencer stream appends."""
    return A.influencers(unpacked(spark, root))


def influencer_cards(spark: SparkSession, root: str) -> DataFrame:
    return A.influencer_cards(influencer_stream(spark, root))


def influencer_reach_per_match(spark: SparkSession, root: str) -> DataFrame:
    return A.influencer_reach(unpacked(spark, root))


def classify_raw_messages(spark: SparkSession, root: str) -> DataFrame:
    rows = unpacked(spark, root)
    scored = C.with_topic(rows, "full_text", load_lexicons(spark, root))
    return scored.select("sequence_number", "line_index", "element_index", "event_id", "score", "category")


def enrich_messages(spark: SparkSession, root: str) -> DataFrame:
    """Unpacked raw rows with language, topic category and sentiment flags, in the
    processed topic's record layout (counts as strings, match id as ``idEvent``)."""
    rows = unpacked(spark, root)
    e = C.enrich(rows, load_lexicons(spark, root), saved_sentiment_model(spark, root))
    return e.select(F.col("event_id").alias("idEvent"), "full_text",
                    F.col("retweet_count").cast("string").alias("retweet_count"),
                    F.col("favorite_count").cast("string").alias("favorite_count"),
                    "positive", "neutral", "negative", "language", "category", "full_tweet",
                    "sequence_number", "line_index", "element_index")


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    rows = unpacked(spark, root)
    return rows.select("sequence_number", "line_index", "element_index", "event_id",
                       C.detect_language(F.col("full_text")).alias("language"))


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of English, on-topic unpacked rows by the stored model."""
    e = C.with_topic(unpacked(spark, root), "full_text", load_lexicons(spark, root))
    gated = e.filter((C.detect_language(F.col("full_text")) == "en") & (F.col("category") == "Football"))
    return C.score_sentiment(gated, saved_sentiment_model(spark, root)).select(
        "sequence_number", "line_index", "element_index", "event_id", "sentiment")


def predict_topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """Raw-topic rows scored by the stored topic model (the same transform runs on a stream)."""
    rows = unpacked(spark, root).select(
        "sequence_number", "line_index", "element_index", "event_id",
        F.coalesce("full_text", F.lit("")).alias("description"))
    return saved_topic_model(spark, root).transform(rows).select(
        "sequence_number", "line_index", "element_index", "event_id", "predicted")


TAGGED_POSTS_SQL = """
WITH e AS (SELECT sequence_number, decode(body) AS b, unnest(map_entries(properties)) AS kv
           FROM tagged_messages WHERE properties IS NOT NULL),
j AS (SELECT *, CASE WHEN ltrim(b, ' \t\n\r') LIKE '{%' AND json_valid(b) THEN b END AS jb FROM e)
SELECT sequence_number, kv.key AS property_key, regexp_replace(kv.value, '[^A-Z0-9_]', '', 'g') AS event_id,
       jb ->> '$.full_text' AS full_text,
       CASE WHEN json_type(jb, '$.retweet_count') IN ('BIGINT', 'UBIGINT') THEN CAST(jb ->> '$.retweet_count' AS BIGINT) END AS retweet_count,
       CASE WHEN json_type(jb, '$.favorite_count') IN ('BIGINT', 'UBIGINT') THEN CAST(jb ->> '$.favorite_count' AS BIGINT) END AS favorite_count
FROM j
"""
