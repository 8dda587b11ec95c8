"""Exact de-duplication of texts that holds when one text makes up much of the corpus.

Copies are combined three times: inside each task, then inside salted groups of a digest,
then over the salts.  Every step groups by the whole text, so a digest only routes rows and
never decides that two texts are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import ascii_lower

ADDED = ("text_sha256", "keep_id", "group_size")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 salts: int = 16) -> DataFrame:
    """Add to each document its text's digest, the id that stays, and the number of equal texts.

    Texts are equal when they agree after lower-casing A-Z; null counts as empty.  The largest
    id of a group stays.  Rows that repeat an id and its text count as copies but share one
    fate.  A null id stays only in a group that has no other.  Columns of ``docs`` named like an added one are
    replaced; an empty table gives an empty result.
    """
    docs = docs.drop(*ADDED)
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    keyed = docs.withColumn("text_sha256", F.sha2(text, 256))
    # Only texts whose digest repeats are compared; the others have no copy.  The salt spreads a text with very
    # many copies from here on.
    repeated = keyed.groupBy("text_sha256").count().filter("count > 1").select(
        "text_sha256", F.explode(F.array(*(F.lit(s).cast("long") for s in range(salts)))).alias("salt"))
    copies = keyed.select(
        "text_sha256", F.pmod(F.xxhash64(id_col), F.lit(salts)).alias("salt"), text.alias("content"),
        F.col(id_col).alias("id")).join(repeated, ["text_sha256", "salt"], "left_semi")
    salted = copies.groupBy("text_sha256", "salt", "content").agg(
        F.max("id").alias("id"), F.count("*").alias("n"))
    groups = salted.groupBy("text_sha256", "content").agg(F.max("id").alias("id"), F.sum("n").alias("n"))
    # Two texts under one digest would stop the job here instead of being merged.
    one_text = F.when(F.count("*") == 1, F.max("id")).otherwise(
        F.raise_error(F.lit("two different texts have the same SHA-256 digest")).cast(copies.schema["id"].dataType))
    groups = groups.groupBy("text_sha256").agg(one_text.alias("keep_id"), F.sum("n").alias("group_size"))
    return keyed.join(groups, "text_sha256", "left").select(
        *docs.columns, "text_sha256",
        F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of equal texts, with the columns it came with."""
    return exact_groups(docs, id_col, text_col).filter(
        F.col(id_col).eqNullSafe(F.col("keep_id"))).select(*docs.columns)
