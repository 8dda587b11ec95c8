"""Landed sports-API responses: JSON documents holding an array of fixture objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIXTURE_FIELDS = ("idEvent", "strEvent", "dateEvent", "strTime", "strThumb", "strReferee",
                  "idHomeTeam", "idAwayTeam", "idLeague", "intRound")


def explode_payloads(documents: DataFrame, doc_col: str = "document", array_field: str = "events",
                     fields: tuple = FIXTURE_FIELDS, keep: tuple = ("pulled_at",)) -> DataFrame:
    """One row per element of each document's array, every field as a string.

    A missing key or JSON null gives null; a document whose array is empty, null or
    missing gives no rows.  Columns in ``keep`` (such as the landing time) are carried.
    """
    schema = f"struct<{array_field}: array<struct<{', '.join(f'{f}: string' for f in fields)}>>>"
    parsed = documents.select(*keep, F.from_json(F.col(doc_col), schema).alias("_d"))
    return parsed.select(*keep, F.explode(f"_d.{array_field}").alias("_e")).select(
        *[F.col(f"_e.{f}").alias(f) for f in fields], *keep)


def read_api_payloads(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """Read landed response files (one JSON document per file) and explode their arrays.

    The file's modification time stands in for the pull time when none is given.
    """
    docs = (spark.read.text(path, wholetext=True)
            .select(F.col("value").alias("document"),
                    F.col("_metadata.file_modification_time").alias("pulled_at")))
    return explode_payloads(docs, **kwargs)
