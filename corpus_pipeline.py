"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before kept, and
returns documents with the same columns; the last returns packed pieces of token ids.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.llm import exact, language, mixing, packing, simhash, tokens
from matchpulse.llm.common import stored, word_count

WINDOW = 2048
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
OTHERS = "columns_of_the_caller"


def keeps_other_columns(stage):
    """Pass a stage its documents' further columns as one, so that they can't clash with columns it makes."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, root)
        own = [c for c in docs.columns if c in COLUMNS]
        kept = stage(spark, docs.select(*own, F.struct(*(F.col(f"`{c}`") for c in others)).alias(OTHERS)), root)
        return kept.select(*(F.col(OTHERS)[c].alias(c) if c in others else c for c in docs.columns))

    return run


@keeps_other_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter."""
    sample = language.labelled_sample(docs, "lang", "text", "doc_id")
    if not sample:  # no labels to tell languages apart by
        return language.with_letters(docs)
    judged = language.identify(docs, sample)
    return judged.filter(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


@keeps_other_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of documents with equal texts."""
    return exact.drop_copies(docs)


@keeps_other_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of documents whose SimHash fingerprints are linked."""
    return simhash.drop_near_copies(docs)


@keeps_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents until each source gives its target share of words."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = mixing.mix(sized, mixing.source_targets(sized, "source", "size"))
    copies = mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return mixing.repeated(taken, F.col("_copies")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048, with little padding."""
    encoded = packing.tokenised(docs, tokens.vocabulary(tokens.default_vocabulary()), WINDOW)
    return packing.pack(encoded, WINDOW).withColumnRenamed("doc", "doc_id")


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
