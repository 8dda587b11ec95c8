"""Text jobs over the hand-labelled sample: normalisation, lexicon scoring and models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.functions.text import normalize, sentiment_flags as flag_columns
from matchpulse.operators import classify as C
from matchpulse.operators import models as M
from matchpulse.plans.dimension import load_lexicons
from matchpulse.session import store_dir
from matchpulse.sources.tables import read_table


def _labelled(spark, root):
    return read_table(spark, root, "labelled_posts")


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select("sample_id", normalize("description").alias("normalized"))


def classify_topic(spark: SparkSession, root: str) -> DataFrame:
    scored = C.with_topic(_labelled(spark, root).select("sample_id", "description"), "description",
                          load_lexicons(spark, root))
    return scored.select("sample_id", "score", "category")


def sentiment_flags(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select("sample_id", *flag_columns("sentiment"))


def lexicon_term_hits(spark: SparkSession, root: str) -> DataFrame:
    return C.term_hits(_labelled(spark, root), load_lexicons(spark, root))


def evaluate_lexicon_classifier(spark: SparkSession, root: str) -> DataFrame:
    rows = _labelled(spark, root).filter(F.col("category").isNotNull()).select(
        "description", F.col("category").alias("actual"))
    scored = C.with_topic(rows, "description", load_lexicons(spark, root), label_col="predicted")
    return C.confusion_metrics(scored, F.col("actual") == "Football", F.col("predicted") == "Football")


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    out = M.remove_stop_words(_labelled(spark, root).select("sample_id", "description"), "description")
    return out.select("sample_id", "description", "filtered")


def _split(spark, root, split, *required):
    df = _labelled(spark, root).filter(F.col("split") == split)
    for c in required:
        df = df.filter(F.col(c).isNotNull())
    return df


def _fit_topic(spark, root):
    return M.fit_classifier(M.topic_pipeline(), _split(spark, root, "train", "description", "category"),
                            "category", "predicted")


def _fit_sentiment(spark, root):
    train = _split(spark, root, "train", "description", "sentiment").filter(F.col("language") == "en")
    return M.fit_classifier(M.sentiment_pipeline(), train, "sentiment", "sentiment_pred")


def saved_topic_model(spark: SparkSession, root: str) -> PipelineModel:
    """The topic model last stored for these tables; trained only if there is none."""
    return M.saved_or_fitted(spark, store_dir(spark, root, "topic-model"), lambda: _fit_topic(spark, root))


def saved_sentiment_model(spark: SparkSession, root: str) -> PipelineModel:
    """The sentiment model last stored for these tables; trained only if there is none."""
    return M.saved_or_fitted(spark, store_dir(spark, root, "sentiment-model"), lambda: _fit_sentiment(spark, root))


def topic_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train the topic model on the training split, store it for scoring jobs, and predict the test split."""
    model = _fit_topic(spark, root)
    M.save(model, spark, store_dir(spark, root, "topic-model"))
    return model.transform(_split(spark, root, "test", "description").select("sample_id", "description")).select(
        "sample_id", "predicted")


def language_classifier(spark: SparkSession, root: str) -> DataFrame:
    train = _split(spark, root, "train", "description", "language")
    model = M.fit_classifier(M.language_pipeline(), train, "language", "language_pred")
    M.save(model, spark, store_dir(spark, root, "language-model"))
    test = _split(spark, root, "test", "description").select("sample_id", "description")
    return model.transform(test).select("sample_id", "language_pred")


def sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train the sentiment model on English posts, store it for scoring jobs, and predict the test split."""
    model = _fit_sentiment(spark, root)
    M.save(model, spark, store_dir(spark, root, "sentiment-model"))
    test = _split(spark, root, "test", "description").filter(F.col("language") == "en").select(
        "sample_id", "description")
    return model.transform(test).select("sample_id", "sentiment_pred")


def embed_text(spark: SparkSession, root: str) -> DataFrame:
    """Word2Vec trained on all labelled descriptions; one averaged 100-dimension vector per text."""
    texts = _labelled(spark, root).filter(F.col("description").isNotNull()).select("sample_id", "description")
    model = M.embedding_pipeline().fit(texts)
    M.save(model, spark, store_dir(spark, root, "embedding-model"))
    return M.embed(model, texts, ["sample_id"])


NORMALIZE_TEXT_SQL = """
SELECT sample_id, translate(lower(description), 'áéíóú', 'aeiou') AS normalized FROM labelled_posts
"""

CLASSIFY_TOPIC_SQL = """
WITH l AS (SELECT lexicon, term FROM topic_terms WHERE term IS NOT NULL),
s AS (
  SELECT p.sample_id,
         coalesce((SELECT count(*) FROM l WHERE l.lexicon = 'football'
                   AND contains(translate(lower(p.description), 'áéíóú', 'aeiou'), l.term)), 0)
       - coalesce((SELECT count(*) FROM l WHERE l.lexicon = 'nonfootball'
                   AND contains(translate(lower(p.description), 'áéíóú', 'aeiou'), l.term)), 0) AS score
  FROM labelled_posts p)
SELECT sample_id, CAST(CASE WHEN score IS NULL THEN 0 ELSE score END AS INT) AS score,
       CASE WHEN score > 0 THEN 'Football' ELSE 'Non Football' END AS category
FROM s
"""

SENTIMENT_FLAGS_SQL = """
SELECT sample_id, CAST(coalesce(sentiment = 'positive', false) AS INT) AS positive,
       CAST(coalesce(sentiment = 'neutral', false) AS INT) AS neutral,
       CAST(coalesce(sentiment = 'negative', false) AS INT) AS negative
FROM labelled_posts
"""
