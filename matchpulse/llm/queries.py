"""The corpus operators applied to whole tables: job(spark, root) -> DataFrame.

``root`` holds one Parquet file or folder per table.  Each job reads all rows and whole texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchpulse.llm import (
    collocations, exact, imatch, language, mixing, packing, shards, simhash, substrings, tokens, transducer, urls)
from matchpulse.llm.blocks import pair_with_next
from matchpulse.llm.common import arrow_rows, stored, word_count


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = stored(_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")),
                  "document-sizes")
    mixed = mixing.mix(docs, mixing.source_targets(docs, "source", "size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts each document belongs to, and which one stays."""
    groups = exact.exact_groups(_table(spark, root, "documents").select("doc_id", "text"))
    return groups.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, with each document's slot in its shard."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    return shards.assign_shards(docs, 16, "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.simhash_groups(_table(spark, root, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How alike each document's fingerprint is to that of its half-replaced text and of the next document.

    The edit replaces the second half of a text by the beginning of the next document.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(imatch.Fingerprinter(imatch.lexicon(docs)))

    def compare(stream):
        prints, known = shared.value, ("", None)
        for doc_id, text, following in stream:
            own = known[1] if known[1] is not None and known[0] == text else prints(text)
            known = (following, prints(following))
            half = len(text) // 2
            edited = text[:len(text) - half] + following[:half]
            changed = prints(edited)
            yield (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.tobytes().hex(),
                   changed.tobytes().hex(), imatch.likeness(own, changed), imatch.likeness(own, known[1]))

    with arrow_rows(docs, 500):
        return stored(pair_with_next(
            docs, "doc_id", "text", "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double", compare), "edited-fingerprints", "zstd")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    sample = language.labelled_sample(docs.filter(~held_out), "lang", "text", "doc_id")
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), sample).select(
        "doc_id", "held_out", "lang_pred", "score")


#: (host, path, verdict) of the configured URL list.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def pack_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    content = tokens.vocabulary(vocabulary or tokens.default_vocabulary())
    encoded = packing.tokenised(_table(spark, root, "documents").select("doc_id", "text"), content, 2048)
    return packing.pack(encoded, 2048, {"ids_crc32": F.crc32("ids")}).select(
        F.col("doc").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page's URL by the configured list, else by token rules learned from labels.

    A page's path ends in the id of the document it shows, whose labels say if it is toxic or poor.
    """
    pages = _table(spark, root, "pages").select("page_id", "url")
    shown = F.regexp_extract(urls.url_path(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1)
    labels = _table(spark, root, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    labelled = pages.withColumn("doc_id", F.when(shown != "", shown).cast("long")).join(labels, "doc_id")
    return urls.judge_urls(pages, URL_RULES, urls.mine_rules(labelled)).select(
        "page_id", "host", "path", "rule", "verdict", "url")


def remove_repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier one has."""
    kept = substrings.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return kept.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    phrases = collocations.count_phrases(_table(spark, root, "documents").select("lang", "text"))
    return collocations.collocations(phrases)


def count_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens of a word-level vocabulary each document has, and whether they exceed a window of 2048."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    counted = transducer.count_tokens(docs, transducer.word_vocabulary(vocabulary or transducer.default_word_vocabulary()))
    with arrow_rows(docs, 500):
        return stored(counted.select(
            "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
            (F.col("n_tokens") > 2048).alias("over_limit")), "token-counts")
