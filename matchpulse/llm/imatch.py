"""Document fingerprints by I-Match over several randomised lexicons.

A term counts if the share of documents that hold it lies in a band: rarer terms are mostly
noise and more frequent ones say little.  A text's terms, sorted and distinct, are hashed once for each of 64
random subsets of that lexicon.  The subsets keep from half of the terms down to one in 512, so
some stay unchanged by a small edit of a short text and others by a large edit of a long one.
The likeness of two fingerprints is the share of their non-empty hashes that agree.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import arrow_rows, stored

TERM = re.compile(r"\w+")
SUBSETS = 64
#: Bits of a term's hash that must be zero for a subset to keep it: eight subsets for each rate from 1/2 to 1/512.
RATES = np.repeat(np.array([1, 3, 4, 5, 6, 7, 8, 9], dtype=np.uint64), 8)
_SALTS = np.array([xxhash.xxh64_intdigest(f"subset {i}") | 1 for i in range(SUBSETS)], dtype=np.uint64)


def terms_of(text: str | None) -> set[str]:
    return set(TERM.findall((text or "").lower()))


def lexicon(docs: DataFrame, text_col: str = "text", low: float = 0.002, high: float = 0.1) -> list[int]:
    """Hashes of the terms that at least ``low`` and at most ``high`` of all documents hold.

    The list is bounded however large the corpus is: documents with t distinct terms on average have
    at most t / ``low`` terms that frequent.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for rows in batches:
            for text in rows["text"]:
                seen.update(terms_of(text))
            if len(seen) > 1_000_000:
                yield hashed(seen)
                seen.clear()
        yield hashed(seen)

    def hashed(seen: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame({"term": np.array([xxhash.xxh64_intdigest(t) for t in seen], dtype=np.uint64).view(np.int64),
                             "n": np.fromiter(seen.values(), dtype=np.int64, count=len(seen))})

    total = docs.count()
    with arrow_rows(docs, 500):
        counts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "term long, n long")
        kept = counts.groupBy("term").agg(F.sum("n").alias("n")).filter(
            (F.col("n") >= max(2, low * total)) & (F.col("n") <= high * total))
        return sorted(r[0] for r in kept.select("term").collect())


def fingerprint(text: str | None, known: set[int] | frozenset[int]) -> np.ndarray:
    """64 hashes of 16 bits; 0 stands for a subset that has none of the text's terms.

    A text without any lexicon term is fingerprinted by all its terms, and one without terms by zeros.
    """
    hashes = [xxhash.xxh64_intdigest(t) for t in terms_of(text)]
    terms = np.array(sorted([h for h in hashes if h in known] or hashes), dtype=np.uint64)
    mixed = (terms[:, None] ^ terms[:, None] >> np.uint64(29)) * _SALTS
    mixed ^= mixed >> np.uint64(32)
    kept = (mixed & (np.uint64(1) << RATES) - np.uint64(1)) == 0
    sums = np.where(kept, mixed * _SALTS[::-1] | np.uint64(1), np.uint64(0)).sum(axis=0, dtype=np.uint64)
    return np.where(kept.any(axis=0), (sums >> np.uint64(48)) | np.uint64(1), 0).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal hashes among those that either text fills; equal fingerprints give 1."""
    filled = (a != 0) | (b != 0)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


class Fingerprinter:
    """Fingerprints under one lexicon, built once in each Python worker."""

    def __init__(self, terms: list[int]):
        self.terms, self.known = np.array(terms, dtype=np.int64), None

    def __getstate__(self):
        return {"terms": self.terms, "known": None}

    def __call__(self, text: str | None) -> np.ndarray:
        if self.known is None:
            self.known = frozenset(self.terms.view(np.uint64).tolist())
        return fingerprint(text, self.known)


def fingerprints(docs: DataFrame, terms: list[int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and its fingerprint in hexadecimal digits."""
    shared = docs.sparkSession.sparkContext.broadcast(Fingerprinter(terms))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({id_col: rows["id"], "fingerprint": [
                shared.value(t).tobytes().hex() for t in rows["text"]]})

    with arrow_rows(docs, 500):
        return stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
            run, f"`{id_col}` long, fingerprint string"), "text-fingerprints")
