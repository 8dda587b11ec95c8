"""Packing tokenised documents into fixed windows by non-negative least squares.

Documents longer than a window fill whole windows and leave a rest.  Rests are counted in a
histogram of fixed size, and all combinations of up to three lengths that fill a window are
enumerated; a non-negative least-squares fit says how often to use each (Krell et al., 2021).  The repeat counts are
rounded down, and what is left of the histogram is packed greedily.  Only the histogram and
the resulting recipes, neither of which grows with the corpus, are on the driver: each piece finds its
window from its own rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.llm.common import arrow_rows, stored
from matchpulse.llm.tokens import Encoder

BINS = 128


def tokenised(docs: DataFrame, vocabulary: str, window: int, end_id: int = 1, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """One stored row per document with its ``ids`` (little-endian 32-bit integers, ``end_id`` last).

    Null texts count as empty and have only the end id.  ``length_bin`` is the rest's length in steps of
    window / 128, rounded up; ``rest_rank`` and ``full_rank`` count the rests of that bin, and the whole windows, that
    precede in the same ``part`` of the table.
    """
    encode = Encoder(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, rests, full = TaskContext.get().partitionId(), np.zeros(BINS + 1, dtype=np.int64), 0
        for rows in batches:
            out = []
            for doc, text in zip(rows["id"], rows["text"], strict=True):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                length_bin = -(-(len(ids) % window) * BINS // window)
                out.append((doc, ids.tobytes(), len(ids), part, length_bin, rests[length_bin], full))
                rests[length_bin] += 1
                full += len(ids) // window
            yield pd.DataFrame(out, columns=["doc", "ids", "n", "part", "length_bin", "rest_rank", "full_rank"])

    with arrow_rows(docs, 200):
        return stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
            run, "doc long, ids binary, n long, part int, length_bin int, rest_rank long, full_rank long"), "tokens", "zstd")


def combinations_of(total: int) -> np.ndarray:
    """All ways to write ``total`` as a sum of one to three positive lengths, one column of counts each."""
    found = []
    for a in range(1, total + 1):
        for b in range(0, min(a, total - a) + 1):
            c = total - a - b
            if c <= b:
                found.append(np.bincount([a, b, c], minlength=total + 1))
    found = np.array(found).T
    found[0] = 0
    return found


def non_negative_fit(a: np.ndarray, b: np.ndarray, rounds: int = 600) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b`` (active sets, after Lawson and Hanson)."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(rounds):
        slope = a.T @ (b - a @ x)
        slope[free] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[best] = True
        while free.any():
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if trial[free].min() > 0:
                x = trial
                break
            low = free & (trial <= 0)
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x = x + step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def recipes(histogram: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """(Pieces of each length in a window, number of such windows), using up the histogram exactly."""
    left, out = histogram.astype(np.int64).copy(), []
    left[0] = 0
    ways = combinations_of(BINS)
    repeats = non_negative_fit(ways[1:].astype(float), left[1:].astype(float))
    for k in np.argsort(-repeats, kind="stable"):
        used = ways[:, k] > 0
        times = min(int(repeats[k]), int((left[used] // ways[used, k]).min()))
        if times > 0:
            left -= times * ways[:, k]
            out.append((ways[:, k], times))
    while left.any():  # longest first, then whatever still fits
        way, room = np.zeros_like(left), BINS
        while room and (fits := np.flatnonzero((left - way)[:room + 1] > 0)).size:
            longest = fits[-1]
            take = min(room // longest, left[longest] - way[longest])
            way[longest] += take
            room -= take * longest
        used = way > 0
        times = int((left[used] // way[used]).min())
        left -= times * way
        out.append((way, times))
    return out


def _window_finder(found: list[tuple[np.ndarray, int]]):
    """A column function from a rest's bin and rank to its window's number."""
    first = np.concatenate([[0], np.cumsum([t for _, t in found])]).astype(np.int64)
    per_bin = {}
    for b in range(1, BINS + 1):
        uses = [(k, way[b], times) for k, (way, times) in enumerate(found) if way[b]]
        per_bin[b] = (np.concatenate([[0], np.cumsum([m * t for _, m, t in uses])]).astype(np.int64),
                      np.array([first[k] for k, _, _ in uses], dtype=np.int64),
                      np.array([m for _, m, _ in uses], dtype=np.int64))

    @F.pandas_udf("long")
    def window_of(length_bin: pd.Series, rank: pd.Series) -> pd.Series:
        bins, ranks, out = length_bin.to_numpy(), rank.to_numpy(), np.zeros(len(rank), dtype=np.int64)
        for b in np.unique(bins):
            rows = bins == b
            starts, begin, each = per_bin[int(b)]
            at = np.searchsorted(starts, ranks[rows], "right") - 1
            out[rows] = begin[at] + (ranks[rows] - starts[at]) // each[at]
        return pd.Series(out)

    return window_of, int(first[-1])


def pack(tokens: DataFrame, window: int, carry: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per piece: ``doc``, ``start``, ``length``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``tokens`` is what ``tokenised`` returned for this window.  ``carry`` names further columns made from a piece's
    ``ids``; the default returns the ids.  Each id lies in exactly one piece, and a document is cut only where it
    exceeds a window.  An empty table gives no piece.
    """
    carry = carry or {"ids": F.col("ids")}
    counts = stored(tokens.groupBy("part", "length_bin").agg(
        F.count("*").alias("rests"), F.sum(F.floor(F.col("n") / window)).alias("full")), "lengths")
    histogram = np.zeros(BINS + 1, dtype=np.int64)
    for b, n in counts.groupBy("length_bin").agg(F.sum("rests")).collect():
        histogram[b] = n
    window_of, packed = _window_finder(recipes(histogram))
    before = Window.partitionBy("length_bin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.withColumn("earlier", F.coalesce(F.sum("rests").over(before), F.lit(0))).groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("length_bin", "earlier"))).alias("earlier"),
        F.sum("full").alias("full"))
    all_before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", "earlier", F.coalesce(F.sum("full").over(all_before), F.lit(0)).alias("full"))
    piece = F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / window).cast("int"))).alias("k")
    pieces = tokens.join(parts, "part").select(
        "doc", "ids", "n", "length_bin", (F.col("rest_rank") + F.col("earlier")[F.col("length_bin")]).alias("rank"),
        (F.col("full_rank") + F.col("full")).alias("full"), piece)
    start = (F.col("k") * window).cast("long")
    pieces = pieces.select(
        "doc", start.alias("start"), F.least(F.lit(window), F.col("n") - start).cast("long").alias("length"), "n",
        "length_bin", "rank", (F.col("full") + F.col("k")).alias("full"),
        F.expr(f"substring(ids, k * {4 * window} + 1, {4 * window})").alias("ids"))
    pieces = pieces.select(
        "doc", "start", "length", F.col("n").alias("doc_tokens"), "length_bin", "rank", "full",
        *(c.alias(name) for name, c in carry.items()))
    named = ["doc", "start", "length", "doc_tokens", "sequence_id", "offset", *carry]
    # A piece that fills a window needs no neighbours, so its ids stay where they are.
    whole = pieces.filter(F.col("length") == window).withColumns(
        {"sequence_id": F.col("full") + packed, "offset": F.lit(0).cast("long")})
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc", "start", "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    rests = pieces.filter(F.col("length") < window).withColumn(
        "sequence_id", window_of("length_bin", "rank")).withColumn(
        "offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    return whole.select(named).unionByName(rests.select(named))
