"""Sharding by sampled splitters: shards of near-equal size, with copies of a text side by side.

Documents are ordered by (hash of the text, id).  A sample drawn with probability
proportional to size gives the boundaries of many small ranges; ranges that turn out too
full are sampled again and subdivided.  Sizes summed over the ranges then tell each
document where it lies in the whole order, and so its shard and its slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import running, stored


def _range_of(splitters: list[tuple[int, int]]):
    """A column function: how many splitters lie at or before (key, id)."""
    keys = np.array([k for k, _ in splitters], dtype=np.int64)
    ids = np.array([i for _, i in splitters], dtype=np.int64)

    @F.pandas_udf("int")
    def place(key: pd.Series, id_: pd.Series) -> pd.Series:
        k, i = key.to_numpy(), id_.to_numpy()
        low, high = np.searchsorted(keys, k, "left"), np.searchsorted(keys, k, "right")
        out = low.copy()
        for a in np.unique(low[low < high]):  # a splitter has this very key: its id decides
            rows = (low == a) & (low < high)
            out[rows] = a + np.searchsorted(ids[a:high[rows][0]], i[rows], "right")
        return pd.Series(out.astype(np.int32))

    return place


def _draw(rows: DataFrame, wanted: int, total: int, seed: int) -> set[tuple[int, int]]:
    """About ``wanted`` (key, id) pairs, each drawn with probability proportional to its size."""
    luck = F.pmod(F.xxhash64("_key", "_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = rows.filter(luck < F.col("_size") * F.lit(wanted / max(total, 1))).select("_key", "_id")
    return {(r[0], r[1]) for r in drawn.distinct().collect()}


def assign_shards(docs: DataFrame, shards: int, size: str, id_col: str = "doc_id", text_key: str = "text_key",
                  ranges: int = 256, together: float = 0.01) -> DataFrame:
    """Add ``shard`` and ``slot`` to each row so that the shards' sums of ``size`` are near equal.

    ``docs`` has one row per document: an integer id, a positive size, and a 64-bit hash of the
    text.  Slots count from 0 without gaps in each shard.  Copies of a text lie in one shard
    unless they amount to more than ``together`` of a shard.  Null ids order first; repeated rows
    are placed one by one; an empty table gives an empty result.  Up to about ``8 * ranges``
    sampled keys are held on the driver, however large the input.
    """
    rows = stored(docs.drop("shard", "slot").withColumns({
        "_id": F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))), "_key": F.coalesce(text_key, F.lit(0)),
        "_size": F.col(size).cast("long")}), "shard-rows")
    total, n = rows.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    drawn = sorted(_draw(rows, 8 * ranges, total, 1))
    splitters = set(drawn[8::8])
    for seed in range(2, 8):
        placed = rows.withColumn("_range", _range_of(sorted(splitters))("_key", "_id")) if splitters else \
            rows.withColumn("_range", F.lit(0))
        limit = max(4 * n // ranges, 10_000)
        full = [r[0] for r in placed.groupBy("_range").count().filter(F.col("count") > limit).collect()]
        new = _draw(placed.filter(F.col("_range").isin(full)).withColumn("_size", F.lit(1)),
                    2 * ranges, max(n, 1), seed) - splitters if full else set()
        if not new:
            break
        splitters |= new
    placed = stored(running(stored(placed, "shard-ranges"), [], "_range", ["_key", "_id"],
                            _bytes=F.col("_size"), _row=F.lit(1)).withColumn(
        "shard", F.least(F.floor((F.col("_bytes") + F.col("_size") / 2) * shards / F.lit(max(total, 1))),
                         F.lit(shards - 1)).cast("int")), "shard-places")
    # A text whose copies straddle a boundary: at most one per boundary, so this table is tiny.
    cut = placed.groupBy("_key").agg(
        F.min("shard").alias("_first"), F.max("shard").alias("_last"), F.sum("_size").alias("_all")).filter(
        (F.col("_first") < F.col("_last")) & (F.col("_all") <= together * total / shards)).select("_key", "_first")
    placed = placed.join(F.broadcast(cut), "_key", "left").withColumn("shard", F.coalesce("_first", "shard"))
    starts = placed.groupBy("shard").agg(F.min("_row").alias("_start"))
    return placed.join(F.broadcast(starts), "shard").select(
        *docs.drop("shard", "slot").columns, "shard", (F.col("_row") - F.col("_start")).cast("long").alias("slot"))
