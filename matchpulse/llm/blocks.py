"""Passing the next row's text along a global order, without one task seeing all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_with_next(docs: DataFrame, id_col: str, text_col: str, schema: str,
                   pairs: Callable[[Iterator[tuple[int, str, str]]], Iterator[tuple]],
                   rows: int = 4_000) -> DataFrame:
    """Call ``pairs`` on streams of (id, text, next text) in ascending id; the first text follows the last.

    Quantiles of the ids cut the order into blocks of about ``rows`` rows, or into 10,000 larger ones; a task
    streams through one block or several.
    A block also gets a copy of the first row of the next one.  Null texts count as empty, null ids come first,
    and rows that share an id follow in the order of their texts.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n = docs.count()
    rows = max(rows, n // 10_000)
    cuts = sorted(set(docs.approxQuantile("id", [i * rows / n for i in range(1, -(-n // rows))], 0.1 * rows / n))) \
        if n > rows else []
    edges = np.array(cuts, dtype=np.int64)

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(), "right").astype(np.int32))

    firsts = {r[0]: r[1] for r in docs.select("id").withColumn("block", block_of("id"))
              .groupBy("block").agg(F.min("id")).collect()}
    filled = sorted(firsts)
    # The first row of a block also ends the block before it; the first of all ends the last.
    ends = {firsts[b]: filled[i - 1] for i, b in enumerate(filled)}
    starts, before = np.array(sorted(ends), dtype=np.int64), np.array([ends[k] for k in sorted(ends)], dtype=np.int32)

    @F.pandas_udf("int")
    def ended_block(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(starts, ids.to_numpy())
        hit = (at < len(starts)) & (starts[np.minimum(at, len(starts) - 1)] == ids.to_numpy())
        return pd.Series(np.where(hit, before[np.minimum(at, len(starts) - 1)], -1).astype(np.int32))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def stream():
            held = None
            for batch in batches:
                for block, tail, id_, text in batch[["block", "tail", "id", "text"]].itertuples(index=False):
                    if held and held[0] == block:
                        yield held[1], held[2], text
                    held = None if tail else (block, id_, text)

        out = []
        for row in pairs(stream()):
            out.append(row)
            if len(out) == 2_000:
                yield pd.DataFrame(out, columns=names)
                out = []
        yield pd.DataFrame(out, columns=names)

    names = [c.strip().split()[0] for c in schema.split(",")]
    own = F.struct(block_of("id").alias("block"), F.lit(False).alias("tail"))
    end = F.struct(ended_block("id").alias("block"), F.lit(True).alias("tail"))
    placed = docs.withColumn("at", F.explode(F.filter(F.array(own, end), lambda x: x["block"] >= 0)))
    return placed.select("at.*", "id", "text").repartition("block").sortWithinPartitions(
        "block", "tail", "id", "text").mapInPandas(run, schema)
