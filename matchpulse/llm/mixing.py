"""Mixing sources to target weights by pivotal dependent rounding.

A source's target gives each of its documents a fractional number of copies.  Two fractions
at a time trade mass, up or down at random, until one is a whole number; what the pair takes
in words stays the same, and so does each document's expected number of copies.  Groups of
documents are rounded in parallel and leave one fraction each; those meet in the next level
of a reduction tree, until one fraction per source is left and is rounded to the nearest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.llm.common import stored

GROUP = 5_000
FAN_IN = 1_000
ADDED = ("source_size", "target", "copies")


def source_targets(docs: DataFrame, source: str, size: str, cycle: tuple[float, ...] = (5, 2, 1),
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source with its size and target.

    Sources in code point order, null last, weigh as ``cycle`` repeats, and share ``share`` times
    the corpus by weight.  No target exceeds ``most`` times its source; the others share the rest.
    The order of the sources is taken in one task: this table has a row per source, not per document.
    """
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    order = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    sources = stored(docs.groupBy(source).agg(F.sum(size).alias("source_size")).withColumn(
        "_weight", F.element_at(weights, (order % len(cycle) + 1).cast("int"))), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap, level = most * F.col("source_size"), 0.0
    while True:  # the water level rises until the capped sources' excess has found a place
        full = cap <= F.lit(level) * F.col("_weight")
        held, left = sources.agg(F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
                                 F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0.0))).first()
        rise = (share * total - held) / left if left else level
        if rise <= level * (1 + 1e-12):
            break
        level = rise
    return sources.select(source, "source_size", F.least(cap, F.lit(level) * F.col("_weight")).alias("target"))


def round_pair_by_pair(size: np.ndarray, part: np.ndarray, luck: np.random.Generator) -> np.ndarray:
    """Round fractions in the given order; at most one of the results is not 0 or 1."""
    part, draws, held = part.astype(float).copy(), luck.random(len(part)), -1
    for i in range(len(part)):
        if not 1e-9 < part[i] < 1 - 1e-9:
            part[i] = round(part[i])
            continue
        if held < 0:
            held = i
            continue
        ratio = size[held] / size[i]
        up, down = min(1 - part[held], part[i] / ratio), min(part[held], (1 - part[i]) / ratio)
        move = up if draws[i] * (up + down) < down else -down
        part[held] += move
        part[i] -= move * ratio
        open_ = [j for j in (held, i) if 1e-9 < part[j] < 1 - 1e-9]
        for j in (held, i):
            if j not in open_:
                part[j] = round(part[j])
        held = open_[0] if open_ else -1
    return part


def _round_group(seed: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: the fraction left at the end then mostly belongs to a small one.
        rows = rows.sort_values(["_words", "_id"], ascending=[False, True], kind="stable", ignore_index=True)
        luck = np.random.default_rng([seed, len(rows), int(rows["_group"].iloc[0])])
        rows["_part"] = round_pair_by_pair(rows["_words"].to_numpy(float), rows["_part"].to_numpy(), luck)
        return rows

    return run


def mix(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", source: str = "source",
        size: str = "size", seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and the whole number of ``copies`` the mix takes of each row.

    ``targets`` is what ``source_targets`` returns.  The words a source gives differ from its target
    by at most half a document.  Copies are the document's share rounded up or down.  Documents
    without words get none.  Rows that agree in id, source and size are taken alike.  Columns named
    like an added one are replaced.  The same input gives the same mix however it is partitioned.
    """
    docs = docs.drop(*ADDED)
    alike = docs.groupBy(F.col(id_col).alias("_id"), F.col(source).alias("_source"),
                         F.col(size).alias("_size")).agg(F.count("*").alias("_n"))
    per_source = alike.groupBy("_source").agg(F.ceil(F.count("*") / GROUP).alias("_groups"))
    targets = targets.withColumnRenamed(source, "_of")
    share = F.when(F.col("_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = alike.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of").join(
        per_source.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of"))).select(
        "_id", "_source", "_size", "source_size", "target", (F.col("_size") * F.col("_n")).alias("_words"),
        F.floor(share).alias("_whole"), (share - F.floor(share)).alias("_part"),
        F.pmod(F.xxhash64("_id", "_size"), F.col("_groups")).cast("long").alias("_group"), "_groups")
    open_ = (F.col("_part") > 0) & (F.col("_part") < 1)
    level, done = rows, None
    while True:
        level = stored(level.groupBy("_source", "_group").applyInPandas(_round_group(seed), level.schema), "mix-level")
        more = (level.agg(F.max("_groups")).first()[0] or 1) > 1
        closed = level.filter(~open_) if more else level.withColumn("_part", F.round("_part"))
        done = closed if done is None else done.unionByName(closed)
        if not more:
            break
        level = level.filter(open_).withColumns({
            "_group": F.floor(F.col("_group") / FAN_IN), "_groups": F.ceil(F.col("_groups") / FAN_IN)})
    done = done.select("_id", "_source", "_size", "source_size", "target",
                       (F.col("_whole") + F.col("_part")).cast("long").alias("copies"))
    same = (F.col(id_col).eqNullSafe(F.col("_id")) & F.col(source).eqNullSafe(F.col("_source"))
            & F.col(size).eqNullSafe(F.col("_size")))
    return docs.join(done, same).select(*docs.columns, *ADDED)


def repeated(docs: DataFrame, copies: Column) -> DataFrame:
    """Each row as often as ``copies`` says; rows with none go."""
    columns = docs.columns
    return docs.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select(*columns)
