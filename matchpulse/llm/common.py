"""What several corpus operators share: text columns, stored steps and running totals."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that every executor sees: a lost executor costs
    only its own tasks, and a table that is used twice is computed once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_by_worker(key: Hashable, make: Callable):
    """What ``make`` returns, made once in each Python worker and kept for its later tasks.

    Code that is shipped with tasks gets new module variables each time, so these can't keep anything.
    """
    kept = sys.modules.setdefault("_kept_by_worker", types.ModuleType("_kept_by_worker"))
    if getattr(kept, "key", None) != key:  # one at a time, so that memory stays bounded
        kept.key, kept.value = key, make()
    return kept.value


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` does just that, and faster, where all characters are ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def word_count(text: Column) -> Column:
    """Words (runs of anything but ASCII white space) in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


@contextmanager
def arrow_rows(df: DataFrame, rows: int):
    """While a step runs, hand Python workers batches of so many rows: few where texts may be long."""
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(key)
    conf.set(key, str(rows))
    try:
        yield
    finally:
        conf.set(key, before)


def running(df: DataFrame, within: Sequence[str], part: str, order: Sequence[str],
            **amounts: Column) -> DataFrame:
    """Add, for each amount, its sum over the rows that come before in the same ``within`` group.

    Rows are ordered by ``part``, then ``order``.  Only the rows of one part meet in a task;
    the totals of whole parts, one row each, carry the sum from part to part.  ``df`` is read
    twice and should be a stored table.
    """
    keys = [*within, part]
    before = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(*(F.sum(c).alias(f"_total_{n}") for n, c in amounts.items()))
    totals = totals.select(
        *(F.col(k).alias(f"_key_{k}") for k in keys),
        *(F.coalesce(F.sum(f"_total_{n}").over(before), F.lit(0)).alias(f"_before_{n}") for n in amounts))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumns({f"_inside_{n}": F.coalesce(F.sum(c).over(inside), F.lit(0))
                             for n, c in amounts.items()})
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return summed.join(totals, match).select(
        *df.columns, *((F.col(f"_before_{n}") + F.col(f"_inside_{n}")).alias(n) for n in amounts))
