"""Row numbering within groups that does not put a whole group into one task.

Requires a checkpoint folder (``spark.checkpoint.dir``, see ``matchpulse.session.shared_dir``).

A plain ``row_number().over(Window.partitionBy(key))`` sorts each group in a single
task, which fails when one key holds a large share of the rows.  Here the rows are
range-partitioned on (key, order), numbered inside each range, and each range is
offset by the sizes of the earlier ranges of the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered_within(df: DataFrame, key: str, order: list[Column], name: str = "rn",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its ``key`` by ``order``."""
    from matchpulse.session import shared_dir
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Materialised once, so every branch below sees the same range of each row.
    ranged = df.repartitionByRange(n, F.col(key), *order).withColumn("_rp", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_rp", key).orderBy(*order)))
    sizes = ranged.groupBy("_rp", key).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.partitionBy(key).orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select("_rp", key, "_off"), ["_rp", key])
            .withColumn(name, F.col("_off") + F.col("_local")).drop("_rp", "_local", "_off"))
