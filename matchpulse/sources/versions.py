"""Stored tables and models that are replaced as a whole.

Each write makes a new folder ``version=<n>`` and marks it when it is complete.  Readers take the newest
complete version, so they never see half a table, and earlier versions stay for those still reading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARK = "_SUCCESS"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_complete(spark: SparkSession, folder: str) -> bool:
    fs, mark = _file_system(spark, f"{folder}/{MARK}")
    return fs.exists(mark)


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, mark = _file_system(spark, f"{folder}/{MARK}")
    fs.create(mark, True).close()


def folder_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of what lies in a folder and begins with ``prefix``, sorted."""
    fs, base = _file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(base)] if fs.exists(base) else []
    return sorted(n for n in names if n.startswith(prefix))


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n.removeprefix("version=")) for n in folder_names(spark, path, "version="))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version, or None before the first."""
    folders = [f"{path}/version={n}" for n in reversed(_numbers(spark, path))]
    return next((f for f in folders if is_complete(spark, f)), None)


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for the next version; numbers of interrupted writes are not used again."""
    return f"{path}/version={max(_numbers(spark, path), default=0) + 1}"


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Store ``table`` as the new version and return it as stored.  It may be derived from the version before."""
    folder = next_version(table.sparkSession, path)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    folder = current_version(spark, path)
    return spark.read.parquet(folder) if folder else None
