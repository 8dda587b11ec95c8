"""Session helpers: a configured SparkSession and shared work folders."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "matchpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Times are interpreted in UTC, AQE re-plans joins and partition counts at run
    time (including the broadcast of a join side only once its measured size is under
    the threshold), and skewed join partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Session settings that the library depends on, for sessions made elsewhere.

    JSON objects may repeat a key, and Python workers get batches of up to 16 MB, however long the rows are.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  Only a local session (as in
    tests) may leave it unset and gets a fresh local folder; on a cluster that is an error, because
    executors would not see the driver's folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="matchpulse-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def store_dir(spark: SparkSession, root: str, name: str) -> str:
    """The folder that keeps ``name`` between runs for the tables under ``root``."""
    return f"{shared_dir(spark)}/stored/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
