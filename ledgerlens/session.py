"""Spark session settings and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for TIMESTAMP_NTZ arithmetic,
# adaptive execution so joins pick broadcast or shuffle from measured sizes,
# and skew handling for the one item that carries a large share of trades.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Checkpoint files written by a job are removed by Spark once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    The one the session names in ``spark.checkpoint.dir``, else a folder in
    its warehouse, which all executors see as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        set_by_code = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = set_by_code.get() if set_by_code.isDefined() else spark.conf.get("spark.sql.warehouse.dir") + "/_ledgerlens"
    return root


def set_checkpoint_root_if_unset(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` as checkpoint root only when the session names none."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable with :func:`checkpoint_root`."""
    used = spark.sparkContext._jsc.sc().getCheckpointDir()
    if used.isDefined():
        return used.get()
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several branches of a plan: it is
    computed once, and a lost executor re-reads files instead of recomputing
    the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be checked with os.path."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it is absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


__all__ = ["build_session", "checkpoint_root", "set_checkpoint_root_if_unset", "new_run_folder",
           "path_exists", "list_subfolders", "local_path", "RECOMMENDED_CONF", "materialize",
           "ensure_checkpoint_dir"]
