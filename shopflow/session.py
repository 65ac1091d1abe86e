"""Spark session helpers shared by the jobs.

Jobs never create their own session; they take one.  ``local_session`` is a
convenience for running the jobs on one machine (tests, notebooks), and the
other helpers read locations from whatever session the caller passes.
"""

from __future__ import annotations

import atexit
import os
import uuid
import weakref

from pyspark.sql import SparkSession

APP_PREFIX = "shopflow"


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    warehouse_dir: str | None = None,
    checkpoint_dir: str | None = None,
    event_log_dir: str | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Build (or reuse) a local session tuned for small inputs.

    Adaptive execution stays on so that joins switch to broadcast only after
    runtime statistics prove a side small, and skewed partitions are split.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(APP_PREFIX)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if event_log_dir:
        builder = builder.config("spark.eventLog.enabled", "true").config(
            "spark.eventLog.dir", event_log_dir
        )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the tables the jobs store: the session's warehouse dir."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Location of one stored output under the warehouse root."""
    return f"{warehouse_root(spark)}/{APP_PREFIX}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    wins.  Without it, a folder under the warehouse root is used, which is
    shared storage whenever the warehouse is.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/{APP_PREFIX}/_checkpoints"
    try:
        sc = spark.sparkContext
    except Exception:
        # sessions without a local context handle (remote clients) only need the folder
        return target
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions configured for the session."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return max(1, os.cpu_count() or 1)


#: Folders named by ``scratch_folder`` in this process and not yet deleted, and the tables that read them.
_scratch_paths: dict[str, SparkSession] = {}
_scratch: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the reliable checkpoint folder, deleted by ``release`` or when the process ends."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/materialized/{name}-{uuid.uuid4().hex}"
    _scratch_paths[path] = spark
    return path


def materialize(df, name: str = "table", compression: str | None = None):
    """Write ``df`` once as Parquet under the reliable checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but in a single job (an RDD
    checkpoint recomputes its input a second time to write it).  The folder
    is shared storage on a cluster, so the result survives executor loss.
    ``release`` deletes it; what is left goes when the process ends.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.parquet(path, compression=compression)
    stored = spark.read.schema(df.schema).parquet(path)
    _scratch[stored] = path
    return stored


def _delete(path: str) -> None:
    spark = _scratch_paths.pop(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def release(*tables) -> None:
    """Delete tables made by ``materialize``, or folders named by ``scratch_folder``, that nothing will read again."""
    for table in tables:
        _delete(table if isinstance(table, str) else _scratch.pop(table))


@atexit.register
def _release_all() -> None:
    for path in list(_scratch_paths):
        try:
            _delete(path)
        except Exception:  # the session has ended, and with it the way to the storage
            return
