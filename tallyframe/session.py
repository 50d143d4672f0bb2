"""Session-level helpers: where to put intermediate tables and how to read inputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh private folder, since there every executor shares one disk; on a
    cluster the setting is required because a machine-local folder would be lost with its
    executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no SparkContext here: the setting must name
        # the shared folder.
        if not conf_dir:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        return conf_dir
    current = sc.getCheckpointDir()
    if current:
        return current
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tallyframe-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one output of one run."""
    root = checkpoint_root(spark)
    return os.path.join(root, "tallyframe", name, uuid.uuid4().hex)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    This cuts lineage between dependent stages of a long repair chain, survives the loss
    of executors (the data lives in shared storage, not in executor memory) and lets
    several outputs share one computation. The write's shuffle files are of no more use
    and are removed with its end, so a long chain needs the disk of its largest step only.
    """
    path = work_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("error").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def ship_to_workers(module) -> None:
    """Serialize functions of ``module`` by value when they are sent to Python workers, so
    a UDF defined in this package runs on executors that do not have it installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None where it is unavailable."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def observed(observation, source: DataFrame) -> dict:
    """The metrics of a ``DataFrame.observe`` observation as a dict, after the action ran.

    When the optimizer proves the input empty it can drop the observing node, and the
    observation then holds no row; only if ``source`` is empty does that read as no metrics
    (callers take them as zero). Any other missing metrics are an error."""
    try:
        metrics = dict(observation.get)
    except Exception:
        if source.isEmpty():
            return {}
        raise
    if not metrics and not source.isEmpty():
        raise RuntimeError("the observation holds no metrics although its input has rows")
    return metrics
