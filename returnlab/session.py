"""Spark session settings and the shared working folder.

Every job in this package is plain DataFrame code; the settings here only pick
sensible defaults for a local run (tests, timing) and leave a cluster's own
settings alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: adaptive execution re-plans joins at run time
# (broadcasting sides whose measured size is small, splitting skewed
# partitions), and all timestamps are UTC.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app: str = "returnlab") -> SparkSession:
    """A local session for tests and timing runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    )
    for k, v in RUNTIME_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir_or_none(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the per-session SQL options the jobs expect (safe on any cluster)."""
    for k, v in RUNTIME_CONF.items():
        spark.conf.set(k, v)


def shared_dir_or_none(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Saved tables, models, reports and stream progress go below it, so every
    executor sees them and they survive the loss of any one machine.
    """
    d = shared_dir_or_none(spark)
    if not d:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(or call SparkContext.setCheckpointDir) before running this job.")
    return d.rstrip("/")


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder that later sessions find again, below the folder that ``spark.checkpoint.dir`` is set to.
    Without that setting it lasts as long as the session's own checkpoint folder."""
    return f"{(spark.sparkContext.getConf().get('spark.checkpoint.dir', None) or shared_dir(spark)).rstrip('/')}/{name}"


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: ``<checkpoint dir>/<name>/<run id>``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
