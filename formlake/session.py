"""Session helpers.

Jobs never create a session themselves; they take the caller's.  ``local_session``
is for tests, notebooks and the command line.  ``work_dir`` names the shared folder
where jobs keep checkpoints and the tables they write, taken from the cluster's
``spark.checkpoint.dir`` setting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "formlake",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with UTC time, adaptive execution and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_DIR_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        raise ValueError(
            f"{CHECKPOINT_DIR_KEY} is not set: jobs that write tables or checkpoints need a shared folder"
        )
    return value.rstrip("/")


LAKE_ROOT_KEY = "spark.formlake.root"


def lake_dir(spark: SparkSession, name: str) -> str:
    """Where the job ``name`` keeps its tables and stream checkpoints.

    With ``spark.formlake.root`` set, that is a lasting folder below it: the next run
    finds its tables, and a stream resumes where it stopped.  Otherwise it is a fresh
    work folder."""
    root = spark.conf.get(LAKE_ROOT_KEY, None)
    return f"{root.rstrip('/')}/{name}" if root else work_dir(spark, name)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/formlake/{name}-{uuid.uuid4().hex[:12]}"
