"""Spark session settings and the shared working folder.

Jobs that store stages, models or stream state write below the folder the
cluster names in ``spark.checkpoint.dir``. Only a ``local[...]`` session with
no such setting gets a fresh local folder; on a cluster the setting is
required, since a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "repflow", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings every job expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the session-level settings that results depend on (UTC dates)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: a fresh local folder is shared by every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="repflow-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def workspace_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A fresh folder below the shared checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    tail = "/".join(p.strip("/") for p in parts if p)
    path = f"{base}/repflow/{tail}" if tail else f"{base}/repflow"
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path
