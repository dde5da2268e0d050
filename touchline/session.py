"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC timestamps, adaptive execution with
#: skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Name of the session setting that points at the job workspace (models, run
#: log, layer tables written by the catalog's job queries).
WORKSPACE_CONF = "spark.touchline.workspace"


def build_session(master: str | None = None, app_name: str = "touchline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Timestamps in the tables are UTC instants; parse and show them as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    On a cluster ``spark.checkpoint.dir`` must be set to shared storage.  Only a
    local-mode session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-ckpt-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the job workspace (saved models, run log, layer tables).

    The workspace is ``spark.touchline.workspace`` when set, else a folder
    under ``spark.checkpoint.dir`` (shared storage on a cluster).  Only a
    local-mode session with neither gets a fresh private folder.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            root = base.rstrip("/") + "/touchline-workspace"
        elif _is_local(spark):
            root = tempfile.mkdtemp(prefix="touchline-ws-")
        else:
            raise RuntimeError(
                "set spark.touchline.workspace or spark.checkpoint.dir to shared storage")
        spark.conf.set(WORKSPACE_CONF, root)
    return "/".join([root.rstrip("/"), *parts])
