"""Where jobs put what they write when the caller names no path.

Tables and models go under the session's warehouse folder, which on a
cluster is shared storage. Streaming checkpoints and lineage cuts go under
the folder the cluster names in ``spark.checkpoint.dir``; when that setting
is absent they fall back to the warehouse folder. Nothing here ever uses a
machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "faresight"


def _strip(path: str) -> str:
    return path.rstrip("/")


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's warehouse folder."""
    root = _strip(spark.conf.get("spark.sql.warehouse.dir"))
    return "/".join([root, PACKAGE_FOLDER, *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the warehouse."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return warehouse_path(spark, "runs", f"{job}-{stamp}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, else one under the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return _strip(configured)
    return warehouse_path(spark, "_checkpoints")


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_root(spark), PACKAGE_FOLDER, *parts])
