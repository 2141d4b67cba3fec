"""Session helpers: UTC time, and the shared folder jobs write their zones to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Event dates and hours are UTC throughout; pin the session zone to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare_session(spark: SparkSession) -> None:
    """The settings that every job relies on: UTC, and JSON objects that repeat
    a key, which are valid; their last value counts.

    Validating a record takes many expressions.  Spark would generate one method for
    them that is longer than the JVM compiles, and interpret it for every row; above
    that length the expressions are compiled one by one instead."""
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    On a cluster ``spark.checkpoint.dir`` names storage every executor can
    reach.  Only when it is unset (a local session, as in tests) a folder of
    our own is created and registered as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="emberlake-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(CHECKPOINT_CONF, root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
