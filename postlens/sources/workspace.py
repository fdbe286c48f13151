"""The shared work folder for streaming checkpoints and job outputs.

Stream checkpoints, published topic folders and board tables must live
where every executor and a restarted driver can reach them. The folder is
the one the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a fresh
    temporary folder is made and registered as the checkpoint folder; on a
    cluster an unset folder is an error, since a machine-local folder would
    not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stream jobs")
    root = tempfile.mkdtemp(prefix="postlens-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def kept_folder(spark: SparkSession, name: str) -> str:
    """A folder for what later sessions use again. Spark adds a part of its own
    to the checkpoint folder in each session; this one lies beside these."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return _join(root, "postlens", name)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return _join(root, "postlens", f"{job}-{uuid.uuid4().hex[:12]}")


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
