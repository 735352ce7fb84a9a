"""Session conventions shared by every job.

All times in roadflow are UTC. Jobs call :func:`use_utc` so that hour-of-day,
calendar dates and time text never depend on the host's zone.

Jobs that materialise intermediate data (stream checkpoints, sinks written by the
packaged jobs, lineage cuts) place it under the cluster's shared checkpoint folder,
read from the session (``spark.checkpoint.dir``). Only a local session without that
setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Make the session evaluate and print times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the context's checkpoint folder, else the ``spark.checkpoint.dir``
    setting. A local-mode session with neither gets a new private folder (this
    is the test setup); a cluster session without one is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="roadflow-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run of a job."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "roadflow", f"{name}-{uuid.uuid4().hex[:12]}")
