"""Session-level helpers: where jobs may write intermediate and side tables.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and jobs that must write
side tables (rejects, models, stream state) put them below the shared folder that the
cluster names in ``spark.checkpoint.dir``.  The library never invents a machine-local
folder: callers set that configuration (tests do so explicitly).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none, since a local temporary folder would not be
    visible to executors on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return str(root).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext checkpoint directory at ``shared_root`` if it is unset."""
    root = shared_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the shared root, unique to this call."""
    name = "/".join(p.strip("/") for p in parts if p)
    return f"{shared_root(spark)}/tessera/{name}/{uuid.uuid4().hex}"
