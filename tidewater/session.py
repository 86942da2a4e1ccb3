"""Session helpers: where jobs keep checkpoints and intermediate tables.

Streaming checkpoints, sink folders and lineage cuts all live under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
folder is on shared storage, so a job that loses an executor, or restarts
on another machine, finds its state again.  Only a local-mode session
without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Shuffled bytes that one task takes where it needs many times as much memory.
PART_BYTES = 8 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``).  When neither is set, a local
    session gets a new temporary folder; any other master raises, since a
    machine-local folder is not visible to the whole cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return conf_root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so checkpoints and job outputs survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def small_shuffle_parts(spark: SparkSession, shuffled: int) -> Iterator[None]:
    """Jobs run inside deal about ``shuffled`` bytes to tasks in parts of ``PART_BYTES``.

    A task's memory then stays the same when tables grow.  The session's settings
    are as before afterwards.
    """
    settings = {
        "spark.sql.shuffle.partitions": max(shuffle_partitions(spark), -(-shuffled // PART_BYTES)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": PART_BYTES,
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
