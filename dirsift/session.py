"""Session settings and the shared work folder.

Jobs that must store a table (cleaned directory, answers, stream output) write
below the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
Every run takes a fresh sub-folder, so a run never removes another run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit this workload; each is applied only when unset.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "dirsift",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with this library's defaults."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none and runs in local mode, a fresh local folder
    is created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="dirsift-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/dirsift/{job}/run-{uuid.uuid4().hex}"


def materialize(df, name: str = "step"):
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Used between the steps of iterative jobs: it cuts lineage (a lost executor
    recomputes from the stored step, not from the source) and gives the
    optimizer exact sizes for its join choices.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'steps')}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)
