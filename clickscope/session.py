"""Session construction and the shared output folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "clickscope") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def output_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    checkpoint folder set on the SparkContext).  Only a local session without
    either gets a fresh folder of its own; on a cluster the setting is
    required, because executors cannot see a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="clickscope-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def source_folder(spark: SparkSession, job: str, source: str) -> str:
    """``job_folder`` for one input folder: results of the same job over
    different inputs never overwrite each other."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return job_folder(spark, f"{job}/{tag}")


def job_folder(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """``<output root>/<job>``; with ``fresh`` a new unique subfolder per call.
    Spark creates the folder when it writes there."""
    path = f"{output_root(spark)}/clickscope/{job}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path
