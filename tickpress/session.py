"""Session settings and shared-storage helpers.

The library never sets a master or builds its own session; callers pass one in.
``recommended_conf`` lists the settings the jobs are tuned for, and
``work_dir`` hands out fresh folders under the cluster's shared checkpoint
directory for stream checkpoints, sinks and lineage cuts.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume. Adaptive execution re-plans joins from measured
# shuffle sizes (broadcast only when the measured side is small), coalesces
# small partitions and splits skewed ones; UTC keeps event times stable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one, as in tests, gets a temporary folder. A cluster must name
    one: a machine-local folder would be invisible to other executors and lost with its host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir if jdir else None
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="tickpress-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/tickpress/{name}-{uuid.uuid4().hex}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where a result feeds several downstream branches or a long lineage
    would be recomputed after executor loss. Unlike an RDD checkpoint, which
    computes the plan once for its count and again to write, this computes it
    once; the read-back scan is columnar and carries size statistics that
    adaptive execution uses to plan joins.
    """
    spark = spark or df.sparkSession
    path = work_dir(spark, "table")
    df.write.parquet(path)
    return spark.read.parquet(path)
