"""Spark session settings and the shared folder that jobs write state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Shuffle partitions before adaptive execution merges small ones.
START_PARTITIONS = 2000

# Settings every job relies on: UTC session time, ANSI arithmetic guarded by
# try_divide in the jobs, and adaptive execution for runtime join choice,
# partition coalescing and skew splitting. Shuffles start with
# START_PARTITIONS partitions unless ``shuffle_partitions`` is given (about
# shuffle bytes / 128 MB for the largest stage), and adaptive execution
# coalesces them to ~128 MB, so tasks fit executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def create_session(master: str | None = None, app_name: str = "offerlake",
                   shuffle_partitions: int | None = None,
                   extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset and let spark-submit decide; set
    ``spark.checkpoint.dir`` to a shared folder there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    else:
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(START_PARTITIONS)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh folder of its
    own; on a cluster the setting is required, because executors on other
    machines must see what is written.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="offerlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the shared root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return f"{root}/offerlake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, folder: str):
    """Write ``df`` to ``folder`` under the shared root and read it back.

    This cuts the lineage of iterative jobs with a single write (an eager
    ``checkpoint`` computes the plan and then writes it), and a lost executor
    only recomputes from the last written step.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)
