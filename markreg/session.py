"""Where a job keeps its tables and how it scopes session settings.

Jobs that write tables put them under the shared folder the cluster names
in `spark.checkpoint.dir`, one fresh folder per run, so every executor can
reach them and a lost executor loses nothing.  A local session without
that setting gets a fresh temporary folder; a cluster session without it
is refused rather than writing to a machine-local folder.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# HotSpot never compiles methods of more than 8,000 bytes. With this limit Spark runs operators
# whose generated code is longer one by one, from short methods.
METHOD_LIMIT_KEY, METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit", "8000"

# Session settings suggested for loads of many terabytes; the jobs run with
# any settings, these keep shuffles spill-friendly and skew split at run time.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    `spark.checkpoint.dir` is a core setting that a running session cannot
    change, so a local session without it gets a fresh temporary folder as
    its context's checkpoint folder instead, reused by later calls.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="markreg-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` names a folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a pattern with `*`, on whatever file system they live."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`, inside the shared folder."""
    return f"{shared_dir(spark)}/markreg/{job}-{uuid.uuid4().hex[:12]}"


def run_name(prefix: str) -> str:
    """A catalog name unique to one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of a block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpointed(spark: SparkSession, df):
    """Materialise `df` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed
    it, unlike a local one.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)


def stored(spark: SparkSession, df, job: str):
    """`df` written to a new shared folder and read back, for steps that repeat.

    Like a checkpoint, but Spark knows its real size.  A checkpoint keeps the
    estimate of the plan before it, and joins multiply estimates, so over many
    rounds the figure alone fills the memory.
    """
    folder = run_dir(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
