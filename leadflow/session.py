"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every task; beyond it the
# join falls back to a shuffle join chosen by Spark.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there so that a lost executor never
    takes data with it. Raises when the session names no such folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/leadflow/{job}/{uuid.uuid4().hex}"


# Settings for large inputs. Adaptive execution coalesces the shuffle partitions
# down to the advisory size, splits skewed join partitions (one lead may hold a
# large share of a log), and turns joins with a small runtime side into
# broadcasts; shuffle.partitions is the ceiling it starts from. Streams keep the
# state of every lead, which RocksDB holds on disk instead of in the heap.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_scale_settings(spark: SparkSession, settings: dict[str, str] = SCALE_SETTINGS) -> dict[str, str]:
    """Set each of ``settings`` that the session leaves unset; return those set.

    Values given in ``spark-defaults.conf``, on the command line or earlier in
    the session are kept.
    """
    applied = {}
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            applied[key] = value
    return applied


def bounded_broadcast(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check is one count of a dimension table; a table above the limit is
    returned unmarked and Spark plans a shuffle join for it.
    """
    if df.limit(limit_rows + 1).count() <= limit_rows:
        return F.broadcast(df)
    return df


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging output), through Hadoop's FS API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes that the files under a folder hold."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()
