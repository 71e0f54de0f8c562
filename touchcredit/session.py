"""Session-level helpers: the shared work folder and tunables read from the session.

Jobs that persist intermediate tables, checkpoints or outputs without an explicit
location use a folder under the cluster's ``spark.checkpoint.dir``, which must be
shared storage visible to every executor. Only a local-mode session (tests, a
laptop) may fall back to a fresh folder on the local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "spark.touchcredit."


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When it
    is unset and the master is local, a fresh local folder is created and set;
    on a cluster an unset folder is an error, since a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="touchcredit-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/touchcredit/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written as Parquet to a fresh folder and read again. Repeated
    strings take much less disk than in a checkpoint."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class ReplacedTables:
    """Tables that one run stores for its own steps. A new one takes the place of the last of its
    name, which may be read until the new one is complete and is then deleted."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark, self._job = spark, job
        self._folders: dict[str, str] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` computed once and read again."""
        folder = fresh_dir(self._spark, self._job)
        df.write.parquet(folder)
        last, self._folders[name] = self._folders.get(name), folder
        if last:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(last)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        return self._spark.read.schema(df.schema).parquet(folder)


def table_exists(spark: SparkSession, folder: str) -> bool:
    """Whether anything is stored at ``folder``, in any file system Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def leave_mark(spark: SparkSession, folder: str, name: str) -> None:
    """Record a fact as an empty file, which is there as a whole or not at all."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True).close()


def marks(spark: SparkSession, folder: str) -> list[str]:
    """Names of the marks left in a folder, in no order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    """Integer tunable ``spark.touchcredit.<key>`` with a default."""
    value = spark.conf.get(_PREFIX + key, None)
    return default if value is None else int(value)
