"""Where jobs write: a fresh folder per run under the shared checkpoint storage.

A job never writes next to its inputs and never reuses a folder: each run takes
``<spark.checkpoint.dir>/<job>-<random>``. On a cluster ``spark.checkpoint.dir``
must name shared storage (HDFS, object store); in local mode a missing setting
falls back to a new temporary folder on this machine.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first in local mode when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortflow-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name no other run uses, for the outputs of one job run."""
    return f"{shared_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files at a path, from the file listing; files without rows count too."""
    fs, p = _hadoop_fs(spark, path)
    files, total = fs.listFiles(p, True), 0
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            total += status.getLen()
    return total


def files_version(spark: SparkSession, paths: Iterable[str]) -> str:
    """A digest of the names, sizes and times of all files at the paths; it changes when they do."""
    found = []
    for path in paths:
        fs, p = _hadoop_fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


@dataclass
class StoredTable:
    """A table this process wrote in the current run, with its declared schema."""

    name: str
    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = field(default_factory=tuple)
    written_in_run: bool = field(default=False, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows, columns in declared order (partition columns included)."""
        df = spark.read.schema(self.schema).parquet(self.path)
        return df.select(*self.schema.fieldNames())

    def partition_dirs(self, spark: SparkSession) -> list[tuple[str, str]]:
        """``(value, path)`` of each partition folder; metadata only, no rows."""
        if len(self.partition_by) != 1:
            raise ValueError("partition listing needs exactly one partition column")
        fs, root = _hadoop_fs(spark, self.path)
        prefix = f"{self.partition_by[0]}="
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix):
                out.append((name[len(prefix) :], st.getPath().toString()))
        return out

    def delete_partition(self, spark: SparkSession, partition_path: str) -> None:
        """Remove one partition folder of this table; only tables written in this run qualify."""
        if not self.written_in_run:
            raise PermissionError("only tables written by this run may have partitions removed")
        if self.path.rstrip("/") not in partition_path:
            raise ValueError("refusing to delete outside the table written in this run")
        fs, p = _hadoop_fs(spark, partition_path)
        fs.delete(p, True)
