"""Path and folder utilities for the cluster's shared file system."""

import os
import re
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then works in the folder that the
    environment variable ``TRENDMILL_WORK_DIR`` names, or else below ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        folder = os.environ.get("TRENDMILL_WORK_DIR") or f"{warehouse_dir}/_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, without creating it."""
    return f"{get_shared_folder(spark)}/trendmill/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder under the shared folder, deleted on application exit."""
    folder = new_folder_path(spark, "scratch")
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def list_hidden_files(
    spark: SparkSession, folder: str, suffix: str
) -> list[tuple[str, int]]:
    """Recursively list hidden files ending in ``suffix`` as (path, modification time) pairs.

    Hidden files have names starting with ``.`` or ``_`` and are skipped by Spark's readers.
    """
    fs, _ = _resolve_hadoop_path(spark, folder)

    def glob_status(pattern: str) -> JavaObject | tuple:
        return fs.globStatus(_resolve_hadoop_path(spark, pattern)[1]) or ()

    dir_pattern, statuses = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder.rstrip("/")), []
    while len(glob_status(dir_pattern)):
        statuses += glob_status(f"{dir_pattern}/[._]*{suffix}")
        dir_pattern += "/[^._]*"
    return [
        (status.getPath().toString(), status.getModificationTime())
        for status in statuses
        if status.isFile()
    ]


class ManagedFolders:
    """Tracks the subfolders of ``parent`` owned by this instance and limits deletion to them."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._names = set()

    def name(self, name: str) -> str:
        """Register a new subfolder and return its path."""
        self._names.add(name)
        return f"{self._parent}/{name}"

    def remove(self, relative_paths: Iterable[str]) -> None:
        """Delete the given paths, skipping any that are not a registered subfolder or inside one."""
        for relative_path in relative_paths:
            if relative_path.partition("/")[0] in self._names:
                fs, path = _resolve_hadoop_path(
                    self._spark, f"{self._parent}/{relative_path}"
                )
                fs.delete(path, True)
                self._names.discard(relative_path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so it resolves identically on every node."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, since PySpark has no file API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
