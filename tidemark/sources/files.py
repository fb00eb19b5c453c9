"""File-system questions a job asks before it reads: does a path exist, which files match a glob.

They go through Hadoop's FileSystem API, so they work for any URI Spark can read (local,
HDFS, S3A). Only path names travel to the driver, never data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a Hadoop glob (``*``, ``?``, ``[...]``, ``{a,b}``); empty when none match."""
    fs, hpath = _fs_path(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def partition_bytes(spark: SparkSession, root: str, column: str) -> dict[str, int]:
    """Bytes on disk per ``column=value`` partition folder directly under ``root``."""
    fs, hroot = _fs_path(spark, root)
    sizes: dict[str, int] = {}
    if not fs.exists(hroot):
        return sizes
    prefix = column + "="
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            sizes[name[len(prefix):]] = int(fs.getContentSummary(status.getPath()).getLength())
    return sizes


def file_count(spark: SparkSession, root: str) -> int:
    """Number of files below ``root`` (recursively, counted by the file system in one call)."""
    fs, hroot = _fs_path(spark, root)
    if not fs.exists(hroot):
        return 0
    return int(fs.getContentSummary(hroot).getFileCount())


def child_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root``."""
    fs, hroot = _fs_path(spark, root)
    return sorted(s.getPath().getName() for s in fs.listStatus(hroot) if s.isDirectory())


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Bytes of every file directly in ``folder``, by name, from one listing."""
    fs, hfolder = _fs_path(spark, folder)
    if not fs.exists(hfolder):
        return {}
    return {s.getPath().getName(): int(s.getLen()) for s in fs.listStatus(hfolder) if s.isFile()}


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears complete or not at all; an existing one is an error."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    _, draft = _fs_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(draft, hpath):
        raise OSError(f"could not write {path}")
