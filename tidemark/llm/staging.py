"""Written intermediate results, in storage that every executor reads."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tidemark.sources.tables import checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _file_system(spark, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the session's checkpoint folder and return it reread.

    This cuts the lineage, so a lost executor costs a reread and not the work before it. The
    folder is new for each call; ``discard`` deletes it, at the latest the application's end does.
    Shuffle files of the work before it go at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    fs, hadoop_path = _file_system(spark, path)
    fs.deleteOnExit(hadoop_path)
    staged = spark.read.schema(df.schema).parquet(path)
    _folders[staged] = path
    return staged


def discard(*staged: DataFrame) -> None:
    """Delete what ``stage`` wrote for these, once everything made from them is written itself.

    Frames that ``stage`` didn't return are left alone.
    """
    for df in staged:
        path = _folders.pop(df, None)
        if path:
            fs, hadoop_path = _file_system(df.sparkSession, path)
            fs.delete(hadoop_path, True)
