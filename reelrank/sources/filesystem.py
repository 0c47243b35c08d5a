"""Hadoop FileSystem helpers that work on local disk, HDFS and object stores."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_numeric_suffixes(
    spark: SparkSession, directory: str, prefix: str
) -> list[int]:
    """Return the sorted numeric suffixes of entries with a prefix; empty if the directory is missing."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    suffixes = (name.removeprefix(prefix) for name in names if name.startswith(prefix))
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def delete_now(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _resolve_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch directory that this application just wrote for deletion on exit."""
    fs, hadoop_path = _resolve_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
