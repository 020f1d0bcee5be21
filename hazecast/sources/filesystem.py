"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def _resolve_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, unless the path already exists."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern, relative to that folder."""
    fs, hadoop_path = _resolve_fs_and_path(
        spark, re.sub(r"[][*?{}\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    return glob_paths(spark, folder, "*")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on the local file system."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder immediately, but only if this application created it with `make_temporary_folder`."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
