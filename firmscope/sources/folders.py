"""File system helpers that work on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under the folder that match a glob, or an empty list if the folder is missing."""
    fs, glob_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or []]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, raising ``FileExistsError`` if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def create_temp_folder(context: SparkContext, folder: str) -> None:
    """Create a temporary folder that is deleted when the application exits."""
    fs, hadoop_path = _create_folder(context, folder)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a temporary folder that is deleted when the ``with`` block exits."""
    fs, hadoop_path = _create_folder(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _create_folder(spark: SparkSession | SparkContext, folder: str):
    """Create a folder, failing if the path exists so that cleanup never deletes pre-existing data."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def _get_fs_and_path(spark: SparkSession | SparkContext, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
