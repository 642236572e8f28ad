"""Directory listing and marker file helpers for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, creating parent directories as needed."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, write_temp_file(spark, path, text))
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def write_temp_file(spark: SparkSession, path: str, text: str) -> str:
    """Write a temporary file next to `path`, with a unique name that readers ignore, and return its path."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return temp_path


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under `parent`. It is deleted on success and kept on failure."""
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    yield temp_dir
    fs.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
