"""File utilities for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(path))


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _glob_status(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def last_glob_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in `glob_paths` order, or None, without fetching the others from the JVM."""
    statuses = _glob_status(spark, pattern)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def replace_directory(
    spark: SparkSession, new: str, address: str, keep_as: str
) -> None:
    """Rename directory `new` to `address`, first moving any existing directory to the backup path `keep_as`."""
    file_system, hadoop_path = _resolve(spark, address)
    backup_moves = [(address, keep_as)] if file_system.exists(hadoop_path) else []
    for source, target in [*backup_moves, (new, address)]:
        if not file_system.rename(
            _resolve(spark, source)[1], _resolve(spark, target)[1]
        ):
            raise OSError(f"could not rename {source} to {target}")
