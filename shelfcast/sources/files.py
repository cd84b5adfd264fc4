"""File utilities for any Hadoop file system available to the session. None of them delete data."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, since PySpark has no Python API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.isFile(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so that callers can fail fast."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. Fails if the file exists."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file exists."""
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small binary file."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _open(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file to ``new_path``. Fails if the destination exists."""
    require_absent(spark, new_path)
    fs, destination = _open(spark, new_path)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_open(spark, path)[1], destination):
        raise OSError(f"could not rename {path} to {new_path}")
