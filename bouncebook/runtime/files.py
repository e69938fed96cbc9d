"""File utilities that work on any Hadoop file system configured for the cluster."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically in every application."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text(spark: SparkSession, file: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, path = _resolve(spark, file)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it.

    Raises:
        FileExistsError: If the file already exists; it is never overwritten.
    """
    file_system, path = _resolve(spark, file)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(file)


def ensure_temp_subfolder(spark: SparkSession, parent: str) -> str:
    """Get or create the library's folder in ``parent``. If created here, it is deleted on exit."""
    folder = f"{parent}/bouncebook"
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path) and file_system.mkdirs(path):
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and delete it when the context exits."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)
