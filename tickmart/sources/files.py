"""Small-file utilities built on the Hadoop FileSystem API, so they work with any path Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically in every session."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory or glob pattern."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent``. Only that directory is deleted when Spark exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory in ``parent`` and delete it when the context exits."""
    temp_dir = make_temporary_folder(spark, parent, prefix)
    try:
        yield temp_dir
    finally:
        delete_created_path(spark, temp_dir)


def delete_created_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Only use this on paths the caller created in the current run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of files and directories matching a glob pattern, sorted by path."""
    fs, hadoop_path = _locate(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def get_max_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching name in sort order, or ``None``, without fetching the others from the JVM."""
    fs, hadoop_path = _locate(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if ``path`` already exists."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def publish_folder(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Atomically rename ``staging_dir`` to ``path``. Raise ``FileExistsError`` if ``path`` already exists."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _locate(spark, staging_dir)[1], hadoop_path
    ):
        raise FileExistsError(path)
