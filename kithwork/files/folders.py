"""Directory utilities for Hadoop-compatible file systems. Nothing here overwrites or deletes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SIGNATURE_PREFIX = "_MADE_FROM-"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_child_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of directory entries named ``<prefix>N``."""
    names = list_child_names(spark, path)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small new file, such as a marker or a status record."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def ensure_signature(spark: SparkSession, directory: str, *signature: object) -> None:
    """Record a state directory's input signature on first use, and validate it on later runs.

    Resuming with different inputs or parameters would silently produce incorrect results.
    """
    if not _list_signature_markers(spark, directory):
        write_text_file(spark, f"{directory}/{_signature_marker_name(signature)}")
    validate_signature(spark, directory, *signature)


def validate_signature(spark: SparkSession, directory: str, *signature: object) -> None:
    """Raise ``ValueError`` unless the directory's recorded signature matches ``signature``."""
    if _list_signature_markers(spark, directory) != [_signature_marker_name(signature)]:
        raise ValueError(f"{directory} was made from other inputs or parameters")


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists, to avoid overwriting earlier output."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory to write to, and rename it to ``path`` if the block succeeds.

    Readers never see partial output, and a failed attempt does not block a retry. Staging
    directory names start with an underscore, which hides them from Spark's readers.
    """
    raise_if_exists(spark, path)
    fs, hadoop_path = get_fs_and_path(spark, path)
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    staging_dir = f"{parent.rstrip('/')}/_draft-{uuid.uuid4().hex}"
    yield staging_dir
    raise_if_exists(spark, path)
    if not fs.rename(get_fs_and_path(spark, staging_dir)[1], hadoop_path):
        raise OSError(f"could not publish {staging_dir} as {path}")


def _signature_marker_name(signature: tuple[object, ...]) -> str:
    return _SIGNATURE_PREFIX + "-".join(map(str, signature))


def _list_signature_markers(spark: SparkSession, directory: str) -> list[str]:
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    marker_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{_SIGNATURE_PREFIX}*")
    return [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path, marker_filter)
    ]
