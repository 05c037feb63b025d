"""Helpers for small metadata files. They use the Hadoop FileSystem API to support any path Spark can read."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted integer suffixes of the entries in `folder` named `<prefix><integer>`."""
    escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder)
    fs, pattern = _get_fs_and_path(spark, f"{escaped_folder}/{prefix}*")
    names = [status.getPath().getName() for status in fs.globStatus(pattern) or ()]
    suffixes = [name.removeprefix(prefix) for name in names]
    return sorted(
        int(suffix) for suffix in suffixes if suffix.removeprefix("-").isdecimal()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_folder_stats(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's recursive file count and total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_staging_path(path: str) -> str:
    """Return a unique sibling path that readers ignore, for staging a write before renaming it to `path`."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises FileExistsError instead of overwriting `target`."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(target)


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only for paths the caller newly created during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. Raises FileExistsError if it already exists."""
    staging_path = make_staging_path(path)
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    move(spark, staging_path, path)
