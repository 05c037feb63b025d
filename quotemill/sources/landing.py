"""The landing folder: one raw JSON file per symbol, written and read by the executors.

File names come from the data, so they are escaped on write and unescaped on read. Typical names, such as
`abc.b_daily_raw.json`, are stored unchanged.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.errors import MissingDataError
from quotemill.schemas import LONG, build_schema
from quotemill.sources import files
from quotemill.sources.datasets import replace_dataset

# Percent-encode path traversal and Hadoop special characters, and leading characters that make Spark skip a file.
UNSAFE_NAME_PATTERN = re.compile(r"[\x00-\x1f%/\\:*?\[\]{}]|^[._]")
# Longer names are split into nested folders, with the continuation marker on both sides of each path separator.
MAX_NAME_BYTES = 240
CONTINUATION_MARKER = "%-"


def stored_path(file_name: str) -> str:
    """Return the escaped storage path for `file_name`, relative to the landing folder."""
    escaped = UNSAFE_NAME_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", file_name
    )
    if len(escaped.encode()) <= MAX_NAME_BYTES:
        return escaped
    chunk_size = MAX_NAME_BYTES // 4
    return f"{CONTINUATION_MARKER}/{CONTINUATION_MARKER}".join(
        escaped[start : start + chunk_size]
        for start in range(0, len(escaped), chunk_size)
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as a row of `file_name` and `body`. Subfolders are ignored unless they encode a long name."""
    if not files.exists(spark, folder):
        raise MissingDataError(f"There is no landing folder at {folder}.")
    root = files.qualify_path(spark, folder)
    relative_path = F.replace(
        F.substr("path", F.lit(len(root) + 2)),
        F.lit(f"{CONTINUATION_MARKER}/{CONTINUATION_MARKER}"),
    )
    file_name = F.coalesce(
        F.try_url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))),
        relative_path,
    )
    raw_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    return raw_files.filter(~relative_path.contains("/")).select(
        file_name.alias("file_name"), F.col("content").cast("string").alias("body")
    )


def write_landing_folder(payloads: DataFrame, folder: str, manifest_path: str) -> int:
    """Write each row's `body` to `file_name`, overwriting any existing file, and return the number of files.

    The remaining columns and `size_bytes` overwrite the dataset at `manifest_path`. Spark's writers cannot set
    file names, so tasks write through Arrow's file systems. Each file is written atomically, and task retries
    are idempotent.
    """
    root = files.qualify_path(payloads.sparkSession, folder)
    files.make_folder(payloads.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(_arrow_uri(root))
        for batch in batches:
            sizes = [
                _write_file(
                    file_system,
                    f"{base_path}/{stored_path(name.as_py())}",
                    body.as_buffer(),
                )
                for name, body in zip(batch["file_name"], batch["body"], strict=True)
            ]
            yield batch.drop_columns("body").append_column(
                "size_bytes", pa.array(sizes, pa.int64())
            )

    schema = build_schema(payloads.drop("body").schema, size_bytes=LONG)
    return replace_dataset(payloads.mapInArrow(write_files, schema), manifest_path)


def _arrow_uri(hadoop_uri: str) -> str:
    return re.sub(r"\As3[an]:", "s3:", hadoop_uri.removeprefix("file:"))


def _write_file(file_system: fs.FileSystem, path: str, content: pa.Buffer) -> int:
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    if parent.endswith(CONTINUATION_MARKER):
        file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)
    return content.size
