"""List, read and write physical files from Spark tasks.

Spark's built-in file sources skip empty files and names that start with '.' or '_', and fail on a colon in a name.
A store has to account for every file, so these functions use Arrow's file systems: local, HDFS, S3, GCS and Azure.
"""

import posixpath
import re
import sys
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Paths excluded from listings: the ledger, incomplete writes, and the success markers and checksums of CSV output.
_METADATA_PATH_PATTERN = re.compile(
    r"_ledger|_incoming|.*\.csv/(_SUCCESS|\.[^/]*\.crc)", re.DOTALL
)

# A null revision marks a folder that has not been listed yet.
_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "revision": pa.int64(), "size": pa.int64()}
)


def list_files(spark: SparkSession, root_uri: str) -> DataFrame:
    """List `file_path`, `revision` (mtime in microseconds) and `size`, scanning second-level folders in parallel."""
    schema = "file_path string, revision bigint, size bigint"
    entries_df = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    for _ in range(2):
        entries_df = entries_df.mapInArrow(
            partial(_expand_folders, root_uri, False), schema
        )
    repartitioned_df = entries_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return repartitioned_df.mapInArrow(partial(_expand_folders, root_uri, True), schema)


def read_file_content(root_uri: str, path: Column) -> Column:
    """Return file content as a binary column. Files are opened only if the query uses the column."""

    @F.arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        filesystem, root = _get_filesystem(root_uri)
        return pa.array(
            [_read_bytes(filesystem, f"{root}/{name}") for name in paths.to_pylist()],
            pa.binary(),
        )

    return read_files(path)


def write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Atomically write each (`file_path`, `content`) row as a file. Runs in `mapInArrow` and yields no rows."""
    filesystem, root = _get_filesystem(root_uri)
    filesystem.create_dir(f"{root}/_incoming")
    for batch in batches:
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["content"], strict=True
        ):
            if ".." in path.split("/"):
                raise ValueError(f"{path!r} points outside the store")
            temp_path = f"{root}/_incoming/{uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as output:
                output.write(content.as_buffer())
            filesystem.create_dir(posixpath.dirname(f"{root}/{path}"))
            filesystem.move(temp_path, f"{root}/{path}")
    yield from ()


def _expand_folders(
    root_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _get_filesystem(root_uri)

    def list_entries(folder: str) -> Iterator[dict]:
        for file_info in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{folder}".rstrip("/"), True, recursive)
        ):
            path = file_info.path[len(root) + 1 :]
            if _METADATA_PATH_PATTERN.fullmatch(path):
                continue
            if file_info.is_file:
                yield {
                    "file_path": path,
                    "revision": file_info.mtime_ns // 1_000_000 * 1000,
                    "size": file_info.size,
                }
            elif not recursive:
                yield {"file_path": path}

    for batch in batches:
        expanded = (
            list_entries(row["file_path"]) if row.get("revision") is None else [row]
            for row in batch.to_pylist()
        )
        yield pa.RecordBatch.from_pylist(
            [entry for entries in expanded for entry in entries], _LISTING_SCHEMA
        )


def _get_filesystem(root_uri: str) -> tuple[fs.FileSystem, str]:
    if root_uri.startswith("file:"):
        return fs.LocalFileSystem(), root_uri.removeprefix("file:")
    return fs.FileSystem.from_uri(root_uri)


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()
