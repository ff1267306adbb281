"""Storage buckets as DataFrames of ``name``, ``updated_at``, ``size_bytes`` and ``content``.

A bucket is either a table of objects or a folder of files. Folders are accessed through ``pyarrow.fs``, so they may
be paths on a shared mount or ``s3://``, ``gs://`` and ``hdfs://`` URIs.
"""

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from weirstone.sources.datasets import SCHEMAS, dataset_path, stream_dataset
from weirstone.workspace import literal_frame, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Target number of bytes read per task, and number of entries per listing page.
TASK_BYTES = 128 << 20
PAGE_ENTRIES = 10_000
# File name and object key length limits of common storage systems, leaving room for the folder prefix.
_MAX_SEGMENT_BYTES, _MAX_PATH_BYTES = 255, 800
_ENTRY_SCHEMA = (
    "name string, updated_at timestamp, size_bytes bigint, is_folder boolean"
)


class BucketListing(NamedTuple):
    """A listing of a bucket's ``objects`` and a function that loads ``content`` for selected rows."""

    objects: DataFrame
    with_content: Callable[[DataFrame], DataFrame]


def as_bucket(objects: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame of ``name``, ``updated_at`` and ``content`` to the bucket schema."""
    return objects.select(
        "name",
        "updated_at",
        octet_length("content").cast("long").alias("size_bytes"),
        "content",
    )


def is_object_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def open_bucket(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as an object table if it ends in '.parquet', and otherwise as a folder of files."""
    if is_object_table(path):
        return as_bucket(spark.read.schema(SCHEMAS["bucket_objects"]).parquet(path))
    return read_folder(spark, path)


def read_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``bucket_objects`` dataset in ``data_dir`` as a bucket."""
    return open_bucket(spark, dataset_path(data_dir, "bucket_objects"))


def stream_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_bucket(stream_dataset(spark, data_dir, "bucket_objects"))


def list_bucket(spark: SparkSession, bucket: DataFrame | str) -> BucketListing:
    """List a bucket DataFrame or path, so that a job can select objects with a join and open only those files."""
    if isinstance(bucket, str) and not is_object_table(bucket):
        return _list_folder(spark, bucket)
    return BucketListing(
        open_bucket(spark, bucket) if isinstance(bucket, str) else bucket, lambda df: df
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files under ``folder``, using each file's relative path as its ``name``.

    Spark's ``binaryFile`` source skips empty files and names that start with '_' or '.', and holds the whole
    listing on the driver. Here executors list the tree one level at a time, and the partition count scales with
    total file size. A file is opened only if it passes the caller's filters and ``content`` is used.
    """
    files, with_content = _list_folder(spark, folder)
    return with_content(files)


def _list_folder(spark: SparkSession, folder: str) -> BucketListing:
    filesystem, root = resolve_filesystem(spark, folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            for entries in _iter_listing_pages(filesystem, posixpath.join(root, name)):
                yield pa.record_batch(
                    {
                        "name": pa.array(
                            [
                                posixpath.join(name, entry.base_name)
                                for entry in entries
                            ],
                            pa.string(),
                        ),
                        "updated_at": pa.array(
                            [entry.mtime for entry in entries],
                            pa.timestamp("us", "UTC"),
                        ),
                        "size_bytes": pa.array(
                            [entry.size for entry in entries], pa.int64()
                        ),
                        "is_folder": pa.array(
                            [entry.type == fs.FileType.Directory for entry in entries],
                            pa.bool_(),
                        ),
                    }
                )

    @arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for names in batches:
            for name in names.to_pylist():
                with filesystem.open_input_file(posixpath.join(root, name)) as file:
                    yield pa.array([file.read()], pa.binary())

    def with_content(selected: DataFrame) -> DataFrame:
        return selected.repartition(task_count(selected), "name").withColumn(
            "content", read_contents("name")
        )

    files = literal_frame(spark, [], _ENTRY_SCHEMA)
    folders = literal_frame(spark, [("",)], "name string")
    while folder_count := folders.count():
        repartitioned = folders.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )
        entries = materialize(repartitioned.mapInArrow(list_folders, _ENTRY_SCHEMA))
        files = files.unionByName(
            entries.filter(~col("is_folder") & col("size_bytes").isNotNull())
        )
        folders = entries.filter("is_folder").select("name")
    return BucketListing(files.drop("is_folder"), with_content)


def task_count(files: DataFrame) -> int:
    """Return the number of read tasks for the files' total size, with the default parallelism as a minimum."""
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    return max(
        files.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // TASK_BYTES),
    )


def write_folder(objects: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to the file ``name`` under ``folder``, from the executors.

    A file appears under its final name only once fully written. An existing file is skipped if its content matches
    and fails the job otherwise, so reruns and task retries are idempotent and nothing is overwritten. Invalid path
    components are escaped, and a name that is too long becomes ``%long/`` followed by its SHA-256.
    """
    filesystem, root = resolve_filesystem(objects.sparkSession, folder)
    filesystem.create_dir(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"].to_pylist(), strict=True
            ):
                _write_if_absent(
                    filesystem, posixpath.join(root, _safe_relative_path(name)), content
                )
            yield batch.select(["name"])

    written = objects.select("name", "content").mapInArrow(write_files, "name string")
    written.write.format("noop").mode("append").save()


def resolve_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Return a folder's filesystem and path. As in Spark, a path without a scheme resolves to ``fs.defaultFS``."""
    scheme = urlparse(folder).scheme
    default_fs = "" if scheme else spark.sql("SET fs.defaultFS").first().value
    if (scheme or urlparse(default_fs).scheme) == "file":
        return fs.LocalFileSystem(), posixpath.abspath(
            re.sub(r"\Afile:(//)?", "", folder)
        )
    return fs.FileSystem.from_uri(
        re.sub(r"\As3a:", "s3:", default_fs.rstrip("/") + folder)
    )


def _iter_listing_pages(
    filesystem: fs.FileSystem, path: str
) -> Iterator[list[fs.FileInfo]]:
    """Yield a folder's entries in pages. Only local filesystems are listed lazily; others are listed in one call."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as scan:
            while page := [entry.path for entry in islice(scan, PAGE_ENTRIES)]:
                yield filesystem.get_file_info(page)
    else:
        entries = filesystem.get_file_info(fs.FileSelector(path))
        yield from (
            entries[start : start + PAGE_ENTRIES]
            for start in range(0, len(entries), PAGE_ENTRIES)
        )


def _safe_relative_path(name: str) -> str:
    """Convert an object name to a portable relative path that is safe from path traversal."""
    escapes = {"": "%2F", ".": "%2E", "..": "%2E%2E"}
    path = "/".join(
        escapes.get(segment, segment)
        for segment in name.replace("\0", "%00").split("/")
    ).encode()
    if (
        len(path) > _MAX_PATH_BYTES
        or max(map(len, path.split(b"/"))) > _MAX_SEGMENT_BYTES
    ):
        return f"%long/{hashlib.sha256(name.encode()).hexdigest()}"
    return path.decode()


def _write_if_absent(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    if filesystem.get_file_info(path).is_file:
        with filesystem.open_input_file(path) as file:
            if file.read() != content:
                raise FileExistsError(f"{path} already exists with other content")
        return
    parent = posixpath.dirname(path)
    filesystem.create_dir(parent)
    temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.part")
    with filesystem.open_output_stream(temp_path) as file:
        file.write(content)
    filesystem.move(temp_path, path)
