"""Scratch space in the cluster's shared checkpoint directory, and helpers for running jobs."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_temp_dir_lock = threading.Lock()
_scratch_scope_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def unique_token() -> str:
    return uuid.uuid4().hex[:16]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not (checkpoint_dir or sc.master.startswith("local")):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _temp_dir_lock:
        return (checkpoint_dir or f"file:{_get_process_temp_dir().name}").rstrip("/")


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temp directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="weirstone-", ignore_cleanup_errors=True)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using Spark's Hadoop configuration."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/weirstone-{spark.sparkContext.applicationId}/{prefix}-{unique_token()}"


def scoped_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a ``scratch_path`` that is deleted when the enclosing ``scratch_scope``, if any, exits."""
    path = scratch_path(spark, prefix)
    if scope := _scratch_scope_stack.get():
        fs, jvm_path = hadoop_path(spark, path)
        scope.callback(fs.delete, jvm_path, True)
    return path


def scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create an empty database under the checkpoint directory and return its name.

    The database is dropped when the enclosing ``scratch_scope``, if any, exits.
    """
    name = f"{prefix}_{unique_token()}"
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :path",
        {"name": name, "path": scratch_path(spark, prefix)},
    )
    if scope := _scratch_scope_stack.get():
        scope.callback(
            spark.sql, "DROP DATABASE IDENTIFIER(:name) CASCADE", {"name": name}
        )
    return name


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch path as Parquet and read it back. ``compression`` defaults to the session's codec.

    The snapshot survives executor loss and is unaffected by later changes to its inputs. Its size is known, so Spark
    broadcasts it in a join only if it really is small.
    """
    spark = rows.sparkSession
    path = scoped_scratch_path(spark, "rows")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate results and scratch databases created in the block or decorated function.

    Nothing else is deleted. DataFrames that depend on them must not be read afterwards.
    """
    with ExitStack() as stack:
        stack.callback(_scratch_scope_stack.reset, _scratch_scope_stack.set(stack))
        yield


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows, such as settings or model terms.

    Uses Arrow, so reading the result does not start a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return results in the order of ``items``. Exceptions propagate."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors can run its functions without having it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
