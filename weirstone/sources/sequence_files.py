"""Read wide-column exports from Hadoop SequenceFiles."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    greatest,
    inline_outer,
    isnull,
    lit,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

Decoder = Callable[[Column], Column]

_CELL_FIELDS = {
    "family": "string",
    "qualifier": "string",
    "ts_micros": "bigint",
    "export_no": "int",
    "value": "binary",
}


def decode_json_cells(record: Column) -> Column:
    """Parse a record as a JSON array of cells with ``ts_micros`` and a base64 ``value``. Return null if malformed."""
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in _CELL_FIELDS.items()
    )
    return from_json(record.cast("string"), f"array<struct<{fields_ddl}>>")


def read_cells(
    spark: SparkSession, pattern: str, decode: Decoder = decode_json_cells
) -> DataFrame:
    """Read one row per cell from the matching files, which are keyed by row key. Keys and records may be text or bytes.

    ``decode`` converts a record's bytes into an array of cells. If decoding fails or leaves a field null, the
    ``unreadable`` column contains the raw record; otherwise it is null.
    """
    cells_df = _read_records(spark, pattern).select(
        "key", "record", inline_outer(decode(col("record")))
    )
    is_incomplete = greatest(*map(isnull, ["key", *_CELL_FIELDS]))
    return cells_df.select(
        col("key").cast("string").alias("row_key"),
        "family",
        "qualifier",
        timestamp_micros("ts_micros").alias("ts"),
        "export_no",
        "value",
        when(is_incomplete, coalesce("record", lit(b""))).alias("unreadable"),
    )


def _read_records(spark: SparkSession, pattern: str) -> DataFrame:
    """Read keys and records as binary columns without using a Python worker.

    SequenceFiles have no DataFrame reader, and ``createDataFrame`` would round-trip every pair through Python.
    This calls only its final steps, which run in the JVM.
    """
    serde = spark._jvm.SerDeUtil
    java_rdd = serde.toJavaArray(
        serde.pythonToJava(spark.sparkContext.sequenceFile(pattern)._jrdd, True)
    )
    schema = StructType.fromDDL("key binary, record binary")
    return DataFrame(
        spark._jsparkSession.applySchemaToPythonRDD(java_rdd.rdd(), schema.json()),
        spark,
    )
