"""Read text as numbered lines: ``file_name``, ``updated_at``, ``line_no``, ``line``, ``header`` and ``is_header``.

Lines end with LF or CRLF. Empty lines are dropped but still count toward the 1-based ``line_no``. Every row includes
its file's first non-empty line as ``header``; Spark prunes that computation if the column is unused.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

from weirstone.functions.text import decode_utf8
from weirstone.operators.joins import join_summary
from weirstone.workspace import materialize


class LineReader(Protocol):
    """Callable that splits a bucket's objects into lines, passing through the columns listed in ``keep``."""

    def __call__(self, bucket: DataFrame, keep: Sequence[str] = ()) -> DataFrame: ...


def object_lines(bucket: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each object's ``content`` into lines without a shuffle. This is the ``LineReader`` for object tables."""
    text = replace(decode_utf8(col("content")), lit("\r\n"), lit("\n"))
    split_df = bucket.withColumn("text", text).withColumns(
        {
            "lines": split("text", "\n"),
            "header_position": length(regexp_extract("text", r"\A\n*", 0)),
        }
    )
    with_header_df = split_df.withColumn("header", get("lines", "header_position"))
    exploded_df = with_header_df.select(
        "*", posexplode_outer("lines").alias("position", "line")
    )
    return exploded_df.filter(col("line") != "").select(
        col("name").alias("file_name"),
        "updated_at",
        (col("position") + 1).cast("long").alias("line_no"),
        "line",
        "header",
        col("position").eqNullSafe(col("header_position")).alias("is_header"),
        *keep,
    )


def read_file_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read numbered lines from text files of any size. ``paths`` may be files, directories or globs.

    Large files are split into blocks and read in parallel. Each task numbers its own lines, and cumulative block
    line counts convert those numbers into file-level line numbers.
    """
    block_keys = ["file_name", "block_start"]
    lines_df = materialize(
        spark.read.text(
            paths if isinstance(paths, str) else [*paths],
            lineSep="\n",
            recursiveFileLookup=True,
        ).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_modification_time").alias("updated_at"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("serial"),
            regexp_replace(decode_utf8(col("value")), r"\r\z", "").alias("line"),
        )
    )
    is_non_empty = col("line") != ""
    block_stats_df = lines_df.groupBy(block_keys).agg(
        count("*").alias("line_count"),
        F.max("serial").alias("last_serial"),
        F.min(when(is_non_empty, col("serial"))).alias("first_serial"),
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("block_start")
    offsets_df = materialize(
        block_stats_df.select(
            *block_keys,
            (F.sum("line_count").over(cumulative_window) - col("last_serial")).alias(
                "offset"
            ),
            first("first_serial", ignorenulls=True)
            .over(cumulative_window)
            .alias("header_serial"),
        )
    )
    header_ids_df = offsets_df.select(col("header_serial").alias("serial"))
    header_lines_df = lines_df.join(header_ids_df, "serial", "left_semi")
    headers_df = header_lines_df.groupBy("file_name").agg(F.max("line").alias("header"))
    return join_summary(
        lines_df.filter(is_non_empty).join(offsets_df, block_keys),
        headers_df,
        ["file_name"],
    ).select(
        "file_name",
        "updated_at",
        (col("serial") + col("offset")).alias("line_no"),
        "line",
        "header",
        (col("serial") == col("header_serial")).alias("is_header"),
    )
