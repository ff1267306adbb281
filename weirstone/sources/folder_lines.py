"""Line reader for folder-backed buckets. Files are split into blocks so that tasks can read them in parallel."""

import io
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence
from pyspark.sql.types import StructType

from weirstone.functions.text import decode_utf8
from weirstone.sources.bucket import is_object_table, resolve_filesystem, task_count
from weirstone.sources.lines import LineReader, object_lines
from weirstone.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_LINE_ARROW_TYPES = {
    "line_no": pa.int64(),
    "line": pa.binary(),
    "header": pa.binary(),
    "is_header": pa.bool_(),
}
_LINE_SCHEMA = "line_no bigint, line binary, header binary, is_header boolean"
_BATCH_BYTES = 4 << 20


def get_line_reader(path: str) -> LineReader:
    """Return the ``LineReader`` for the bucket that ``open_bucket`` opens at ``path``."""
    return object_lines if is_object_table(path) else FolderLineReader(path)


@dataclass(frozen=True)
class FolderLineReader:
    """Equivalent of ``object_lines`` for ``read_folder(folder)`` rows that avoids loading the ``content`` column.

    A line belongs to the block in which it starts. To assign line numbers, a first pass counts the newlines in all
    but each file's last block. Unlike Spark's text source, this reads hidden files and needs no driver-side listing.
    """

    folder: str
    block_bytes: int = 64 << 20

    def __call__(self, bucket: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        spark = bucket.sparkSession
        block_size = self.block_bytes
        fs, root = resolve_filesystem(spark, self.folder)
        files_df = materialize(
            bucket.filter(col("size_bytes") > 0).select(
                "name", "updated_at", *keep, "size_bytes"
            )
        )
        num_partitions = task_count(files_df)
        passthrough_schema = files_df.drop("size_bytes").schema

        def open_file(name: str) -> BinaryIO:
            return io.BufferedReader(
                fs.open_input_file(posixpath.join(root, name)), 1 << 20
            )

        @arrow_udf("bigint")
        def count_previous_block_newlines(
            names: pa.Array, starts: pa.Array
        ) -> pa.Array:
            def count_newlines(name: str, start: int) -> int:
                with open_file(name) as file:
                    file.seek(max(start - block_size - 1, 0))
                    return file.read(start - 1 - file.tell()).count(b"\n")

            blocks = zip(names.to_pylist(), starts.to_pylist(), strict=True)
            return pa.array(
                [count_newlines(name, start) if start else 0 for name, start in blocks],
                pa.int64(),
            )

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                buffer, buffered_bytes = [], 0
                for row_index, block in enumerate(
                    batch.select(["name", "start", "before"]).to_pylist()
                ):
                    with open_file(block["name"]) as file:
                        for line_no, line, header, is_header in _read_block_lines(
                            file, block["start"], block_size
                        ):
                            buffer.append(
                                (
                                    row_index,
                                    block["before"] + line_no,
                                    line,
                                    header,
                                    is_header,
                                )
                            )
                            if (
                                buffered_bytes := buffered_bytes
                                + len(line)
                                + len(header)
                                + 64
                            ) > _BATCH_BYTES:
                                yield _joined(
                                    batch.select(passthrough_schema.names), buffer
                                )
                                buffer, buffered_bytes = [], 0
                if buffer:
                    yield _joined(batch.select(passthrough_schema.names), buffer)

        blocks_df = files_df.withColumn(
            "start", explode(sequence(lit(0), col("size_bytes") - 1, lit(block_size)))
        )
        counts_df = blocks_df.repartition(num_partitions, "name", "start").withColumn(
            "ends", count_previous_block_newlines("name", "start")
        )
        offsets_df = counts_df.withColumn(
            "before", F.sum("ends").over(Window.partitionBy("name").orderBy("start"))
        )
        output_schema = StructType(
            [*passthrough_schema, *StructType.fromDDL(_LINE_SCHEMA)]
        )
        return (
            offsets_df.repartition(num_partitions, "name", "start")
            .mapInArrow(read_blocks, output_schema)
            .withColumns(
                {"line": decode_utf8(col("line")), "header": decode_utf8(col("header"))}
            )
            .select(
                col("name").alias("file_name"), "updated_at", *_LINE_ARROW_TYPES, *keep
            )
        )


def _read_block_lines(
    file: BinaryIO, start: int, block_size: int
) -> Iterator[tuple[int, bytes, bytes, bool]]:
    """Yield the non-empty lines that start in a block, numbered from the line containing the byte before the block."""
    header = next(filter(None, map(_strip_line_ending, iter(file.readline, b""))), b"")
    header_end = file.tell()
    position = file.seek(max(start - 1, 0))
    line_no = 0
    if start:
        position = position + len(file.readline(block_size + 1))
        line_no = 1
    while position < start + block_size and (raw_line := file.readline()):
        position = position + len(raw_line)
        line_no = line_no + 1
        if line := _strip_line_ending(raw_line):
            yield line_no, line, header, position == header_end


def _strip_line_ending(line: bytes) -> bytes:
    return line[:-2] if line.endswith(b"\r\n") else line.removesuffix(b"\n")


def _joined(file_metadata: pa.RecordBatch, line_records: list[tuple]) -> pa.RecordBatch:
    row_indices, *columns = zip(*line_records, strict=True)
    line_arrays = map(pa.array, columns, _LINE_ARROW_TYPES.values())
    return pa.record_batch(
        [*file_metadata.take(list(row_indices)).columns, *line_arrays],
        [*file_metadata.schema.names, *_LINE_ARROW_TYPES],
    )
