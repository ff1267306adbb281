"""Inventory tables for a data lake whose files are laid out as ``ROOT/ZONE/DATASET/...``."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    regexp_extract,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from weirstone.functions.times import HOUR, window_index, window_start
from weirstone.operators.joins import filter_new_rows
from weirstone.plans.lake.records import (
    DATASET,
    count_value_types,
    select_dataset_files,
    infer_field_types,
    read_records,
)
from weirstone.sources.batch_table import BatchTable
from weirstone.sources.catalog import publish_table
from weirstone.sources.lines import LineReader, object_lines
from weirstone.streaming.runner import start_stream
from weirstone.workspace import scratch_scope, unique_token


@dataclass(frozen=True)
class Lake:
    """A data lake under the ``root`` directory of a bucket; an empty root means the whole bucket.

    Its inventory is stored in the ``assets``, ``schemas`` and ``files`` tables of ``database``.
    """

    name: str
    root: str
    database: str
    discovery_interval: timedelta = HOUR

    def select_files(self, bucket: DataFrame) -> DataFrame:
        return select_dataset_files(bucket, self.root)

    def discover_assets(self, bucket: DataFrame) -> DataFrame:
        """Rebuild and return ``assets``: file and folder counts, total bytes and last upload per dataset and format."""
        assets = (
            self.select_files(bucket)
            .groupBy(*DATASET, "format", lit(self.name).alias("lake"))
            .agg(
                count("*").alias("file_count"),
                F.sum("size_bytes").alias("total_bytes"),
                count_distinct(regexp_extract("name", r"(?s)\A.*/", 0)).alias(
                    "folder_count"
                ),
                F.max("updated_at").alias("last_updated"),
            )
        )
        return self.publish(assets, "assets")

    def discover_schemas(
        self, bucket: DataFrame, line_reader: LineReader = object_lines
    ) -> DataFrame:
        """Rebuild and return ``schemas``: the inferred type and value count of each dataset's top-level fields.

        All records of all datasets are read in one job. For a directory source, pass its ``FolderLineReader``.
        """
        records = read_records(self.select_files(bucket), line_reader)
        return self.publish(
            infer_field_types(count_value_types(records, DATASET)), "schemas"
        )

    def record_new_files(self, bucket: DataFrame) -> None:
        """Append the bucket's new files to the ``files`` table without reading their content.

        ``due_at`` is the first scheduled run after a file's upload. For duplicate names, the earliest upload is kept.
        """
        self._append_new(self.file_table(bucket.sparkSession), self._entries(bucket))

    def discover_new_files(
        self, bucket: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Run ``record_new_files`` as a streaming query over the objects that have arrived since the last run."""
        table = self.file_table(bucket.sparkSession)
        return start_stream(
            self._entries(bucket),
            table.name,
            lambda batch, _: self._append_new(table, batch),
            interval,
        )

    def file_table(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, f"{self.database}.files")

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite an inventory table and return it."""
        publish_table(df, f"{self.database}.{table}", replace=True)
        return df.sparkSession.table(f"{self.database}.{table}")

    def _entries(self, bucket: DataFrame) -> DataFrame:
        next_run = window_index(col("updated_at"), self.discovery_interval) + 1
        return self.select_files(bucket).select(
            col("name").alias("file_name"),
            *DATASET,
            "format",
            "size_bytes",
            window_start(next_run, self.discovery_interval).alias("due_at"),
            "updated_at",
        )

    @staticmethod
    @scratch_scope()
    def _append_new(table: BatchTable, entries: DataFrame) -> None:
        if table.exists():
            entries = filter_new_rows(
                entries, "file_name", table.read().select("file_name")
            )
        first_upload = F.min(struct("updated_at", "size_bytes", "due_at")).alias(
            "first"
        )
        files = entries.groupBy("file_name", *DATASET, "format").agg(first_upload)
        table.append(
            files.select(*files.columns[:-1], "first.size_bytes", "first.due_at"),
            unique_token(),
        )
