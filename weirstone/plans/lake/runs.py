"""Scheduled incremental discovery: scan a lake's new files and update its inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    zeroifnull,
)

from weirstone.operators.joins import filter_new_rows
from weirstone.plans.lake import tags
from weirstone.plans.lake.discovery import Lake
from weirstone.plans.lake.records import (
    DATASET,
    count_value_types,
    infer_field_types,
    read_records,
)
from weirstone.sources.batch_table import BatchTable
from weirstone.sources.bucket import open_bucket
from weirstone.sources.catalog import create_database, publish_table
from weirstone.sources.folder_lines import get_line_reader
from weirstone.sources.lines import LineReader
from weirstone.workspace import run_concurrently, scratch_scope, unique_token


@scratch_scope()
def run_discovery(
    spark: SparkSession,
    lake: Lake,
    bucket_path: str,
    template: tags.TagTemplate = tags.PROTECTED,
) -> DataFrame:
    """Add the bucket's new files to the lake's ``files`` and ``schemas``, then rebuild and return ``datasets``.

    ``datasets`` holds each dataset's tag, ``file_count``, ``total_bytes`` and ``fields``, plus ``new_files`` and
    ``schema_changed`` relative to the last completed run. Files are identified by name and read only once. Every
    step resumes from persisted state, so an interrupted run is safe to retry.
    """
    create_database(spark, lake.database)
    bucket = open_bucket(spark, bucket_path)
    scan_table = BatchTable(spark, f"{lake.database}.file_fields")
    steps = [
        lambda: _scan_new_files(
            lake.select_files(bucket), get_line_reader(bucket_path), scan_table
        ),
        lambda: lake.record_new_files(bucket),
    ]
    run_concurrently(spark, lambda step: step(), steps)
    schemas = lake.publish(
        infer_field_types(scan_table.read().select(*DATASET, inline("kinds"))),
        "schemas",
    )

    sorted_fields = array_sort(collect_list(struct("field_name", "field_type"))).alias(
        "fields"
    )
    size_aggs = [
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
    ]
    datasets = (
        tags.with_tag(
            lake.file_table(spark).read().groupBy(*DATASET).agg(*size_aggs),
            lake,
            template,
        )
        .join(schemas.groupBy(*DATASET).agg(sorted_fields), [*DATASET], "left")
        .withColumn("fields", coalesce("fields", array()))
    )
    table = f"{lake.database}.datasets"
    previous_datasets = (
        spark.table(table)
        if spark.catalog.tableExists(table)
        else datasets.filter(lit(False))
    )
    previous_state = previous_datasets.select(
        *DATASET, struct("file_count", "fields").alias("before")
    )
    with_changes = datasets.join(previous_state, [*DATASET], "left").select(
        *datasets.drop("fields").columns,
        (col("file_count") - zeroifnull("before.file_count")).alias("new_files"),
        "fields",
        (col("fields") != col("before.fields"))
        .eqNullSafe(True)
        .alias("schema_changed"),
    )
    # Read by path so the result stays pinned to this run's snapshot when a later run replaces the table.
    return spark.read.schema(with_changes.schema).parquet(
        publish_table(with_changes, table, replace=True)
    )


def _scan_new_files(
    files: DataFrame, line_reader: LineReader, scan_table: BatchTable
) -> None:
    """Append one row per unscanned file, with its value counts by field and type in ``kinds``."""
    if scan_table.exists():
        files = filter_new_rows(files, "name", scan_table.read().select("file_name"))
    by_file = count_value_types(
        read_records(files, line_reader), ["file_name"]
    ).groupBy("file_name")
    type_counts = by_file.agg(
        collect_list(struct("field_name", "kind", "count")).alias("kinds")
    )
    file_names = files.select(col("name").alias("file_name"), *DATASET).distinct()
    scan_table.append(file_names.join(type_counts, "file_name", "left"), unique_token())
