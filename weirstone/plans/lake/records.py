"""Record parsing and schema inference for a lake's CSV and JSON files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    explode_outer,
    get,
    isnotnull,
    lit,
    split,
    substr,
    when,
)

from weirstone.functions.records import csv_fields, csv_members, json_members
from weirstone.sources.lines import LineReader

DATASET = ("zone", "dataset")
FORMATS = ("csv", "json")


def select_dataset_files(bucket: DataFrame, root: str) -> DataFrame:
    """Select ``root/ZONE/DATASET/PATH`` objects at any depth, adding ``zone``, ``dataset``, ``path`` and ``format``.

    Skips marker and checksum files, whose names start with '_' or '.'. An empty root means the whole bucket.
    """
    name = col("name")
    prefix = f"{root.rstrip('/')}/" if root else ""
    parts = split(substr(name, lit(len(prefix) + 1)), "/", 3)
    file_format = coalesce(
        *[when(name.endswith(f".{fmt}"), fmt) for fmt in FORMATS], lit("other")
    )
    files = bucket.filter(
        name.startswith(prefix)
        & (array_size(parts) == 3)
        & ~name.rlike(r"/[_.][^/]*\z")
    )
    path_cols = {
        column: get(parts, index) for index, column in enumerate([*DATASET, "path"])
    }
    return files.withColumns(path_cols | {"format": file_format})


def read_records(files: DataFrame, line_reader: LineReader) -> DataFrame:
    """Parse each line except CSV headers into ``members`` (see ``json_members``), null if it is not a valid record."""
    is_csv = col("format") == "csv"
    line = col("line")
    lines = line_reader(
        files.filter(col("format").isin(*FORMATS)), [*DATASET, "path", "format"]
    )
    csv_cols = {
        "names": csv_fields(when(is_csv, col("header"))),
        "fields": csv_fields(when(is_csv, line)),
    }
    members = when(is_csv, csv_members(col("names"), col("fields"))).otherwise(
        json_members(line)
    )
    records = lines.filter(~(is_csv & col("is_header"))).withColumns(csv_cols)
    return records.select(
        *DATASET, "path", "file_name", "line_no", "line", members.alias("members")
    )


def count_value_types(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count values by ``group_cols``, ``field_name`` and value type (``kind``)."""
    members = records.select(
        *group_cols, explode_outer("members").alias("field_name", "value")
    )
    return (
        members.groupBy(*group_cols, "field_name", col("value.kind"))
        .count()
        .filter(isnotnull("field_name"))
    )


def infer_field_types(type_counts: DataFrame) -> DataFrame:
    """Infer ``field_type`` per dataset and field. Mixed integers and floats widen to float, other mixes to string."""
    field_type = (
        when(F.min("kind") == F.max("kind"), F.max("kind"))
        .when(bool_and(col("kind").isin("integer", "float")), "float")
        .otherwise("string")
    )
    by_field = type_counts.groupBy(*DATASET, "field_name")
    return by_field.agg(
        field_type.alias("field_type"), F.sum("count").alias("value_count")
    )
