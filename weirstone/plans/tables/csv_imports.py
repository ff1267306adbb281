"""Bulk imports of headerless CSV into keyed tables. Rejected lines are quarantined in ``<table>_rejects``."""

import json
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from weirstone.functions.text import matches_glob
from weirstone.operators.checksums import fingerprint
from weirstone.operators.constraints import (
    REASON,
    TableSpec,
    check_columns,
    parse_csv_lines,
)
from weirstone.operators.keyed_table import KeyedTable
from weirstone.sources.batch_table import BatchTable
from weirstone.sources.lines import LineReader, read_file_lines, object_lines
from weirstone.sources.merge_table import MergeRule, MergeTable
from weirstone.workspace import materialize, scratch_scope

# Maps manifest type names to Spark SQL types.
MANIFEST_TYPES = {
    "STRING": "string",
    "INT64": "bigint",
    "FLOAT64": "double",
    "BOOL": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


class ManifestError(ValueError):
    """Raised when a manifest is missing, malformed or incompatible with its target tables."""


@dataclass(frozen=True)
class ManifestEntry:
    """Import settings for one table. ``columns`` maps CSV field names to type names, in field order."""

    table_name: str
    file_patterns: tuple[str, ...]
    columns: dict[str, str]


def import_manifest(
    bucket: DataFrame,
    manifest_name: str,
    database: str,
    line_reader: LineReader = object_lines,
) -> None:
    """Import the objects listed in the bucket's ``manifest_name`` manifest into existing tables in ``database``.

    The entire manifest is validated against the target tables before any data is loaded.
    """
    manifest_rows = (
        bucket.filter(col("name") == manifest_name).select("content").collect()
    )
    if not manifest_rows:
        raise ManifestError(f"The bucket has no object named {manifest_name}")
    for entry, table in _resolve_manifest_targets(
        bucket.sparkSession, manifest_rows[0].content, database
    ):
        import_lines(
            read_matching_lines(bucket, entry.file_patterns, line_reader),
            table,
            list(entry.columns),
        )


@scratch_scope()
def import_manifest_file(spark: SparkSession, path: str, database: str) -> None:
    """Like ``import_manifest``, but for files of any size. Relative patterns resolve from the manifest's directory."""
    text = "".join(row.value for row in spark.read.text(path, wholetext=True).take(1))
    for entry, table in _resolve_manifest_targets(spark, text, database):
        base_dir = posixpath.dirname(path)
        patterns = [
            pattern if urlparse(pattern).scheme else posixpath.join(base_dir, pattern)
            for pattern in entry.file_patterns
        ]
        import_lines(read_file_lines(spark, patterns), table, list(entry.columns))


def parse_manifest(text: str | bytes) -> list[ManifestEntry]:
    """Parse a JSON manifest. Each entry in ``tables`` must have ``table_name``, ``file_patterns`` and ``columns``."""
    try:
        return [
            ManifestEntry(
                entry["table_name"],
                tuple(entry["file_patterns"]),
                {
                    column["column_name"]: column["type_name"]
                    for column in entry["columns"]
                },
            )
            for entry in json.loads(text)["tables"]
        ]
    except (KeyError, TypeError, ValueError) as error:
        raise ManifestError(f"This is not an import manifest: {error!r}") from error


def read_matching_lines(
    bucket: DataFrame, patterns: Sequence[str], line_reader: LineReader = object_lines
) -> DataFrame:
    """Read lines from objects matching any of the glob patterns. An object matching several is read only once."""
    matches_pattern = reduce(
        or_, [matches_glob(col("name"), pattern) for pattern in patterns], lit(False)
    )
    return line_reader(bucket.filter(matches_pattern))


@scratch_scope()
def import_lines(
    lines: DataFrame, table: KeyedTable, columns: Sequence[str]
) -> DataFrame:
    """Append valid lines to the table, quarantine the rest, and return the rejected lines.

    Rejects are written first, once per distinct input, so a rerun preserves the original rejection reasons. The
    primary key prevents a rerun from inserting duplicate rows.
    """
    validation_results = table.judge(parse_csv_lines(lines, columns))
    rejected_lines = _quarantine(validation_results, table.name)
    table.store(validation_results)
    return rejected_lines


@scratch_scope()
def upsert_lines(lines: DataFrame, table: str, spec: TableSpec) -> DataFrame:
    """Upsert valid lines into ``table``, quarantine the rest, and return the rejected lines.

    The table keeps the latest record per key, ordered by upload time, file name and line number, along with
    its ``file_name``. The upsert is idempotent and independent of run order.
    """
    validation_results = materialize(
        check_columns(parse_csv_lines(lines, spec.names), spec)
    )
    rejected_lines = _quarantine(validation_results, table)
    valid_records = validation_results.filter(isnull(REASON)).select(
        "updated_at", "file_name", "line_no", *spec.values_in(validation_results)
    )
    versioned_record = struct(
        "updated_at", "file_name", "line_no", struct(*spec.names).alias("record")
    )
    rule = MergeRule(
        spec.primary_key,
        {"latest": "max"},
        "SELECT latest.record.*, latest.file_name FROM merged",
    )
    MergeTable(lines.sparkSession, table, rule).merge(
        valid_records.withColumn("latest", versioned_record)
    )
    return rejected_lines


def _quarantine(validation_results: DataFrame, table: str) -> DataFrame:
    rejects_table = BatchTable(validation_results.sparkSession, f"{table}_rejects")
    batch_id = fingerprint(validation_results.select("file_name", "line_no", "line"))
    rejects_table.append(
        validation_results.filter(isnotnull(REASON)).select(
            "file_name", "line_no", "line", REASON
        ),
        batch_id,
    )
    return rejects_table.read([batch_id])


def _resolve_manifest_targets(
    spark: SparkSession, text: str | bytes, database: str
) -> list[tuple[ManifestEntry, KeyedTable]]:
    targets = [
        (entry, KeyedTable(spark, f"{database}.{entry.table_name}"))
        for entry in parse_manifest(text)
    ]
    for entry, table in targets:
        _validate_entry(entry, table)
    return targets


def _validate_entry(entry: ManifestEntry, table: KeyedTable) -> None:
    if not table.spark.catalog.tableExists(table.name):
        raise ManifestError(f"{table.name} does not exist")
    spec = table.spec
    column_types = {column.name: column.data_type for column in spec.columns}
    for name, type_name in entry.columns.items():
        if name not in column_types or column_types[name] != MANIFEST_TYPES.get(
            type_name
        ):
            raise ManifestError(
                f"{table.name} has no column {name} of type {type_name}"
            )
    if missing := set(spec.required) - entry.columns.keys():
        raise ManifestError(
            f"The manifest leaves out the required columns {sorted(missing)} of {table.name}"
        )
    if not spec.primary_key:
        raise ManifestError(
            f"{table.name} has no primary key, so a restarted import would double its rows"
        )
