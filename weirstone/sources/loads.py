"""Load JSON and CSV files into tables with schema inference.

Both loaders append to the batch table ``name``, creating it if needed, and write rejected lines to
``name_rejects``. Loads are idempotent: rerunning with the same ``load_id`` adds no rows.
"""

import logging
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    bool_and,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    trim,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from weirstone.functions.records import csv_fields, json_object, parse_lossless
from weirstone.functions.text import decode_utf8
from weirstone.sources.batch_table import BatchTable
from weirstone.sources.catalog import add_columns, columns_ddl, table_sidecar_path
from weirstone.workspace import materialize, scratch_scope, unique_token

logger = logging.getLogger(__name__)

# A CSV column is inferred as the first of these types that can represent all its values losslessly.
CSV_TYPES = (LongType(), DoubleType(), BooleanType(), DateType(), StringType())
_CORRUPT_RECORD_COL = "_unreadable_line"
_IS_REJECTED_COL = "load_refused"


@dataclass(frozen=True)
class LoadTables:
    """A load's target table and its table of rejected lines (``file_name``, ``line``, ``reason``)."""

    table: BatchTable
    rejects: BatchTable


def load_ndjson(
    spark: SparkSession, path: str, name: str, load_id: str | None = None
) -> LoadTables:
    """Load newline-delimited JSON in two passes: one to infer the nested schema and one to load the data.

    Existing columns keep their types, and new columns are added to the table. A line is rejected unless it is
    valid UTF-8 containing exactly one JSON object compatible with those types.
    """
    tables = _open_load_tables(spark, name)
    load_id = load_id or unique_token()
    if tables.rejects.holds(load_id):
        return tables
    inferred_df = spark.read.json(
        path, columnNameOfCorruptRecord=_CORRUPT_RECORD_COL, recursiveFileLookup=True
    )
    schema = _evolve_schema(tables.table, inferred_df.drop(_CORRUPT_RECORD_COL).schema)
    lines = spark.read.text(path, recursiveFileLookup=True).filter(trim("value") != "")
    record = json_object(try_validate_utf8("value"), schema)

    # Use explode so each line is parsed once; otherwise Spark would duplicate the parse expression in a filter.
    parsed_df = lines.select(
        "value", "_metadata.file_path", explode(array(record)).alias("record")
    )
    source_line = struct(
        col("file_path").alias("file_name"), decode_utf8(col("value")).alias("line")
    )
    is_rejected = isnull("record")
    reject_record = when(
        is_rejected, source_line.withField("reason", lit("malformed"))
    ).alias(_CORRUPT_RECORD_COL)
    flagged_df = parsed_df.select(
        "record.*", reject_record, is_rejected.alias(_IS_REJECTED_COL)
    )

    # Separate valid and rejected rows in one partitioned write, then attach the valid partition in place.
    output_path = table_sidecar_path(spark, name, unique_token())
    flagged_df.write.partitionBy(_IS_REJECTED_COL).parquet(output_path)
    if not tables.table.holds(load_id):
        tables.table.attach(f"{output_path}/{_IS_REJECTED_COL}=false", load_id)
    _finalize_load(
        tables,
        spark.read.schema(flagged_df.schema)
        .parquet(output_path)
        .filter(_IS_REJECTED_COL)
        .select(f"{_CORRUPT_RECORD_COL}.*"),
        load_id,
    )
    return tables


@scratch_scope()
def load_csv(
    lines: DataFrame,
    name: str,
    load_id: str | None = None,
    *,
    as_text: Collection[str] = (),
    max_columns: int = 10_000,
) -> LoadTables:
    """Load CSV lines (see ``weirstone.sources.lines``) from files that each start with a header.

    Columns are matched by header name, so files may reorder or omit them. A line is rejected if its quoting is
    malformed, its field count differs from the header's, or a value is incompatible with an existing column's type.

    A column is inferred as string if conversion would alter a value, such as '007', or if it is listed in ``as_text``.
    The load fails with more than ``max_columns`` distinct header names, which indicates that the files have no headers.
    """
    tables = _open_load_tables(lines.sparkSession, name)
    load_id = load_id or unique_token()
    if tables.rejects.holds(load_id):
        return tables
    records_df = materialize(
        csv_records(lines).select("file_name", "line", "names", "fields")
    )
    inferred_types = _infer_csv_types(records_df, max_columns)
    inferred_types |= {
        header: StringType() for header in inferred_types if header in as_text
    }
    header_by_column = dict(
        zip(deduplicate_column_names(list(inferred_types)), inferred_types, strict=True)
    )
    fields = [
        StructField(column, inferred_types[header])
        for column, header in header_by_column.items()
    ]
    schema = _evolve_schema(tables.table, StructType(fields))

    raw_values = {
        column: _get_field_by_header(header_by_column.get(column))
        for column in schema.names
    }
    parsed_values = {
        column: parse_lossless(raw_value, schema[column].dataType)
        for column, raw_value in raw_values.items()
    }
    mismatched_columns = [
        field.name for field in fields if field.dataType != schema[field.name].dataType
    ]
    has_type_error = reduce(
        or_,
        [
            raw_values[column].isNotNull() & parsed_values[column].isNull()
            for column in mismatched_columns
        ],
        lit(False),
    )
    flagged_df = records_df.withColumn(
        "reason", when(isnull("fields"), "malformed").when(has_type_error, "bad_type")
    )

    valid_df = flagged_df.filter(isnull("reason")).select(
        [value.alias(column) for column, value in parsed_values.items()]
    )
    tables.table.append(valid_df, load_id)
    _finalize_load(
        tables,
        flagged_df.filter(isnotnull("reason")).select("file_name", "line", "reason"),
        load_id,
    )
    return tables


def csv_records(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into ``fields``, with its file's header parsed into ``names``.

    ``fields`` is null if the line or header has malformed quoting, or if their field counts differ.
    """
    parsed_df = lines.filter(~col("is_header")).withColumns(
        {"names": csv_fields(col("header")), "fields": csv_fields(col("line"))}
    )
    return parsed_df.withColumn(
        "fields", when(array_size("fields") == array_size("names"), col("fields"))
    )


def _open_load_tables(spark: SparkSession, name: str) -> LoadTables:
    return LoadTables(BatchTable(spark, name), BatchTable(spark, f"{name}_rejects"))


def _finalize_load(tables: LoadTables, rejected_df: DataFrame, load_id: str) -> None:
    """Write the rejected lines, counting them in the same pass. This also marks the load as complete."""
    observation = Observation()
    was_appended = tables.rejects.append(
        rejected_df.observe(observation, count("*").alias("lines")), load_id
    )
    if was_appended and (rejected_count := observation.get["lines"]):
        logger.warning(
            "%d lines could not be loaded into %s; see %s",
            rejected_count,
            tables.table.name,
            tables.rejects.name,
        )


def _evolve_schema(table: BatchTable, inferred_schema: StructType) -> StructType:
    """Create the table or add any inferred columns it lacks, and return the merged schema."""
    # A table needs at least one column, even when there were no valid lines to infer a schema from.
    table.create(inferred_schema or StructType().add("_placeholder", "string"))
    existing_fields = {field.name.lower(): field for field in table.read([]).schema}
    for field in inferred_schema:
        if field.name.lower() in existing_fields and _drops_fields(
            field.dataType, existing_fields[field.name.lower()].dataType
        ):
            raise ValueError(
                f"{table.name} has no room for the nested fields of {field.simpleString()}"
            )
    if new_fields := [
        field for field in inferred_schema if field.name.lower() not in existing_fields
    ]:
        add_columns(table.spark, table.name, columns_ddl(StructType(new_fields)))
    inferred_names = {field.name.lower(): field.name for field in inferred_schema}
    retained_fields = [
        StructField(inferred_names.get(key, field.name), field.dataType)
        for key, field in existing_fields.items()
    ]
    return StructType(retained_fields + new_fields)


def _drops_fields(inferred_type: DataType, existing_type: DataType) -> bool:
    if isinstance(inferred_type, ArrayType) and isinstance(existing_type, ArrayType):
        return _drops_fields(inferred_type.elementType, existing_type.elementType)
    if isinstance(inferred_type, StructType) and isinstance(existing_type, StructType):
        return any(
            field.name not in existing_type.names
            or _drops_fields(field.dataType, existing_type[field.name].dataType)
            for field in inferred_type
        )
    return False


def _get_field_by_header(header: str | None) -> Column:
    """Return a record's value for ``header``, or null if its file has no such column."""
    return get(
        "fields", (array_position("names", lit(header).cast("string")) - 1).cast("int")
    )


def _infer_csv_types(records_df: DataFrame, max_columns: int) -> dict[str, DataType]:
    """Infer a data type for each header name, preserving header order."""
    cells_df = records_df.select(
        posexplode(arrays_zip("names", "fields")).alias("position", "cell")
    )
    raw_value = col("cell.fields")
    type_checks = [
        bool_and(raw_value.isNull() | parse_lossless(raw_value, data_type).isNotNull())
        for data_type in CSV_TYPES
    ]
    column_stats = (
        cells_df.filter(isnotnull("cell.names"))
        .groupBy(col("cell.names").alias("name"))
        .agg(
            F.min("position").alias("position"),
            count(raw_value).alias("filled"),
            array(*type_checks).alias("fits"),
        )
        .orderBy("position", "name")
        .limit(max_columns + 1)
        .collect()
    )
    if len(column_stats) > max_columns:
        raise ValueError(
            f"The files name over {max_columns} columns; do they have headers?"
        )
    return {
        column.name: CSV_TYPES[column.fits.index(True) if column.filled else -1]
        for column in column_stats
    }


def deduplicate_column_names(headers: Sequence[str]) -> list[str]:
    """Add numeric suffixes to duplicate headers, ignoring case because column names are case-insensitive."""
    counts: Counter[str] = Counter()
    names = []
    for header in headers:
        counts[header.lower()] += 1
        names.append(
            header
            if counts[header.lower()] == 1
            else f"{header}_{counts[header.lower()]}"
        )
    return names
