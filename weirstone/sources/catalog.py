"""Utilities for creating, describing, replacing and dropping catalog tables."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirstone.workspace import unique_token

_CREATED_BY_PROPERTY = "weirstone.created_by"


class TableExistsError(RuntimeError):
    """Raised when a job tries to create a table that already exists."""


def quote_table_name(name: str) -> str:
    """Validate an optionally qualified table name and quote it for use in SQL."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a table name of letters, digits and underscores"
        )
    return ".".join(map(quoted, name.split(".")))


def quoted(column: str) -> str:
    """Escape and backtick-quote a column name for use in SQL or ``col``."""
    return "`" + column.replace("`", "``") + "`"


def columns_ddl(schema: StructType) -> str:
    """Return the schema as a DDL column list with all fields nullable, matching how Parquet is read."""
    return schema.toNullable().toDDL()


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_table_name(database)}")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted, unqualified names of the database's tables and views."""
    tables = spark.sql(f"SHOW TABLES IN {quote_table_name(database)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def create_table(
    spark: SparkSession, table: str, columns: str, partition_by: Sequence[str] = ()
) -> None:
    """Create an empty Parquet table unless it exists. ``columns`` is DDL and includes the partition columns."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(table)} ({columns}) USING parquet {_partitioned_by_clause(partition_by)} "
        f"TBLPROPERTIES ('{_CREATED_BY_PROPERTY}' = :application)",
        {"application": spark.sparkContext.applicationId},
    )


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ]


def add_columns(spark: SparkSession, table: str, columns: str) -> None:
    """Add nullable columns, given as DDL. No files are rewritten; the new columns are null for existing rows."""
    spark.sql(f"ALTER TABLE {quote_table_name(table)} ADD COLUMNS ({columns})")


def is_owned_table(spark: SparkSession, table: str) -> bool:
    """Return whether this Spark application created the table."""
    return (
        table_properties(spark, table).get(_CREATED_BY_PROPERTY)
        == spark.sparkContext.applicationId
    )


def drop_table_if_owned(spark: SparkSession, table: str) -> bool:
    """Drop a table and its files if this Spark application created it. Return whether it was dropped.

    The library never deletes data that predates the current run. That is left to the table's owner.
    """
    is_owned = is_owned_table(spark, table)
    if is_owned:
        spark.sql(f"DROP TABLE {quote_table_name(table)}")
    return is_owned


def table_properties(spark: SparkSession, table: str) -> Mapping[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_table_name(table)}").collect())


def set_table_property(spark: SparkSession, table: str, name: str, value: str) -> None:
    object_type = (
        "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
    )
    spark.sql(
        f"ALTER {object_type} {quote_table_name(table)} SET TBLPROPERTIES (:name = :value)",
        {"name": name, "value": value},
    )


def copy_properties(spark: SparkSession, source: str, target: str) -> None:
    """Copy this library's table properties, such as constraints, from ``source`` to ``target``, except ownership."""
    for name, value in table_properties(spark, source).items():
        if name.startswith("weirstone.") and name != _CREATED_BY_PROPERTY:
            set_table_property(spark, target, name, value)


def table_sidecar_path(spark: SparkSession, table: str, suffix: str) -> str:
    """Return a path under the database location for files associated with ``table``."""
    database, _, name = table.rpartition(".")
    database_location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{database_location}/{name.lower()}-{suffix}"


def publish_table(
    rows: DataFrame, table: str, *, replace: bool = False, file_format: str = "parquet"
) -> str:
    """Atomically publish ``rows`` as the full contents of ``table`` and return the new table location.

    Data is written to a new directory, and the catalog is updated only after the write completes. An interrupted job
    therefore leaves the previous contents, or no table. Previous directories are retained for in-flight readers.
    """
    spark = rows.sparkSession
    quoted_table = quote_table_name(table)
    exists = spark.catalog.tableExists(table)
    if exists and not replace:
        raise TableExistsError(f"{table} already exists")
    if exists and spark.table(table).dtypes != rows.dtypes:
        raise ValueError(
            f"{table} has the columns {spark.table(table).dtypes}, not {rows.dtypes}"
        )
    location = table_sidecar_path(spark, table, unique_token())
    rows.write.format(file_format).save(location)
    if exists:
        spark.sql(
            f"ALTER TABLE {quoted_table} SET LOCATION :folder", {"folder": location}
        )
    else:
        spark.catalog.createTable(
            table, location, file_format, rows.schema.toNullable()
        )
    return location


def publish_copy(spark: SparkSession, source: str, table: str) -> None:
    """Create ``table`` with the data, partitioning and library table properties of ``source``."""
    source_df = spark.table(source)
    partition_by = partition_columns(spark, source)
    location = table_sidecar_path(spark, table, unique_token())
    source_df.write.partitionBy(partition_by).parquet(location)
    table_ddl = f"({columns_ddl(source_df.schema)}) USING parquet {_partitioned_by_clause(partition_by)} LOCATION :folder"
    spark.sql(
        f"CREATE TABLE {quote_table_name(table)} {table_ddl}", {"folder": location}
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)
    copy_properties(spark, source, table)


def publish_json(rows: DataFrame, table: str) -> DataFrame:
    """Publish ``rows`` as a newline-delimited JSON table for external tools, and return that table."""
    publish_table(rows, table, replace=True, file_format="json")
    return rows.sparkSession.table(table)


def _partitioned_by_clause(columns: Sequence[str]) -> str:
    return f"PARTITIONED BY ({', '.join(map(quoted, columns))})" if columns else ""
