"""Table query entry points that run against the datasets in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirstone.operators import constraints
from weirstone.operators.keyed_table import ConstraintError, KeyedTable
from weirstone.operators.wide_table import get_latest_rows
from weirstone.plans.tables import csv_imports, databases, specs, wide_imports
from weirstone.sources.bucket import read_bucket
from weirstone.sources.datasets import (
    conform_to_schema,
    dataset_path,
    read_dataset,
    stream_dataset,
)
from weirstone.sources.lines import object_lines
from weirstone.sources.loads import load_csv
from weirstone.workspace import run_concurrently, literal_frame, scratch_database

MANIFEST_OBJECT = "import/manifest.json"
CUSTOMER_FILES = "import/customer/*.csv"
STORE_VISITS_FOLDER = "lake/raw-event-data/store_visits/"
STORE_VISITS_SCHEMA = "visit_no bigint, store string, visit_day date, spend double, is_member boolean, coupon string"
CANDIDATE_KEYS = {
    "match_events": ["id"],
    "web_sessions": ["full_visitor_id", "visit_id"],
    "order_items": ["id"],
}


def csv_autodetect_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store-visit files, whose headers changed over time, into one table with an inferred schema."""
    object_name = col("name")
    files = read_bucket(spark, data_dir).filter(
        object_name.startswith(STORE_VISITS_FOLDER) & object_name.endswith(".csv")
    )
    table = f"{scratch_database(spark, 'lake')}.store_visits"
    load_result = load_csv(object_lines(files), table, as_text=("store", "coupon"))
    return conform_to_schema(load_result.table.read(), STORE_VISITS_SCHEMA)


def customer_manifest_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the files listed in the bucket's manifest and return the customer table."""
    database = scratch_database(spark, "banking")
    customers = KeyedTable.create(spark, f"{database}.Customer", specs.CUSTOMER_SPEC)
    csv_imports.import_manifest(read_bucket(spark, data_dir), MANIFEST_OBJECT, database)
    return customers.read()


def customer_import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the customer files and return each rejected line with its file name, line number and reason."""
    customers = KeyedTable.create(
        spark, f"{scratch_database(spark, 'banking')}.Customer", specs.CUSTOMER_SPEC
    )
    lines = csv_imports.read_matching_lines(
        read_bucket(spark, data_dir), [CUSTOMER_FILES]
    )
    return csv_imports.import_lines(lines, customers, specs.CUSTOMER_SPEC.names)


def banking_catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the banking catalog and report which files were loaded and which were rejected entirely."""
    return databases.build_banking_catalog(
        read_bucket(spark, data_dir), scratch_database(spark, "banking")
    )


def staffing_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staffing tables and report the load outcome of each line."""
    line_results = databases.build_staffing_tables(
        read_bucket(spark, data_dir), scratch_database(spark, "staffing")
    )
    # In these tables, only the primary key is non-nullable and length limits are part of the column type.
    reason_to_outcome = {
        constraints.NULL_VALUE: "null_key",
        constraints.TOO_LONG: constraints.BAD_TYPE,
    }
    report = line_results.withColumnRenamed(constraints.REASON, "outcome")
    return report.replace(reason_to_outcome, subset="outcome").fillna(
        "stored", "outcome"
    )


def column_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in ``shop_users`` that violate the profile table's stricter column constraints."""
    return constraints.find_column_violations(
        read_dataset(spark, data_dir, "shop_users"), specs.USER_PROFILE_SPEC, ["id"]
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to add primary keys to three populated tables and return the key values that violate them."""
    database = scratch_database(spark, "keys")
    schema = "table_name string, key_1 string, key_2 string, row_count bigint, distinct_rows bigint"
    empty_report = literal_frame(spark, [], schema)

    def try_add_primary_key(table_name: str) -> DataFrame:
        df = read_dataset(spark, data_dir, table_name)
        key_columns = CANDIDATE_KEYS[table_name]
        spark.catalog.createTable(
            f"{database}.{table_name}",
            dataset_path(data_dir, table_name),
            "parquet",
            df.schema,
        )
        try:
            KeyedTable(spark, f"{database}.{table_name}").add_primary_key(*key_columns)
        except ConstraintError as error:
            key_strings = [
                col(column).cast("string").alias(f"key_{i}")
                for i, column in enumerate(key_columns, 1)
            ]
            violations = constraints.count_distinct_rows_per_key(
                df, error.violations, key_columns
            )
            report = violations.select(
                lit(table_name).alias("table_name"),
                *key_strings,
                "row_count",
                "distinct_rows",
            )
            return empty_report.unionByName(report, allowMissingColumns=True)
        return empty_report

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, try_add_primary_key, CANDIDATE_KEYS),
    )


def wide_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session history as one row per row key, with the latest value of each cell."""
    cells = read_dataset(spark, data_dir, "wide_cells").filter(
        col("target_table") == "SessionHistory"
    )
    return get_latest_rows(
        cells, {"Engagements": "engagement_cells", "Sales": "sales_cells"}
    )


def wide_cells_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export stream into both wide-column tables and return their latest cells."""
    database = scratch_database(spark, "wide")
    cells = stream_dataset(spark, data_dir, "wide_cells")
    wide_imports.maintain_current_cells(
        cells, database, specs.COLUMN_FAMILIES
    ).awaitTermination()
    tables = [
        spark.table(f"{database}.{name}").select(lit(name).alias("target_table"), "*")
        for name in specs.COLUMN_FAMILIES
    ]
    return reduce(DataFrame.unionByName, tables)
