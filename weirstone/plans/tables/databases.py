"""Build the banking and staffing databases from CSV files in a bucket, with one folder per table."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from weirstone.operators.constraints import REASON, parse_csv_lines
from weirstone.operators.keyed_table import GROUP_REFUSED, KeyedTable
from weirstone.plans.tables.specs import BANKING_SPECS, MARKETING_BUDGET, STAFFING_SPECS
from weirstone.sources.catalog import create_database
from weirstone.sources.lines import object_lines
from weirstone.workspace import run_concurrently

# CSV field names for tables whose files contain only a subset of the columns.
_PARTIAL_FIELDS = {"category": ["category_id", "portfolio_id", "category_name"]}


def build_banking_catalog(
    bucket: DataFrame, database: str, root: str = "import"
) -> DataFrame:
    """Create and load the portfolio, category and product tables, then add ``marketing_budget`` to category.

    Each file is loaded in full or rejected. Returns ``file_name``, ``table_name``, ``line_count``, ``bad_lines``
    and ``stored_rows`` for every file.
    """
    spark = bucket.sparkSession
    create_database(spark, database)

    def build_table(table_name: str) -> DataFrame:
        table = KeyedTable.create(
            spark, f"{database}.{table_name}", BANKING_SPECS[table_name]
        )
        files = _select_csv_files(bucket, root, table_name)
        records = parse_csv_lines(
            object_lines(files),
            _PARTIAL_FIELDS.get(table_name, BANKING_SPECS[table_name].names),
        )
        validation_results = table.insert_groups(records, "file_name").select(
            "file_name", "line_no", REASON
        )
        all_file_results = validation_results.unionByName(
            files.select(col("name").alias("file_name")), allowMissingColumns=True
        )
        return all_file_results.groupBy(
            "file_name", lit(table_name).alias("table_name")
        ).agg(
            count("line_no").alias("line_count"),
            count_if(col(REASON) != GROUP_REFUSED).alias("bad_lines"),
            count_if(isnotnull("line_no") & isnull(REASON)).alias("stored_rows"),
        )

    report = reduce(
        DataFrame.unionByName, run_concurrently(spark, build_table, BANKING_SPECS)
    )
    KeyedTable(spark, f"{database}.category").add_column(MARKETING_BUDGET)
    return report


def build_staffing_tables(
    bucket: DataFrame, database: str, root: str = "import"
) -> DataFrame:
    """Create the regions, countries and departments tables, add their primary keys, and load the CSV files.

    Equivalent to inserting lines one at a time in file name and line number order, but runs as one job per
    table. Returns ``file_name``, ``line_no``, ``table_name`` and ``reason``, which is null for inserted lines.
    """
    spark = bucket.sparkSession
    create_database(spark, database)

    def build_table(table_name: str) -> DataFrame:
        spec = STAFFING_SPECS[table_name]
        table = KeyedTable.create(
            spark, f"{database}.{table_name}", replace(spec, primary_key=())
        )
        table.add_primary_key(*spec.primary_key)
        records = parse_csv_lines(
            object_lines(_select_csv_files(bucket, root, table_name)), spec.names
        )
        validation_results = table.append(records, order=["file_name", "line_no"])
        return validation_results.select(
            "file_name", "line_no", lit(table_name).alias("table_name"), REASON
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, build_table, STAFFING_SPECS)
    )


def _select_csv_files(bucket: DataFrame, root: str, table_name: str) -> DataFrame:
    return bucket.filter(
        col("name").startswith(f"{root}/{table_name}/") & col("name").endswith(".csv")
    )
