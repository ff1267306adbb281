"""Data lake jobs that run against the bucket in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weirstone.plans.lake.discovery import Lake
from weirstone.plans.lake.tables import LakeTables
from weirstone.sources.bucket import read_bucket
from weirstone.workspace import scratch_database, scratch_path

ROOT = "lake"


def lake_asset_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the datasets in each zone of the lake, with their formats and sizes."""
    return scratch_lake(spark).discover_assets(read_bucket(spark, data_dir))


def lake_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of the lake's CSV and JSON datasets."""
    return scratch_lake(spark).discover_schemas(read_bucket(spark, data_dir))


def lake_tables_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the lake's datasets as typed tables and return field counts and sums per partition."""
    return LakeTables.load(
        read_bucket(spark, data_dir), ROOT, folder or scratch_path(spark, "tables")
    ).profile()


def scratch_lake(spark: SparkSession) -> Lake:
    """Return the bucket's ``Lake`` with an empty inventory in a scratch database."""
    return Lake(
        "customer-engagements", root=ROOT, database=scratch_database(spark, "lake")
    )
