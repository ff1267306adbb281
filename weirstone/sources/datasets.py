"""Input datasets for the bundled jobs. Each is a ``NAME.parquet`` file or directory under the data directory."""

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from weirstone.functions.records import convert_fields

# Explicit schemas avoid inference from file footers and are required for streaming reads.
SCHEMAS = {
    "match_events": """
        id bigint, player_id bigint, team_id bigint, match_id bigint, event_name string, sub_event_name string,
        match_period string, event_sec double, tags array<struct<id: bigint>>,
        positions array<struct<x: bigint, y: bigint>>""",
    "soccer_matches": """
        wy_id bigint, competition_id bigint, date_utc timestamp, label string,
        home_team_id bigint, home_team_name string, away_team_id bigint, away_team_name string""",
    "soccer_players": "wy_id bigint, first_name string, last_name string",
    "soccer_competitions": "wy_id bigint, name string",
    "web_sessions": """
        full_visitor_id string, visit_id bigint, visit_date string, channel_grouping string,
        totals struct<
            bounces: bigint, time_on_site: bigint, pageviews: bigint, new_visits: bigint, transactions: bigint>,
        traffic_source struct<source: string, medium: string>, device struct<device_category: string>,
        geo_network struct<country: string>,
        hits array<struct<hit_number: bigint, page_path: string, ecommerce_action: struct<action_type: string>>>""",
    "order_items": """
        id bigint, order_id bigint, user_id bigint, inventory_item_id bigint, sale_price decimal(18,2), status string,
        created_at timestamp, shipped_date date, delivered_date date, returned_date date""",
    "shop_users": "id bigint, age int, city string, state string, traffic_source string",
    "inventory_items": """
        id bigint, product_id bigint, cost decimal(18,2), product_brand string, product_category string,
        distribution_center_id bigint, distribution_center_name string""",
    "metric_samples": """
        resource_labels string, resource_type string, metric_type string, ts timestamp, value double,
        received_at timestamp""",
    "log_entries": """
        insert_id string, ts timestamp, log_name string,
        resource struct<type: string, labels: struct<project_id: string, instance_id: string, zone: string>>,
        text_payload string, received_at timestamp""",
    "wide_cells": """
        row_key string, target_table string, export_no int, family string, qualifier string, ts timestamp,
        value binary""",
    "bucket_objects": "name string, updated_at timestamp, content binary",
}
# Cap the micro-batch size when processing a backlog, and do not skip files with old modification times.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 256 << 30, "maxFileAge": "36500d"}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the dataset's absolute path. The catalog would resolve a relative path against the database location."""
    base_path = os.fspath(data_dir)
    return f"{base_path if urlparse(base_path).scheme else os.path.abspath(base_path)}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from ``data_dir``, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from ``data_dir`` as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # File streams require a directory or a glob, so use a glob in case the dataset is a single file.
    return reader.parquet(dataset_path(data_dir, "{" + name + "}"))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Convert a DataFrame with inferred types to exactly ``schema``. Missing or incompatible values become null."""
    return df.select(
        *convert_fields(struct("*"), df.schema, StructType.fromDDL(schema))
    )
