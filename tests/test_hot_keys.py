"""Test jobs on skewed tables where one key holds a third of the rows, with broadcast joins disabled as at scale."""

import pytest
from pyspark.sql.functions import col, when, xxhash64

from tests.support import assert_matches_sql, case_id, configured, get_physical_plan
from weirstone.plans.enrichment import queries as enrichment
from weirstone.plans.enrichment.translation import translate
from weirstone.plans.monitoring import queries as monitoring
from weirstone.plans.monitoring import sql as monitoring_sql
from weirstone.plans.shop import queries as shop
from weirstone.plans.shop import sql as shop_sql
from weirstone.plans.soccer import queries as soccer
from weirstone.plans.soccer import sql as soccer_sql
from weirstone.plans.tables import queries as tables
from weirstone.plans.tables import sql as tables_sql
from weirstone.plans.visitors import queries as visitors
from weirstone.plans.visitors import sql as visitors_sql
from weirstone.sources.datasets import SCHEMAS, dataset_path, read_dataset

HOT_KEY_VALUES = {
    "match_events": {"match_id": 1, "player_id": 1},
    "web_sessions": {"full_visitor_id": "1", "visit_id": 1},
    "order_items": {"order_id": 1, "user_id": 1, "inventory_item_id": 1},
    "metric_samples": {"resource_labels": "instance_id=1"},
    "wide_cells": {"row_key": "guest"},
}
# AQE skewed partition thresholds, scaled down to the size of the test tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def hot_dir(spark, data_root, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("hot"))
    for name in SCHEMAS:
        df = read_dataset(spark, str(data_root / "sf0.01"), name)
        is_hot = xxhash64(*df.columns) % 3 == 0
        skewed = {
            key: when(is_hot, value).otherwise(col(key))
            for key, value in HOT_KEY_VALUES.get(name, {}).items()
        }
        df.withColumns(skewed).repartition(4).write.parquet(
            dataset_path(output_dir, name)
        )
    return output_dir


@pytest.fixture(autouse=True)
def full_scale(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (soccer.shot_features, soccer_sql.SHOT_FEATURES),
        (visitors.visitor_features, visitors_sql.VISITOR_FEATURES),
        (visitors.session_features, visitors_sql.SESSION_FEATURES),
        (shop.order_item_view, shop_sql.ORDER_ITEM_VIEW),
        (shop.user_details_fanout_totals, shop_sql.BUYER_TOTALS),
        (shop.same_order_fanout_totals, shop_sql.BASKET_TOTALS),
        (tables.primary_key_violations, tables_sql.DUPLICATE_KEYS),
    ],
    ids=case_id,
)
def test_skewed_join_key_is_split_across_tasks(spark, hot_dir, query, statement):
    result = query(spark, hot_dir)
    assert_matches_sql(result, statement, hot_dir)
    assert "skew=true" in get_physical_plan(
        result
    ) and "Broadcast" not in get_physical_plan(result)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (soccer.penalty_success, soccer_sql.PENALTY_SUCCESS),
        (shop.explore_to_many_dimension, shop_sql.SALES_BY_BASKET_CATEGORY),
        (shop.explore_join_audit, shop_sql.JOIN_AUDIT),
        (monitoring.traffic_rates, monitoring_sql.TRAFFIC_RATES),
        (monitoring.incident_log_context, monitoring_sql.INCIDENT_LOG_CONTEXT),
        (tables.wide_latest_view, tables_sql.LATEST_SESSION_ROWS),
    ],
    ids=case_id,
)
def test_skewed_grouping_key_produces_correct_results(spark, hot_dir, query, statement):
    assert_matches_sql(query(spark, hot_dir), statement, hot_dir)


def test_translate_uses_skew_join_for_heavily_duplicated_text(spark):
    texts_df = spark.range(0, 9000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )
    translated_df = translate(texts_df, "text", "en", enrichment.TRANSLATOR)
    assert (
        sum(
            row.translated_text == f"[en] {row.text}" for row in translated_df.collect()
        )
        == 9000
    )
    assert "skew=true" in get_physical_plan(translated_df)
