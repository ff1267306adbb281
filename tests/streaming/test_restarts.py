"""Restart tests: each stream reads its input in three random batches and crashes once between write and commit."""

import pytest
from pyspark.sql.functions import col, floor, rand

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_after_writing,
    deliver,
    collect_sorted_rows,
    run_sql,
)
from weirstone.functions.times import MINUTE
from weirstone.operators.encoding import Encoding
from weirstone.operators.logistic import LogisticModel
from weirstone.plans.monitoring import sql as monitoring_sql
from weirstone.plans.monitoring.definitions import EXECUTION_TIME
from weirstone.plans.monitoring.streams import (
    maintain_availability,
    maintain_log_metric,
)
from weirstone.plans.shop import sql as shop_sql
from weirstone.plans.shop.streams import maintain_order_revenue
from weirstone.plans.soccer import sql as soccer_sql
from weirstone.plans.soccer.streams import (
    maintain_expected_goals,
    maintain_penalty_ranking,
)
from weirstone.plans.tables import sql as tables_sql
from weirstone.plans.tables.specs import COLUMN_FAMILIES
from weirstone.plans.tables.wide_imports import maintain_current_cells
from weirstone.plans.visitors import sql as visitors_sql
from weirstone.plans.visitors.streams import maintain_visitor_labels
from weirstone.sources.datasets import read_dataset, stream_dataset


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def table(database):
    return f"{database}.result"


@pytest.fixture
def replay(spark, data_dir, tmp_path):
    def replay_dataset(dataset_name, start_query, crash_point="result_parts"):
        source_df = read_dataset(spark, data_dir, dataset_name).withColumn(
            "instalment", floor(rand(7) * 3)
        )
        for batch_index in range(3):
            stream = deliver(
                source_df.filter(col("instalment") == batch_index).drop("instalment"),
                tmp_path,
                dataset_name,
            )
            if batch_index == 1:
                with crash_after_writing(crash_point):
                    start_query(stream).awaitTermination()
            start_query(stream).awaitTermination()

    return replay_dataset


@pytest.mark.parametrize("crash_point", ["result_parts", "counted_parts"])
def test_penalty_ranking(spark, data_dir, table, replay, tmp_path, crash_point):
    players_df = read_dataset(spark, data_dir, "soccer_players")
    replay(
        "match_events",
        lambda events_df: maintain_penalty_ranking(events_df, players_df, table),
        crash_point,
    )
    redelivered_df = deliver(
        read_dataset(spark, data_dir, "match_events"), tmp_path, "match_events"
    )
    maintain_penalty_ranking(redelivered_df, players_df, table).awaitTermination()
    assert_matches_sql(
        spark.table(table), soccer_sql.PENALTY_SUCCESS_OF_DISTINCT_EVENTS, data_dir
    )


def test_expected_goals(spark, data_dir, table, replay):
    LogisticModel("is_goal", Encoding(()), intercept=0.0, weights=()).save(
        spark, f"{table}_model"
    )
    replay(
        "match_events",
        lambda events_df: maintain_expected_goals(events_df, f"{table}_model", table),
    )
    select_list = "match_id, team_id, count(*) AS num_shots, count(*) FILTER (is_goal) AS num_goals"
    expected_sql = f"SELECT {select_list}, count(*) / 2 AS expected_goals FROM ({soccer_sql.SHOTS_WITH_CONTEXT}) GROUP BY 1, 2"
    assert_matches_sql(spark.table(table), expected_sql, data_dir)


def test_visitor_labels(spark, data_dir, table, replay):
    replay(
        "web_sessions", lambda sessions_df: maintain_visitor_labels(sessions_df, table)
    )
    assert_matches_sql(spark.table(table), visitors_sql.VISITOR_LABELS, data_dir)


def test_order_revenue(spark, data_dir, table, replay):
    users_df = read_dataset(spark, data_dir, "shop_users")
    replay(
        "order_items",
        lambda items_df: maintain_order_revenue(items_df, users_df, table),
    )
    assert_matches_sql(spark.table(table), shop_sql.MERGED_REVENUE_PER_ORDER, data_dir)
    assert dict(spark.table(table).dtypes)["total_revenue"] == "decimal(28,2)"


def test_log_metric(spark, data_dir, table, replay):
    replay(
        "log_entries",
        lambda entries_df: maintain_log_metric(entries_df, EXECUTION_TIME, table),
    )
    assert_matches_sql(
        spark.table(table), monitoring_sql.EXECUTION_TIME_METRIC, data_dir
    )


def test_availability(spark, data_dir, table, replay):
    replay(
        "metric_samples", lambda samples_df: maintain_availability(samples_df, table)
    )
    assert_matches_sql(spark.table(table), monitoring_sql.UPTIME_BY_SERVER, data_dir)


def test_current_cells(spark, data_dir, database, replay):
    replay(
        "wide_cells",
        lambda cells_df: maintain_current_cells(cells_df, database, COLUMN_FAMILIES),
        "SessionHistory_parts",
    )
    stored_rows = [
        (name, *row)
        for name in COLUMN_FAMILIES
        for row in collect_sorted_rows(spark.table(f"{database}.{name}"))
    ]
    assert_same_rows(
        stored_rows,
        [tuple(row.values()) for row in run_sql(tables_sql.CURRENT_CELLS, data_dir)],
    )
    cells = run_sql("FROM wide_cells", data_dir)
    expected_rejects = [
        tuple(row.values())
        for row in cells
        if row["family"] not in COLUMN_FAMILIES.get(row["target_table"], ())
    ]
    assert_same_rows(
        collect_sorted_rows(spark.table(f"{database}.cell_rejects"), *cells[0]),
        expected_rejects,
    )


def test_stream_with_trigger_interval_stays_active(spark, data_dir, table):
    query = maintain_visitor_labels(
        stream_dataset(spark, data_dir, "web_sessions"), table, every=MINUTE / 120
    )
    try:
        query.processAllAvailable()
        assert query.isActive and not spark.table(table).isEmpty()
    finally:
        query.stop()
