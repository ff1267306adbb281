from bisect import bisect_left, bisect_right

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    case_id,
    make_dataset_df,
    collect_sorted_rows,
    run_sql,
)
from weirstone.plans.monitoring import queries, reports, sql
from weirstone.plans.monitoring.definitions import EXECUTION_TIME, HIGH_TRAFFIC
from weirstone.workspace import literal_frame


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.metric_series_catalog, sql.SERIES_CATALOG),
        (queries.traffic_rates, sql.TRAFFIC_RATES),
        (queries.request_rates, sql.REQUEST_RATES),
        (queries.sustained_traffic_breaches, sql.SUSTAINED_BREACHES),
        (queries.alert_policy_evaluation, sql.POLICY_MINUTES),
        (queries.traffic_incidents, sql.TRAFFIC_INCIDENTS),
        (queries.incident_log_context, sql.INCIDENT_LOG_CONTEXT),
        (queries.log_latency_histogram, sql.EXECUTION_TIME_HISTOGRAM),
        (queries.uptime_by_zone, sql.UPTIME_BY_ZONE),
        (queries.traffic_rates_stream, sql.COUNTED_TRAFFIC_RATES),
        (queries.traffic_alert_stream, sql.TRAFFIC_NOTIFICATIONS),
        (queries.alert_policy_stream, sql.FLEET_INCIDENTS),
        (queries.log_latency_metric_stream, sql.EXECUTION_TIME_METRIC),
        (queries.uptime_check_stream, sql.UPTIME_BY_SERVER),
    ],
    ids=case_id,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, large_data_dir
):
    groups = run_sql(sql.SORTED_EXECUTION_TIMES, large_data_dir)
    latencies_by_group = {
        (row["zone"], row["log_date"]): row["times"] for row in groups
    }
    estimates_by_group = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.log_latency_percentiles_approx(spark, large_data_dir)
        )
    }
    assert estimates_by_group.keys() == latencies_by_group.keys()
    for group, (count, *estimates) in estimates_by_group.items():
        latencies = latencies_by_group[group]
        assert count == len(latencies)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in latencies
            lower_rank = bisect_left(latencies, estimate) / count
            upper_rank = bisect_right(latencies, estimate) / count
            assert lower_rank - 0.001 <= quantile <= upper_rank + 0.001


def entry(text, ts=None, instance="7"):
    resource = {
        "type": EXECUTION_TIME.resource_type,
        "labels": {"instance_id": instance},
    }
    return {
        "ts": ts or at(),
        "log_name": EXECUTION_TIME.log_name,
        "resource": resource,
        "text_payload": text,
    }


def test_log_metric_matches_substring_and_extracts_first_value(spark):
    # Synthetic log lines.
    expected_by_text = {
        "500 1200 execution took 7.9 ms": [7],
        "200 execution took -1, execution took 08, execution took 9": [8],
        "200 execution took 9223372036854775808": [None],
        "200 Execution took 5": [None],
        "404 execution took 5": [],
        None: [],
    }
    observations_df = EXECUTION_TIME.observations(
        make_dataset_df(spark, "log_entries", map(entry, expected_by_text))
    )
    assert [row.value for row in observations_df.collect()] == [
        value for values in expected_by_text.values() for value in values
    ]


def test_log_context_spans_breach_start_to_incident_close(spark):
    incidents_df = literal_frame(
        spark,
        [("instance_id=1,instance_id=7", at(5), at(8)), ("zone=a", at(5), at(8))],
        "resource_labels string, opened_at timestamp, closed_at timestamp",
    )
    entries = [
        entry("execution took 1", at(0, -0.001)),
        entry("execution took 10", at(0)),
        entry("no duration", at(6)),
        entry("execution took 30", at(8, -0.001)),
        entry("execution took 99", at(8)),
        entry("execution took 99", at(6), instance=None),
    ]
    context_df = reports.add_log_context(
        incidents_df, make_dataset_df(spark, "log_entries", entries), HIGH_TRAFFIC
    )
    assert [row[3:] for row in collect_sorted_rows(context_df)] == [
        (3, 20.0, 30),
        (0, None, None),
    ]
