from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.metric_series import (
    BUSY_CONDITION,
    BYTES_METRIC,
    POLICY,
    expected_rate_rows,
    expected_transitions,
    random_samples,
    sample,
)
from tests.support import assert_same_rows, at, make_dataset_df, collect_sorted_rows
from weirstone.functions.times import MINUTE
from weirstone.operators.alerts import (
    AlertPolicy,
    Condition,
    Metric,
    evaluate_policy,
    find_sustained_breaches,
    track_incidents,
)

CALLS_METRIC = Metric("server", "calls")
ERRORS_METRIC = Metric("server", "errors")


def make_samples_from_rates(spark, rates_by_series):
    """Build a samples DataFrame with the given rates in consecutive minutes; a rate of None skips that minute."""
    samples = [
        sample(series, 60 * minute, 60.0 * rate, metric)
        for (metric, series), rates in rates_by_series.items()
        for minute, rate in enumerate(rates)
        if rate is not None
    ]
    return make_dataset_df(spark, "metric_samples", samples)


@pytest.mark.parametrize("seed", [1, 2])
def test_rates_and_incidents_match_reference_implementation(spark, seed):
    samples = random_samples(seed)
    samples_df = make_dataset_df(spark, "metric_samples", samples)
    rates = BYTES_METRIC.rates(samples_df).select(
        "resource_labels", BYTES_METRIC.start_of(col("window_no")), "rate"
    )
    assert_same_rows(collect_sorted_rows(rates), expected_rate_rows(samples))

    transitions = expected_transitions(samples)
    assert {transition for _, _, transition in transitions} == {
        "opened",
        "recovered",
        "auto_closed",
    }
    incidents = [
        (*opened[:2], *closed[1:])
        for opened, closed in zip(transitions[::2], transitions[1::2], strict=True)
    ]
    assert (
        collect_sorted_rows(
            track_incidents(samples_df, BUSY_CONDITION, POLICY.auto_close)
        )
        == incidents
    )


def test_breach_ends_at_a_gap_or_when_rate_equals_threshold(spark):
    samples = make_samples_from_rates(
        spark, {(CALLS_METRIC, "a"): [11, 11, None, 11, 12, 16, 10, 11, 11]}
    )
    breaches = find_sustained_breaches(
        CALLS_METRIC.rates(samples), Condition("calls", CALLS_METRIC, 10, 3 * MINUTE)
    )
    assert collect_sorted_rows(breaches) == [("a", at(3), at(6), 3, 16.0, 13.0)]


@pytest.mark.parametrize(
    ("settings", "firing"),
    [
        ({}, [False, True, True, True]),
        ({"combiner": "AND"}, [False, False, True, False]),
        ({"trigger_count": 2}, [False, True, False, False]),
        ({"enabled": False}, [False] * 4),
    ],
)
def test_policy_combines_conditions(spark, settings, firing):
    samples = make_samples_from_rates(
        spark,
        {
            (CALLS_METRIC, "a"): [2, 2, 2, 0],
            (CALLS_METRIC, "b"): [2, 2],
            (ERRORS_METRIC, "a"): [0, 2, 2, 2],
        },
    )
    conditions = tuple(
        Condition(metric.metric_type, metric, 1, 2 * MINUTE)
        for metric in (CALLS_METRIC, ERRORS_METRIC)
    )
    evaluations = collect_sorted_rows(
        evaluate_policy(samples, AlertPolicy(conditions, **settings))
    )
    assert [row[1:3] for row in evaluations] == [(0, 0), (2, 0), (1, 1), (0, 1)]
    assert [row[3] for row in evaluations] == firing


def test_rejects_invalid_policies():
    longer_period_condition = replace(
        BUSY_CONDITION, name="slower", metric=replace(BYTES_METRIC, period=3 * MINUTE)
    )
    for conditions in [
        (),
        (BUSY_CONDITION, BUSY_CONDITION),
        (BUSY_CONDITION, longer_period_condition),
    ]:
        with pytest.raises(ValueError):
            AlertPolicy(conditions)
    with pytest.raises(ValueError):
        AlertPolicy((BUSY_CONDITION,), combiner="XOR")
