import random
from dataclasses import replace

import pytest

from tests.metric_series import (
    BUSY_CONDITION,
    BYTES_METRIC,
    POLICY,
    expected_rate_rows,
    expected_transitions,
    random_samples,
    sample,
)
from tests.support import (
    assert_same_rows,
    at,
    configured,
    crash_after_writing,
    make_dataset_df,
    deliver,
    logged_events,
    collect_sorted_rows,
    count_rows_read,
)
from weirstone.functions.times import MINUTE
from weirstone.operators.alerts import Condition, Metric
from weirstone.streaming.alerts import get_due_notifications, maintain_outbox
from weirstone.streaming.deliveries import DeliveryLog
from weirstone.streaming.incidents import (
    INCIDENT_COLUMNS,
    IncidentTable,
    maintain_incidents,
)
from weirstone.streaming.rates import maintain_rates

TRANSITION_COLUMNS = ("resource_labels", "event_time", "transition")


@pytest.fixture
def arrive(spark, tmp_path):
    return lambda samples: deliver(
        make_dataset_df(spark, "metric_samples", samples), tmp_path, "metric_samples"
    )


def make_batches_with_late_data(samples, batch_count):
    """Split samples into batches where most arrive on time and some arrive hours late."""
    rng = random.Random(0)
    samples_by_arrival = sorted(
        samples,
        key=lambda record: record["ts"]
        + rng.choices([0, 10, 400], [85, 10, 5])[0] * MINUTE,
    )
    batch_size = -(-len(samples_by_arrival) // batch_count)
    return [
        samples_by_arrival[start : start + batch_size]
        for start in range(0, len(samples_by_arrival), batch_size)
    ]


def busy(minutes, series="a"):
    return [sample(series, 60 * minute, 1000.0 * minute) for minute in minutes]


def test_outbox_is_correct_after_each_batch_with_late_data_and_crashes(
    spark, database, arrive
):
    table, ingested_samples = f"{database}.outbox", []
    crash_points = [
        "outbox_parts",
        "_readings_parts",
        "_rates_parts",
        "_span_ends_parts",
        "outbox_parts",
    ]
    for batch, crash_point in zip(
        make_batches_with_late_data(random_samples(3), 5), crash_points, strict=True
    ):
        stream = arrive(batch)
        with crash_after_writing(crash_point):
            maintain_outbox(
                stream, POLICY, ["email", "pager"], table
            ).awaitTermination()
        maintain_outbox(stream, POLICY, ["email", "pager"], table).awaitTermination()

        ingested_samples += batch
        rates = collect_sorted_rows(
            spark.table(f"{table}_busy_rates"),
            "resource_labels",
            "window_start",
            "rate",
        )
        assert_same_rows(rates, expected_rate_rows(ingested_samples))
        expected_notifications = [
            (*transition, channel)
            for transition in expected_transitions(ingested_samples)
            for channel in ("email", "pager")
        ]
        assert (
            collect_sorted_rows(spark.table(table), *TRANSITION_COLUMNS, "channel")
            == expected_notifications
        )


def test_open_incident_survives_restart_and_auto_close_is_not_due_early(
    spark, database, arrive
):
    table = f"{database}.outbox"
    maintain_outbox(
        arrive(busy(range(57, 62))), POLICY, ["email"], table
    ).awaitTermination()
    assert collect_sorted_rows(spark.table(table), *TRANSITION_COLUMNS) == [
        ("a", at(61), "opened"),
        ("a", at(68), "auto_closed"),
    ]
    assert collect_sorted_rows(
        get_due_notifications(spark.table(table), now=at(64)), "transition"
    ) == [("opened",)]

    maintain_outbox(
        arrive([sample("a", 60 * 66, 61_000.0)]), POLICY, ["email"], table
    ).awaitTermination()
    assert collect_sorted_rows(spark.table(table), *TRANSITION_COLUMNS) == [
        ("a", at(61), "opened"),
        ("a", at(67), "recovered"),
    ]


def test_disabled_policy_emits_no_notifications(spark, database, arrive):
    disabled_policy = replace(POLICY, enabled=False)
    maintain_outbox(
        arrive(busy(range(9))), disabled_policy, ["email"], f"{database}.outbox"
    ).awaitTermination()
    assert spark.table(f"{database}.outbox").isEmpty()


def test_enabling_policy_does_not_backfill_open_notification(spark, database, arrive):
    table = f"{database}.outbox"
    maintain_outbox(
        arrive(busy(range(9))), replace(POLICY, enabled=False), ["email"], table
    ).awaitTermination()
    maintain_outbox(
        arrive([sample("a", 60 * 9, 8000.0)]), POLICY, ["email"], table
    ).awaitTermination()
    assert collect_sorted_rows(spark.table(table), *TRANSITION_COLUMNS) == [
        ("a", at(10), "recovered")
    ]


def test_incidents_are_tracked_per_condition(spark, database, arrive):
    table = f"{database}.outbox"
    calls_metric = Metric("server", "calls")
    policy = replace(
        POLICY,
        conditions=(
            *POLICY.conditions,
            Condition("called", calls_metric, 1, 2 * MINUTE),
        ),
    )
    for minutes in (range(56, 60), range(60, 61)):
        samples = busy(minutes) + [
            sample("a", 60 * minute, 120.0, calls_metric)
            for minute in minutes
            if minute >= 59
        ]
        maintain_outbox(arrive(samples), policy, ["email"], table).awaitTermination()
    opened_df = spark.table(table).filter("transition = 'opened'")
    assert collect_sorted_rows(opened_df, "condition", "event_time") == [
        ("busy", at(60)),
        ("called", at(61)),
    ]


def test_disabling_policy_cancels_scheduled_close_notification(spark, database, arrive):
    table = f"{database}.outbox"
    stream = arrive(busy(range(9)))
    maintain_outbox(stream, POLICY, ["email"], table).awaitTermination()
    maintain_outbox(
        stream, replace(POLICY, enabled=False), ["email"], table
    ).awaitTermination()
    assert collect_sorted_rows(
        get_due_notifications(spark.table(table), now=at(999)), *TRANSITION_COLUMNS
    ) == [("a", at(4), "opened")]


def test_late_series_reaching_trigger_count_opens_incidents_for_both_series(
    spark, database, arrive
):
    table = f"{database}.outbox"
    policy = replace(POLICY, trigger_count=2)
    maintain_outbox(
        arrive(busy(range(50, 70))), policy, ["email"], table
    ).awaitTermination()
    assert spark.table(table).isEmpty()
    maintain_outbox(
        arrive(busy(range(61, 66), "b")), policy, ["email"], table
    ).awaitTermination()
    assert collect_sorted_rows(
        spark.table(table).filter("transition = 'opened'"), *TRANSITION_COLUMNS[:2]
    ) == [("a", at(65)), ("b", at(65))]


def test_incidents_are_unaffected_by_batching_late_data_and_crashes(
    spark, database, arrive
):
    calls_metric = replace(BYTES_METRIC, metric_type="calls")
    conditions = (
        BUSY_CONDITION,
        replace(BUSY_CONDITION, name="called", metric=calls_metric),
    )
    policies = {
        "both": replace(POLICY, conditions=conditions, combiner="AND", trigger_count=2),
        "plain": POLICY,
    }
    byte_samples = random_samples(1, length=120)
    samples = byte_samples + [
        record | {"metric_type": "calls"} for record in random_samples(2, length=120)
    ]
    first_batch, second_batch, third_batch = make_batches_with_late_data(samples, 3)
    maintain_incidents(
        arrive(first_batch), policies, f"{database}.incidents"
    ).awaitTermination()
    with crash_after_writing("called_rates_parts"):
        maintain_incidents(
            arrive(second_batch), policies, f"{database}.incidents"
        ).awaitTermination()
    maintain_incidents(
        arrive(third_batch), policies, f"{database}.incidents"
    ).awaitTermination()

    single_batch_table = IncidentTable(spark, f"{database}.at_once", policies["both"])
    single_batch_table.update(make_dataset_df(spark, "metric_samples", samples))
    incidents_df = spark.table(f"{database}.incidents")
    assert (
        collect_sorted_rows(
            incidents_df.filter("policy_name = 'both'").drop("policy_name")
        )
        == collect_sorted_rows(single_batch_table.read())
        != []
    )
    plain_policy_rows = collect_sorted_rows(
        incidents_df.filter("policy_name = 'plain'"),
        "resource_labels",
        *INCIDENT_COLUMNS,
    )
    transitions = [
        transition
        for series, opened_at, *close_fields in plain_policy_rows
        for transition in [(series, opened_at, "opened"), (series, *close_fields)]
    ]
    assert transitions == expected_transitions(byte_samples)


def test_disabled_policy_opens_no_incidents_but_allows_existing_ones_to_close(
    spark, database
):
    table = f"{database}.incidents"
    recovery_sample = sample("a", 60 * 9, 8000.0)
    IncidentTable(spark, table, POLICY).update(
        make_dataset_df(spark, "metric_samples", busy(range(9)))
    )
    disabled_policy_table = IncidentTable(spark, table, replace(POLICY, enabled=False))
    disabled_policy_table.update(
        make_dataset_df(
            spark, "metric_samples", [recovery_sample, *busy(range(9), "b")]
        )
    )
    assert collect_sorted_rows(
        disabled_policy_table.read(), "resource_labels", *INCIDENT_COLUMNS
    ) == [("a", at(4), at(10), "recovered")]


def test_delivery_log_emits_each_incident_once_then_only_changes(spark, database):
    log = DeliveryLog(spark, f"{database}.log")

    def run_delivery(samples, minute, policy=POLICY):
        log.deliver(
            make_dataset_df(spark, "metric_samples", samples),
            at(minute),
            policy,
            ["email", "pager"],
        )

    with crash_after_writing("log_runs"):
        run_delivery(busy(range(57, 62)) + busy(range(58, 62), "b"), 500)
    for _ in range(2):
        log.announce(at(63), POLICY, ["email", "pager"])
    # One late sample shifts the open time of "a". Another cancels the counter increase in the first minute of "b".
    run_delivery(
        [
            *busy([56]),
            sample("b", 60 * 58 + 30, 58_999.0),
            sample("b", 60 * 58, 58_999.0),
        ],
        64,
    )
    log.announce(at(99), replace(POLICY, enabled=False), ["email"])
    assert log.read().count() == 8
    log.announce(at(99), POLICY, ["email"])

    email_df = log.read().filter("channel = 'email'")
    emails = collect_sorted_rows(
        email_df,
        "resource_labels",
        "run_no",
        "action",
        *INCIDENT_COLUMNS,
        "incident_id",
    )
    assert [email[:-1] for email in emails] == [
        ("a", 1, "new", at(61), None, None),
        ("a", 2, "corrected", at(60), None, None),
        ("a", 3, "closed", at(60), at(68), "auto_closed"),
        ("b", 1, "new", at(62), None, None),
        ("b", 2, "withdrawn", at(62), None, None),
    ]
    assert (
        len({(email[0], email[-1]) for email in emails})
        == len({email[-1] for email in emails})
        == 2
    )


def test_rows_read_per_batch_do_not_grow_with_history(spark, database, tmp_path):
    def run_batch(name, minutes):
        # Eight servers that are busy for ten minutes of every twenty.
        samples = [
            sample(server, 60 * n, 1e3 * (n // 20 * 10 + min(n % 20, 10)))
            for n in minutes
            for server in "abcdefgh"
        ]
        stream = deliver(
            make_dataset_df(spark, "metric_samples", samples),
            tmp_path / name,
            "metric_samples",
        )
        maintain_outbox(
            stream, POLICY, ["email"], f"{database}.{name}"
        ).awaitTermination()

    def count_rows_read_by_next_batch(history_hours):
        run_batch(f"after_{history_hours}", range(60 * history_hours))
        with logged_events(spark) as events:
            run_batch(
                f"after_{history_hours}",
                range(60 * history_hours, 60 * history_hours + 60),
            )
        return count_rows_read(events)

    # Use 100-row files to simulate the row groups of a production-sized table.
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        assert count_rows_read_by_next_batch(9) < 1.1 * count_rows_read_by_next_batch(3)


@pytest.mark.parametrize(
    ("is_cumulative", "expected"),
    [
        (True, [(at(300), 1.0), (at(900), 9.0)]),
        (False, [(at(0), 1.0), (at(300), 2.0), (at(900), 11.0)]),
    ],
)
def test_late_sample_between_distant_samples_updates_rates(
    spark, database, arrive, is_cumulative, expected
):
    table = f"{database}.rates"
    metric = replace(BYTES_METRIC, is_cumulative=is_cumulative)
    batches = [
        [sample("a", 0, 60.0), sample("a", 54_000, 660.0)],
        [sample("a", 1, None)],
        [sample("a", 18_000, 120.0)],
    ]
    for batch in batches:
        maintain_rates(arrive(batch), metric, table).awaitTermination()
    assert collect_sorted_rows(spark.table(table), "window_start", "rate") == expected
