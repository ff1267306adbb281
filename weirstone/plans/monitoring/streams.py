"""Streaming log metric and availability aggregates. Rows count towards their event-time window regardless of lateness."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from weirstone.functions.times import MINUTE, floor_time
from weirstone.operators.log_metrics import LogMetric
from weirstone.plans.monitoring.definitions import SERVER_LABELS
from weirstone.plans.monitoring.reports import select_probes, count_probes
from weirstone.sources.merge_table import MergeRule
from weirstone.streaming.runner import merge_stream

_LOG_METRIC_MERGE_RULE = MergeRule(
    keys=("instance_id", "window_start"),
    merges={
        "entry_count": "sum",
        "value_count": "sum",
        "value_sum": "sum",
        "value_min": "min",
        "value_max": "max",
    },
)
_AVAILABILITY_MERGE_RULE = MergeRule(
    keys=(*SERVER_LABELS, "window_start"),
    merges={"probe_count": "sum", "passed_count": "sum"},
    published="SELECT *, passed_count / probe_count AS availability FROM merged",
)


def maintain_log_metric(
    entries: DataFrame,
    metric: LogMetric,
    table: str,
    period: timedelta = MINUTE,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Upsert the matching entry count and the count, sum, min and max of their values per server and window."""
    value = col("value")
    updates = metric.observations(entries).select(
        "instance_id",
        floor_time(col("ts"), period).alias("window_start"),
        lit(1).cast("long").alias("entry_count"),
        value.isNotNull().cast("long").alias("value_count"),
        value.cast("double").alias("value_sum"),
        value.alias("value_min"),
        value.alias("value_max"),
    )
    return merge_stream(updates, table, _LOG_METRIC_MERGE_RULE, every=trigger_interval)


def maintain_availability(
    samples: DataFrame,
    table: str,
    period: timedelta = 10 * MINUTE,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Upsert the total and passed uptime probe counts per server and window."""
    window_start = floor_time(col("ts"), period).alias("window_start")
    return merge_stream(
        select_probes(samples),
        table,
        _AVAILABILITY_MERGE_RULE,
        prepare=lambda probes: count_probes(probes, window_start),
        every=trigger_interval,
    )
