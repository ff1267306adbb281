"""Reports on recorded metric series, availability, and server logs during incidents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from weirstone.functions.numbers import is_finite
from weirstone.functions.text import extract_label_value
from weirstone.functions.times import MINUTE, utc_date, window_index
from weirstone.operators.alerts import SERIES_KEY, Condition
from weirstone.operators.joins import join_summary
from weirstone.plans.monitoring.definitions import (
    ACCESS_LOG,
    EXECUTION_TIME,
    SERVER_LABELS,
    UPTIME,
)


def with_server_labels(df: DataFrame) -> DataFrame:
    """Add the server's labels as columns. Parsing is expensive, so aggregate by series key first."""
    return df.withColumns(
        {label: extract_label_value(col(SERIES_KEY), label) for label in SERVER_LABELS}
    )


def catalog_series(
    samples: DataFrame, late_threshold: timedelta = 2 * MINUTE
) -> DataFrame:
    """Compute the time range and the total, invalid and late sample counts per metric and server."""
    metric_cols = ["resource_type", "metric_type"]
    count_aggs = {
        "sample_count": count("*"),
        "unusable_count": count_if(~is_finite(col("value"))),
        "late_count": count_if(col("received_at") > col("ts") + lit(late_threshold)),
    }
    series_stats = samples.groupBy(*metric_cols, SERIES_KEY).agg(
        *[expr.alias(name) for name, expr in count_aggs.items()],
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )
    return (
        with_server_labels(series_stats)
        .groupBy(*metric_cols, *SERVER_LABELS)
        .agg(
            *[F.sum(name).alias(name) for name in count_aggs],
            count("*").alias("label_texts"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )


def select_probes(samples: DataFrame) -> DataFrame:
    """Select the uptime probes with a valid result: 1 (passed) or 0 (failed)."""
    probes = samples.filter(UPTIME.selects() & col("value").isin(0, 1))
    return probes.select(SERIES_KEY, "ts", (col("value") == 1).alias("passed"))


def count_probes(probes: DataFrame, period: Column) -> DataFrame:
    """Compute ``probe_count`` and ``passed_count`` per series key and period, and add the server's labels."""
    grouped = probes.groupBy(SERIES_KEY, period)
    return with_server_labels(
        grouped.agg(
            count("*").alias("probe_count"), count_if("passed").alias("passed_count")
        )
    )


def compute_daily_uptime(probes: DataFrame) -> DataFrame:
    """Compute the pass rate and the counts of servers probed and with any failure, per project, zone and day."""
    server_counts = (
        count_probes(probes, utc_date(col("ts")).alias("probe_date"))
        .groupBy(*SERVER_LABELS, "probe_date")
        .agg(
            F.sum("probe_count").alias("probes"), F.sum("passed_count").alias("passed")
        )
    )
    return server_counts.groupBy("project_id", "zone", "probe_date").agg(
        F.sum("probes").alias("probe_count"),
        (F.sum("passed") / F.sum("probes")).alias("availability"),
        count("instance_id").alias("instance_count"),
        count_if(isnotnull("instance_id") & (col("passed") < col("probes"))).alias(
            "failing_instances"
        ),
    )


def add_log_context(
    incidents: DataFrame, log_entries: DataFrame, condition: Condition
) -> DataFrame:
    """Add the server's access log volume and execution times, from the start of the breach until the incident closes.

    Incidents begin and end on window boundaries, so the log is pre-aggregated per server and window and equi-joined
    to each incident's windows. A range join would pair every log entry of a server with all of its incidents.
    """
    period = condition.metric.period
    keys = ["instance_id", "window_no"]
    execution_time = EXECUTION_TIME.value()
    log_stats = (
        log_entries.filter(
            col("log_name").endswith(ACCESS_LOG)
            & isnotnull("resource.labels.instance_id")
        )
        .groupBy(
            col("resource.labels.instance_id").alias(keys[0]),
            window_index(col("ts"), period).alias(keys[1]),
        )
        .agg(
            count("*").alias("entries"),
            count(execution_time).alias("values"),
            F.sum(execution_time.cast("double")).alias("total"),
            F.max(execution_time).alias("highest"),
        )
    )
    first_window = window_index(col("opened_at"), period) - condition.windows
    last_window = window_index(col("closed_at"), period) - 1
    incident_windows = incidents.select(
        "*",
        extract_label_value(col(SERIES_KEY), "instance_id").alias(keys[0]),
        explode(sequence(first_window, last_window)).alias(keys[1]),
    )
    return (
        join_summary(incident_windows, log_stats, keys)
        .groupBy(incidents.columns)
        .agg(
            zeroifnull(F.sum("entries")).alias("entry_count"),
            try_divide(F.sum("total"), F.sum("values")).alias("mean_execution"),
            F.max("highest").alias("max_execution"),
        )
    )
