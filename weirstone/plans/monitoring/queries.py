"""Monitoring jobs that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirstone.functions.times import HOUR, floor_time, utc_date
from weirstone.operators import alerts, log_metrics
from weirstone.operators.alerts import SERIES_KEY, Metric
from weirstone.plans.monitoring import definitions, reports, streams
from weirstone.plans.monitoring.definitions import (
    EXECUTION_TIME,
    HIGH_TRAFFIC,
    TRAFFIC,
    TRAFFIC_POLICY,
)
from weirstone.sources.catalog import publish_table
from weirstone.sources.datasets import read_dataset, stream_dataset
from weirstone.streaming.alerts import maintain_outbox
from weirstone.streaming.incidents import maintain_incidents
from weirstone.streaming.rates import maintain_rates
from weirstone.workspace import scratch_database


def metric_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the metrics each server reports, with counts of invalid and late samples."""
    return reports.catalog_series(_read_samples(spark, data_dir))


def traffic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes per second for each server and minute, handling counter resets."""
    return _rates(spark, data_dir, TRAFFIC).drop("sample_count")


def request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second for each server and minute."""
    return _rates(spark, data_dir, definitions.REQUESTS)


def sustained_traffic_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of five or more minutes in which a server's traffic stayed above the threshold."""
    breaches = alerts.find_sustained_breaches(
        TRAFFIC.rates(_read_samples(spark, data_dir)), HIGH_TRAFFIC
    )
    return breaches.withColumnRenamed("windows", "minutes")


def alert_policy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which the traffic-or-requests policy would have fired, and for how many servers."""
    return alerts.evaluate_policy(
        _read_samples(spark, data_dir), definitions.LOAD_POLICY
    )


def traffic_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of traffic incidents from the stored samples."""
    table = _scratch_table_name(spark, "traffic_incidents")
    publish_table(_incidents(spark, data_dir), table)
    return spark.table(table)


def incident_log_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traffic incident with the server's access log volume and execution times."""
    incidents = _incidents(spark, data_dir).drop("close_reason")
    return reports.add_log_context(
        incidents, read_dataset(spark, data_dir, "log_entries"), HIGH_TRAFFIC
    )


def log_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of execution times per zone and hour."""
    latencies = _read_execution_times(spark, data_dir).withColumn(
        "window_start", floor_time(col("ts"), HOUR)
    )
    return log_metrics.compute_histogram(
        latencies, ["zone", "window_start"], definitions.EXECUTION_BUCKETS
    )


def log_latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 execution times per zone and day using sketches."""
    latencies = _read_execution_times(spark, data_dir).withColumn(
        "log_date", utc_date(col("ts"))
    )
    return log_metrics.estimate_percentiles(
        latencies, ["zone", "log_date"], [50, 95, 99]
    )


def uptime_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily availability per project and zone."""
    return reports.compute_daily_uptime(
        reports.select_probes(_read_samples(spark, data_dir))
    )


def traffic_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all samples and return the traffic rate table."""
    table = _scratch_table_name(spark, "traffic_rates")
    maintain_rates(
        stream_dataset(spark, data_dir, "metric_samples"), TRAFFIC, table
    ).awaitTermination()
    return spark.table(table).drop("window_no")


def traffic_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all samples and return the traffic policy's notification outbox."""
    table = _scratch_table_name(spark, "outbox")
    samples = stream_dataset(spark, data_dir, "metric_samples")
    maintain_outbox(
        samples, TRAFFIC_POLICY, definitions.CHANNELS, table
    ).awaitTermination()
    return spark.table(table).drop("condition")


def alert_policy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all samples and return incidents for the policies that require multiple servers or both conditions."""
    table = _scratch_table_name(spark, "incidents")
    samples = stream_dataset(spark, data_dir, "metric_samples")
    maintain_incidents(samples, definitions.FLEET_POLICIES, table).awaitTermination()
    return spark.table(table).drop("condition")


def log_latency_metric_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log entries and return execution times per server and minute."""
    table = _scratch_table_name(spark, "execution_times")
    entries = stream_dataset(spark, data_dir, "log_entries")
    streams.maintain_log_metric(entries, EXECUTION_TIME, table).awaitTermination()
    return spark.table(table)


def uptime_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all probe results and return availability per server and ten-minute window."""
    table = _scratch_table_name(spark, "availability")
    streams.maintain_availability(
        stream_dataset(spark, data_dir, "metric_samples"), table
    ).awaitTermination()
    return spark.table(table)


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "metric_samples")


def _rates(spark: SparkSession, data_dir: str, metric: Metric) -> DataFrame:
    start = metric.start_of(col("window_no")).alias("window_start")
    return metric.rates(_read_samples(spark, data_dir)).select(
        SERIES_KEY, start, "sample_count", "rate"
    )


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.track_incidents(
        _read_samples(spark, data_dir), HIGH_TRAFFIC, TRAFFIC_POLICY.auto_close
    )


def _read_execution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return EXECUTION_TIME.observations(read_dataset(spark, data_dir, "log_entries"))


def _scratch_table_name(spark: SparkSession, name: str) -> str:
    return f"{scratch_database(spark, 'monitoring')}.{name}"
