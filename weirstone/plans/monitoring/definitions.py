"""Metric and alert policy definitions for the web servers."""

from weirstone.operators.alerts import AlertPolicy, Condition, Metric
from weirstone.operators.log_metrics import LogMetric

# A server's resource type and identifying labels.
SERVER = "gce_instance"
SERVER_LABELS = ("project_id", "instance_id", "zone")

TRAFFIC = Metric(SERVER, "apache/traffic", is_cumulative=True)
REQUESTS = Metric(SERVER, "apache/request_count")
UPTIME = Metric(SERVER, "uptime/check_passed")

# Thresholds are in bytes per second and requests per second, respectively.
HIGH_TRAFFIC = Condition("traffic", TRAFFIC, threshold=3072)
MANY_REQUESTS = Condition("request", REQUESTS, threshold=5)
TRAFFIC_POLICY = AlertPolicy((HIGH_TRAFFIC,))
LOAD_POLICY = AlertPolicy((HIGH_TRAFFIC, MANY_REQUESTS))
FLEET_POLICIES = {
    "either": AlertPolicy(LOAD_POLICY.conditions, trigger_count=2),
    "both": AlertPolicy(LOAD_POLICY.conditions, combiner="AND"),
}
CHANNELS = ("email",)

ACCESS_LOG = "/logs/apache-access"
EXECUTION_TIME = LogMetric(
    SERVER,
    f"projects/shop-prod{ACCESS_LOG}",
    contains="200",
    pattern=r"execution took (\d+)",
)
# Lower bounds of the execution-time histogram buckets, in milliseconds.
EXECUTION_BUCKETS = (0, 10, 25, 50, 100, 250, 500, 1000, 5000)
