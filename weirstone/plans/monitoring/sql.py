"""Independent DuckDB reference queries used by the tests to verify the monitoring queries."""


def _label(key: str) -> str:
    return f"[piece[{len(key) + 2}:] FOR piece IN split(resource_labels, ',') IF starts_with(piece, '{key}=')][-1]"


def _floor_time(seconds: int) -> str:
    return f"to_timestamp(epoch_us(ts) // {seconds * 1_000_000} * {seconds})"


_SERVER = ", ".join(
    f"{_label(key)} AS {key}" for key in ("project_id", "instance_id", "zone")
)
_UTC_DATE = "make_timestamp(epoch_us(ts))::DATE"

_RATES = """
readings AS (
    SELECT metric_type, resource_labels, ts, max(value) AS value
    FROM metric_samples
    WHERE resource_type = 'gce_instance' AND metric_type IN ('apache/traffic', 'apache/request_count')
        AND isfinite(value)
    GROUP BY ALL
),
increases AS (
    SELECT
        *, lag(value) OVER (PARTITION BY metric_type, resource_labels ORDER BY ts) AS previous,
        if(metric_type = 'apache/request_count' OR value < previous, value, value - previous) AS increase
    FROM readings
),
rates AS (
    SELECT
        metric_type, resource_labels, epoch_us(ts) // 60000000 AS minute, count(*) AS sample_count,
        sum(increase) / 60 AS rate, rate > if(metric_type = 'apache/traffic', 3072, 5) AS is_high
    FROM increases WHERE increase IS NOT NULL GROUP BY 1, 2, 3
),
judged AS (
    SELECT
        *, count(*) FILTER (is_high) OVER (
            PARTITION BY metric_type, resource_labels ORDER BY minute RANGE BETWEEN 4 PRECEDING AND CURRENT ROW
        ) = 5 AS is_breaching
    FROM rates
),
traffic AS (FROM judged WHERE metric_type = 'apache/traffic')"""

# Breaching minutes with the same next close time are grouped into one incident.
_INCIDENTS = f"""{_RATES},
closings AS (
    SELECT resource_labels, minute + 1 AS closed, 'recovered' AS close_reason FROM traffic WHERE NOT is_high
    UNION ALL
    SELECT resource_labels, minute + 31, 'auto_closed' FROM traffic
    QUALIFY count(*) OVER (PARTITION BY resource_labels ORDER BY minute RANGE BETWEEN 1 FOLLOWING AND 30 FOLLOWING) = 0
),
incidents AS (
    SELECT
        t.resource_labels, to_timestamp((min(minute) + 1) * 60) AS opened_at, to_timestamp(closed * 60) AS closed_at,
        close_reason
    FROM traffic t ASOF JOIN closings c ON t.resource_labels = c.resource_labels AND t.minute < c.closed
    WHERE is_breaching GROUP BY t.resource_labels, closed, close_reason
)"""

_ENTRIES = """
entries AS (
    SELECT
        *, resource.labels.instance_id AS instance_id, resource.labels.zone AS zone,
        try_cast(regexp_extract(text_payload, 'execution took ([0-9]+)', 1) AS BIGINT) AS value
    FROM log_entries
),
matching AS (
    FROM entries
    WHERE resource.type = 'gce_instance' AND log_name = 'projects/shop-prod/logs/apache-access'
        AND text_payload LIKE '%200%'
)"""

_PROBES = f"""
probes AS (
    SELECT {_SERVER}, ts, value FROM metric_samples
    WHERE resource_type = 'gce_instance' AND metric_type = 'uptime/check_passed' AND value IN (0, 1)
)"""

SERIES_CATALOG = f"""
SELECT
    resource_type, metric_type, project_id, instance_id, zone, count(*) AS sample_count,
    count(*) - count(*) FILTER (isfinite(value)) AS unusable_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(ts) > 120000000) AS late_count,
    count(DISTINCT resource_labels) AS label_texts, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, {_SERVER} FROM metric_samples) GROUP BY 1, 2, 3, 4, 5"""

COUNTED_TRAFFIC_RATES = f"""
WITH {_RATES}
SELECT resource_labels, to_timestamp(minute * 60) AS window_start, sample_count, rate FROM traffic"""

TRAFFIC_RATES = f"SELECT * EXCLUDE (sample_count) FROM ({COUNTED_TRAFFIC_RATES})"

REQUEST_RATES = f"""
WITH {_RATES}
SELECT resource_labels, to_timestamp(minute * 60) AS window_start, sample_count, rate
FROM rates WHERE metric_type = 'apache/request_count'"""

SUSTAINED_BREACHES = f"""
WITH {_RATES},
runs AS (
    SELECT *, minute - row_number() OVER (PARTITION BY resource_labels ORDER BY minute) AS run
    FROM traffic WHERE is_high
)
SELECT
    resource_labels, to_timestamp(min(minute) * 60) AS run_start, to_timestamp(max(minute) * 60 + 60) AS run_end,
    count(*) AS minutes, max(rate) AS peak_rate, avg(rate) AS mean_rate
FROM runs GROUP BY resource_labels, run HAVING count(*) >= 5"""

POLICY_MINUTES = f"""
WITH {_RATES}
SELECT
    to_timestamp(minute * 60) AS window_start,
    count(*) FILTER (is_breaching AND metric_type = 'apache/traffic') AS traffic_series,
    count(*) FILTER (is_breaching AND metric_type = 'apache/request_count') AS request_series,
    bool_or(is_breaching) AS firing
FROM judged GROUP BY minute"""

TRAFFIC_INCIDENTS = f"WITH {_INCIDENTS} FROM incidents"

FLEET_INCIDENTS = f"""
WITH {_RATES},
breaches AS (
    SELECT
        *, count(*) OVER (PARTITION BY minute, metric_type) AS of_kind, count(*) OVER (PARTITION BY minute) AS in_all
    FROM judged WHERE is_breaching
),
openings AS (
    SELECT 'either' AS policy_name, * FROM breaches WHERE of_kind >= 2
    UNION ALL
    SELECT 'both', * FROM breaches WHERE in_all > of_kind
),
closings AS (
    SELECT metric_type, resource_labels, minute + 1 AS closed, 'recovered' AS close_reason FROM judged WHERE NOT is_high
    UNION ALL
    SELECT metric_type, resource_labels, minute + 31, 'auto_closed' FROM judged
    QUALIFY coalesce(lead(minute) OVER (PARTITION BY metric_type, resource_labels ORDER BY minute) > minute + 30, true)
)
SELECT
    policy_name, o.metric_type, o.resource_labels, to_timestamp((min(minute) + 1) * 60) AS opened_at,
    to_timestamp(closed * 60) AS closed_at, close_reason
FROM openings o ASOF JOIN closings c
    ON o.metric_type = c.metric_type AND o.resource_labels = c.resource_labels AND o.minute < c.closed
GROUP BY policy_name, o.metric_type, o.resource_labels, closed, close_reason"""

TRAFFIC_NOTIFICATIONS = f"""
WITH {_INCIDENTS}
SELECT
    resource_labels, unnest([opened_at, closed_at]) AS event_time, unnest(['opened', close_reason]) AS transition,
    'email' AS channel
FROM incidents"""

INCIDENT_LOG_CONTEXT = f"""
WITH {_INCIDENTS}, {_ENTRIES}
SELECT
    resource_labels, opened_at, closed_at, count(ts) AS entry_count, avg(value) AS mean_execution,
    max(value) AS max_execution
FROM (SELECT *, {_label("instance_id")} AS server FROM incidents)
LEFT JOIN entries ON instance_id = server AND log_name LIKE '%/logs/apache-access'
    AND epoch_us(ts) >= epoch_us(opened_at) - 300000000 AND ts < closed_at
GROUP BY 1, 2, 3"""

EXECUTION_TIME_HISTOGRAM = f"""
WITH {_ENTRIES},
buckets AS (
    SELECT low::BIGINT AS bucket_low, lead(low::BIGINT) OVER (ORDER BY low) AS bucket_high
    FROM unnest([0, 10, 25, 50, 100, 250, 500, 1000, 5000]) starts(low)
),
counts AS (
    SELECT zone, {_floor_time(3600)} AS window_start, bucket_low, bucket_high, count(*) AS entry_count
    FROM matching JOIN buckets ON value >= bucket_low AND coalesce(value < bucket_high, true) GROUP BY ALL
)
SELECT *, entry_count / sum(entry_count) OVER (PARTITION BY zone, window_start) AS share FROM counts"""

SORTED_EXECUTION_TIMES = f"""
WITH {_ENTRIES}
SELECT zone, {_UTC_DATE} AS log_date, list(value ORDER BY value) AS times
FROM matching WHERE value IS NOT NULL GROUP BY 1, 2"""

EXECUTION_TIME_METRIC = f"""
WITH {_ENTRIES}
SELECT
    instance_id, {_floor_time(60)} AS window_start, count(*) AS entry_count, count(value) AS value_count,
    sum(value)::DOUBLE AS value_sum, min(value) AS value_min, max(value) AS value_max
FROM matching GROUP BY 1, 2"""

UPTIME_BY_ZONE = f"""
WITH {_PROBES}
SELECT
    project_id, zone, {_UTC_DATE} AS probe_date, count(*) AS probe_count, avg(value) AS availability,
    count(DISTINCT instance_id) AS instance_count, count(DISTINCT instance_id) FILTER (value = 0) AS failing_instances
FROM probes GROUP BY 1, 2, 3"""

UPTIME_BY_SERVER = f"""
WITH {_PROBES}
SELECT
    project_id, instance_id, zone, {_floor_time(600)} AS window_start, count(*) AS probe_count,
    sum(value)::BIGINT AS passed_count, avg(value) AS availability
FROM probes GROUP BY 1, 2, 3, 4"""
