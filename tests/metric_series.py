"""Random metric series and sequential reference implementations of rate and incident calculations."""

import math
import random
from collections import defaultdict

from tests.support import START, at
from weirstone.functions.times import MINUTE
from weirstone.operators.alerts import AlertPolicy, Condition, Metric

BYTES_METRIC = Metric("server", "bytes", is_cumulative=True)
BUSY_CONDITION = Condition("busy", BYTES_METRIC, threshold=10, duration=3 * MINUTE)
POLICY = AlertPolicy((BUSY_CONDITION,), auto_close=6 * MINUTE)


def sample(
    series: str, seconds: float, value: float | None, metric: Metric = BYTES_METRIC
) -> dict:
    type_fields = {
        "resource_type": metric.resource_type,
        "metric_type": metric.metric_type,
    }
    return {
        "resource_labels": series,
        "ts": at(0, seconds),
        "value": value,
        **type_fields,
    }


def random_samples(seed: int, series_count: int = 12, length: int = 200) -> list[dict]:
    """Generate counters with resets, duplicates, invalid values, rates exactly at the threshold, and varied gaps."""
    rng, samples = random.Random(seed), []
    for series_id in range(series_count):
        seconds, total, step = rng.randrange(3600), 0.0, 900
        for _ in range(length):
            seconds += rng.choices([30, 60, 120, 360, 420, 9000], [50, 30, 5, 3, 3, 1])[
                0
            ]
            step = rng.choice([0, 300, 600, 900, 900]) if rng.random() < 0.15 else step
            total = float(step) if rng.random() < 0.03 else total + step
            extras = rng.choices(
                [[], [total], [total - 1], [None], [math.nan], [math.inf]],
                [40, 1, 1, 1, 1, 1],
            )[0]
            samples += [
                sample(f"id={series_id}", seconds, value) for value in (total, *extras)
            ]
    return samples


def expected_rates(samples: list[dict]) -> dict[str, dict[int, float]]:
    """Return the expected per-second rates as ``{series: {minute: rate}}``."""
    readings = defaultdict(dict)
    for record in samples:
        if record["value"] is not None and math.isfinite(record["value"]):
            series = readings[record["resource_labels"]]
            series[record["ts"]] = max(
                record["value"], series.get(record["ts"], -math.inf)
            )
    rates = {}
    for name, series in readings.items():
        totals, previous = defaultdict(float), None
        for timestamp, value in sorted(series.items()):
            if previous is not None:
                totals[(timestamp - START) // MINUTE] += (
                    value - previous if value >= previous else value
                )
            previous = value
        rates[name] = {minute: total / 60 for minute, total in totals.items()}
    return rates


def expected_rate_rows(samples: list[dict]) -> list[tuple]:
    rates = expected_rates(samples)
    return [
        (name, at(minute), rate)
        for name in rates
        for minute, rate in rates[name].items()
    ]


def expected_transitions(samples: list[dict]) -> list[tuple]:
    """Return the expected (series, time, transition) tuples under ``POLICY``, sorted by series and time."""
    transitions = []
    for name, rates in sorted(expected_rates(samples).items()):
        is_open = False
        breach_minutes = 0
        no_data_minutes = 0
        for minute in range(min(rates, default=0), max(rates, default=0) + 10):
            no_data_minutes = 0 if minute in rates else no_data_minutes + 1
            breach_minutes = (
                breach_minutes + 1
                if rates.get(minute, 0) > BUSY_CONDITION.threshold
                else 0
            )
            if not is_open and breach_minutes == 3:
                transitions.append((name, at(minute + 1), "opened"))
            elif is_open and minute in rates and not breach_minutes:
                transitions.append((name, at(minute + 1), "recovered"))
            elif is_open and no_data_minutes == 6:
                transitions.append((name, at(minute + 1), "auto_closed"))
            else:
                continue
            is_open = not is_open
    return transitions
