"""Alert policies over metric samples: sustained breaches, firing windows and incidents.

Samples have ``resource_type``, ``metric_type``, ``resource_labels``, ``ts`` and ``value``. All order-dependent logic
operates on rates (at most one per series and window) and reuses their existing partitioning.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_, or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from weirstone.functions.times import MINUTE, count_periods, window_index, window_start
from weirstone.operators.rates import counter_rates, delta_rates, deduplicate_samples
from weirstone.workspace import materialize

SERIES_KEY = "resource_labels"
OPENED = "opened"
RECOVERED = "recovered"
AUTO_CLOSED = "auto_closed"


@dataclass(frozen=True)
class Metric:
    """A metric for one resource type. Values are cumulative counters if ``is_cumulative``, and deltas otherwise."""

    resource_type: str
    metric_type: str
    is_cumulative: bool = False
    period: timedelta = MINUTE

    def selects(self) -> Column:
        """Return a predicate that matches this metric's samples."""
        return (col("resource_type") == self.resource_type) & (
            col("metric_type") == self.metric_type
        )

    def rates(self, samples: DataFrame) -> DataFrame:
        """Filter ``samples`` to this metric, deduplicate them and compute per-series rates."""
        return self.rates_of(
            deduplicate_samples(samples.filter(self.selects()), [SERIES_KEY])
        )

    def rates_of(self, samples: DataFrame) -> DataFrame:
        """Compute rates from samples that are already finite and deduplicated."""
        return (counter_rates if self.is_cumulative else delta_rates)(
            samples, [SERIES_KEY], self.period
        )

    def start_of(self, window_no: Column) -> Column:
        return window_start(window_no, self.period)


@dataclass(frozen=True)
class Condition:
    """A condition that a series breaches when its rate exceeds ``threshold`` in every window of ``duration``."""

    name: str
    metric: Metric
    threshold: float
    duration: timedelta = 5 * MINUTE

    @property
    def windows(self) -> int:
        """The number of consecutive above-threshold windows required for a breach."""
        return count_periods(self.duration, self.metric.period)


@dataclass(frozen=True)
class AlertPolicy:
    """Conditions combined with ``combiner``. Each is met while at least ``trigger_count`` of its series breach."""

    conditions: tuple[Condition, ...]
    trigger_count: int = 1
    combiner: Literal["OR", "AND"] = "OR"
    auto_close: timedelta = 30 * MINUTE
    enabled: bool = True

    def __post_init__(self) -> None:
        if len({condition.name for condition in self.conditions}) != len(
            self.conditions
        ):
            raise ValueError("The conditions of a policy need different names")
        if len({condition.metric.period for condition in self.conditions}) != 1:
            raise ValueError(
                "A policy needs one or more conditions, all with the same period"
            )
        if self.combiner not in ("OR", "AND") or self.trigger_count < 1:
            raise ValueError(
                "The combiner must be 'OR' or 'AND', and the trigger count at least 1"
            )

    @property
    def metrics(self) -> list[Metric]:
        return [condition.metric for condition in self.conditions]

    @property
    def links_series(self) -> bool:
        """Whether firing requires multiple breaching series, making one series' incidents depend on others."""
        return self.trigger_count > 1 or (
            self.combiner == "AND" and len(self.conditions) > 1
        )


def find_sustained_breaches(rates: DataFrame, condition: Condition) -> DataFrame:
    """Find maximal above-threshold runs lasting at least the condition's duration, with their peak and mean rates."""
    runs = (
        _with_run_start(rates, condition)
        .filter(isnotnull("run_start"))
        .groupBy(SERIES_KEY, "run_start")
        .agg(
            F.count("*").alias("windows"),
            F.max("rate").alias("peak_rate"),
            avg("rate").alias("mean_rate"),
        )
    )
    return runs.filter(col("windows") >= condition.windows).select(
        SERIES_KEY,
        condition.metric.start_of(col("run_start")).alias("run_start"),
        condition.metric.start_of(col("run_start") + col("windows")).alias("run_end"),
        "windows",
        "peak_rate",
        "mean_rate",
    )


def evaluate_policy(samples: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Return ``firing`` and each condition's breaching series count (``<name>_series``) per window with a rate."""
    windows = _find_firing_windows(
        {cond: cond.metric.rates(samples) for cond in policy.conditions}, policy
    )
    return windows.withColumn("firing", col("firing") & policy.enabled)


def track_incidents(
    samples: DataFrame, condition: Condition, auto_close: timedelta
) -> DataFrame:
    """Return each series' incidents with ``opened_at``, ``closed_at`` and ``close_reason``.

    Time after the last sample is treated as missing data, so any incident still open is auto-closed.
    """
    return pair_state_changes(
        filter_state_changes(
            build_incident_signals(
                condition.metric.rates(samples), condition, auto_close
            )
        )
    )


def pair_state_changes(changes: DataFrame) -> DataFrame:
    """Pair each open event from ``filter_state_changes`` with the next close event."""
    paired = changes.select(
        SERIES_KEY,
        "transition",
        col("event_time").alias("opened_at"),
        lead("event_time").over(_series_window("event_time")).alias("closed_at"),
        lead("transition").over(_series_window("event_time")).alias("close_reason"),
    )
    return paired.filter(col("transition") == OPENED).drop("transition")


def build_policy_signals(
    rates: Mapping[Condition, DataFrame], policy: AlertPolicy
) -> dict[Condition, DataFrame]:
    """Build incident signals per condition. Incidents open only when the condition is met and the policy fires."""
    signals = {
        condition: build_incident_signals(
            rates[condition], condition, policy.auto_close
        )
        for condition in rates
    }
    if not policy.links_series:
        return signals
    firing_windows = materialize(_find_firing_windows(rates, policy).filter("firing"))

    def filter_signals(condition: Condition) -> DataFrame:
        met_windows = firing_windows.filter(
            col(f"{condition.name}_series") >= policy.trigger_count
        )
        window_end = condition.metric.start_of(
            window_index(col("window_start"), condition.metric.period) + 1
        )
        joined = signals[condition].join(
            met_windows.select(window_end.alias("event_time"), "firing"),
            "event_time",
            "left",
        )
        return joined.filter(col("firing") | (col("transition") != OPENED)).drop(
            "firing"
        )

    return {condition: filter_signals(condition) for condition in signals}


def build_incident_signals(
    rates: DataFrame, condition: Condition, auto_close: timedelta
) -> DataFrame:
    """Emit a candidate ``transition`` for each ``event_time`` at which a series' state is known.

    An incident is open at the end of a breaching window. It is closed at the end of a window with a normal rate,
    or after ``auto_close`` without any rate. Other windows leave the state unchanged.
    """
    timeout_windows = count_periods(auto_close, condition.metric.period)
    end = col("window_no") + 1
    state = when(_is_breaching(condition), OPENED).when(isnull("run_start"), RECOVERED)
    timed_out = isnull("next_window") | (col("next_window") - end >= timeout_windows)

    def build_signal(window_no: Column, transition: Column) -> Column:
        return struct(
            condition.metric.start_of(window_no).alias("event_time"),
            transition.alias("transition"),
        )

    signals = array(
        build_signal(end, state),
        build_signal(end + timeout_windows, when(timed_out, AUTO_CLOSED)),
    )
    with_next = rates.withColumn(
        "next_window", lead("window_no").over(_series_window("window_no"))
    )
    return (
        _with_run_start(with_next, condition)
        .select(SERIES_KEY, inline(signals))
        .filter(isnotnull("transition"))
    )


def filter_state_changes(signals: DataFrame) -> DataFrame:
    """Keep only the signals that change the incident state. Every series starts with no open incident."""
    was_open = lag(col("transition") == OPENED, default=False).over(
        _series_window("event_time")
    )
    with_prev_state = signals.withColumn("was_open", was_open)
    return with_prev_state.filter(
        (col("transition") == OPENED) != col("was_open")
    ).drop("was_open")


def _find_firing_windows(
    rates: Mapping[Condition, DataFrame], policy: AlertPolicy
) -> DataFrame:
    def flag_breaches(condition: Condition) -> DataFrame:
        return _with_run_start(rates[condition], condition).select(
            condition.metric.start_of(col("window_no")).alias("window_start"),
            when(_is_breaching(condition), condition.name).alias("breached"),
        )

    counts = {
        f"{cond.name}_series": count_if(col("breached") == cond.name)
        for cond in policy.conditions
    }
    conditions_met = [count >= policy.trigger_count for count in counts.values()]
    is_firing = reduce(or_ if policy.combiner == "OR" else and_, conditions_met)
    return (
        reduce(DataFrame.unionByName, map(flag_breaches, policy.conditions))
        .groupBy("window_start")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            is_firing.alias("firing"),
        )
    )


def _series_window(order_col: str) -> WindowSpec:
    return Window.partitionBy(SERIES_KEY).orderBy(order_col)


def _with_run_start(rates: DataFrame, condition: Condition) -> DataFrame:
    """Add ``run_start``: the first window number of the current above-threshold run, or null outside a run."""
    window_spec = _series_window("window_no")
    exceeding_window = when(col("rate") > condition.threshold, col("window_no"))
    is_run_start = (
        ~lag(exceeding_window).over(window_spec).eqNullSafe(col("window_no") - 1)
    )
    starts = rates.withColumn("run_start", when(is_run_start, exceeding_window))
    return starts.withColumn(
        "run_start",
        when(exceeding_window.isNotNull(), F.max("run_start").over(window_spec)),
    )


def _is_breaching(condition: Condition) -> Column:
    return col("window_no") - col("run_start") + 1 >= condition.windows
