"""Rate tables for an alert policy, and the signals to replay after each batch of samples."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from weirstone.functions.times import count_periods, window_index
from weirstone.operators.alerts import AlertPolicy, Condition, build_policy_signals
from weirstone.streaming.rates import RateTable, Revision
from weirstone.workspace import run_concurrently


@dataclass(frozen=True)
class SignalReplay:
    """Recent signals for one condition, or its full signal history if ``revision`` is None."""

    condition: Condition
    recent_signals: DataFrame
    revision: Revision | None

    @property
    def signals(self) -> DataFrame:
        """The signals that may have changed, excluding the lookback signals needed only to compute them."""
        return self.revised(
            self.recent_signals.withColumn("window_no", self.window_no("event_time"))
        ).drop("window_no")

    def window_no(self, timestamp_col: str) -> Column:
        return window_index(col(timestamp_col), self.condition.metric.period)

    def revised(self, df: DataFrame) -> DataFrame:
        """Filter to rows that may have changed. ``window_no`` must be the window starting at each row's timestamp."""
        return self.revision.onward(df, "window_no", -1) if self.revision else df


class PolicyRateTables:
    """One rate table per policy condition, named ``<name>_<condition>_rates``."""

    def __init__(self, spark: SparkSession, name: str, policy: AlertPolicy) -> None:
        self._spark, self._policy = spark, policy
        self.tables = {
            cond: RateTable(spark, f"{name}_{cond.name}_rates", cond.metric)
            for cond in policy.conditions
        }

    def update(self, samples: DataFrame, *, replay_all: bool) -> list[SignalReplay]:
        """Ingest samples and return the signals to replay for each condition.

        If the policy is evaluated across series, a change to one series revises all of them.
        """
        policy = self._policy
        revisions = run_concurrently(
            self._spark, lambda table: table.update(samples), self.tables.values()
        )
        if replay_all or not all(revisions):
            revisions = [None] * len(revisions)
        elif policy.links_series:
            revisions = [Revision(None, min(rev.earliest for rev in revisions))] * len(
                revisions
            )
        revision_map = dict(zip(self.tables, revisions, strict=True))
        rates = {}
        for condition, revision in revision_map.items():
            lookback = max(
                condition.windows,
                count_periods(policy.auto_close, condition.metric.period),
            )
            stored_rates = self.tables[condition].read()
            rates[condition] = (
                revision.onward(stored_rates, "window_no", lookback)
                if revision
                else stored_rates
            )
        return [
            SignalReplay(cond, signals, revision_map[cond])
            for cond, signals in build_policy_signals(rates, policy).items()
        ]
