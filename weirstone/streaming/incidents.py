"""Incrementally maintain an alert policy's incidents as samples arrive."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from weirstone.operators.alerts import (
    OPENED,
    SERIES_KEY,
    AlertPolicy,
    pair_state_changes,
    filter_state_changes,
)
from weirstone.operators.joins import join_summary
from weirstone.sources.catalog import quote_table_name
from weirstone.sources.merge_table import MergeRule, MergeTable
from weirstone.streaming.policy_rates import PolicyRateTables, SignalReplay
from weirstone.streaming.rates import select_metric_samples
from weirstone.streaming.runner import start_stream
from weirstone.workspace import run_concurrently, materialize, persisted

INCIDENT_COLUMNS = ("opened_at", "closed_at", "close_reason")
# ``change`` is 1 to insert an incident and -1 to retract it. ``window_no`` is the window in which it closes.
_INCIDENTS_MERGE_RULE = MergeRule(
    keys=("window_no", "condition", "metric_type", SERIES_KEY, *INCIDENT_COLUMNS),
    merges={"change": "sum"},
    published="SELECT * EXCEPT (window_no, change) FROM merged WHERE change > 0",
    clustered_by="window_no",
)


class IncidentTable:
    """Incident table ``name``, with ``condition``, ``metric_type``, ``resource_labels`` and ``INCIDENT_COLUMNS``.

    Results assume no further samples arrive, so an open incident shows its auto-close time. A late sample may revise,
    add or retract incidents. While the policy is disabled, no new incidents open, but open ones still close.
    """

    def __init__(self, spark: SparkSession, name: str, policy: AlertPolicy) -> None:
        self._table = MergeTable(spark, name, _INCIDENTS_MERGE_RULE)
        self._rates = PolicyRateTables(spark, name, policy)
        self._is_enabled = policy.enabled

    def read(self) -> DataFrame:
        return self._table.read()

    def update(self, samples: DataFrame) -> None:
        """Ingest samples and recompute the affected incidents. Idempotent."""
        is_first_batch = not self._table.batch_count()
        replays = self._rates.update(samples, replay_all=is_first_batch)
        changes = reduce(
            DataFrame.unionByName,
            [self._changes(replay, is_first_batch) for replay in replays],
        )
        net_changes = changes.groupBy(*_INCIDENTS_MERGE_RULE.keys).agg(
            F.sum("change").alias("change")
        )
        self._table.merge(net_changes.filter(col("change") != 0))

    def _changes(self, replay: SignalReplay, is_first_batch: bool) -> DataFrame:
        condition = replay.condition

        def build_inserts(signals: DataFrame) -> DataFrame:
            label_cols = {
                "condition": lit(condition.name),
                "metric_type": lit(condition.metric.metric_type),
            }
            merge_cols = {
                "window_no": replay.window_no("closed_at"),
                "change": lit(1).cast("long"),
            }
            return pair_state_changes(filter_state_changes(signals)).withColumns(
                label_cols | merge_cols
            )

        signals = replay.signals.filter(
            (col("transition") != OPENED) | self._is_enabled
        )
        if is_first_batch:
            return build_inserts(signals)
        existing = self._table.merged().filter(
            (col("condition") == condition.name) & (col("change") > 0)
        )
        existing = materialize(replay.revised(existing))
        open_signals = existing.select(
            SERIES_KEY,
            col("opened_at").alias("event_time"),
            lit(OPENED).alias("transition"),
        )
        if self._is_enabled:
            stale_signals = replay.revised(
                open_signals.withColumn("window_no", replay.window_no("event_time"))
            )
            open_signals = join_summary(
                open_signals, stale_signals, [SERIES_KEY, "event_time"], "left_anti"
            )
        return build_inserts(signals.unionByName(open_signals)).unionByName(
            existing.withColumn("change", -col("change"))
        )


def maintain_incidents(
    samples: DataFrame,
    policies: Mapping[str, AlertPolicy],
    view_name: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that maintains a view of all policies' incidents by ``policy_name``, reading samples once."""
    spark = samples.sparkSession
    incident_tables = [
        IncidentTable(spark, f"{view_name}_{name}", policy)
        for name, policy in policies.items()
    ]
    queries = [
        f"SELECT '{name}' AS policy_name, * FROM {quote_table_name(f'{view_name}_{name}')}"
        for name in policies
    ]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with persisted(batch_df):
            run_concurrently(
                spark, lambda table: table.update(batch_df), incident_tables
            )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_table_name(view_name)} AS {' UNION ALL '.join(queries)}"
        )

    metrics = [metric for policy in policies.values() for metric in policy.metrics]
    return start_stream(
        select_metric_samples(samples, metrics), view_name, process_batch, every
    )
