"""Maintain an outbox of incident notifications from streaming metric samples."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from weirstone.operators.alerts import (
    AUTO_CLOSED,
    OPENED,
    SERIES_KEY,
    AlertPolicy,
    filter_state_changes,
)
from weirstone.sources.merge_table import MergeRule, MergeTable
from weirstone.streaming.policy_rates import PolicyRateTables, SignalReplay
from weirstone.streaming.rates import select_metric_samples
from weirstone.streaming.runner import start_stream
from weirstone.workspace import materialize

_TRANSITION_COLUMNS = (SERIES_KEY, "event_time", "transition")
# Every transition is also recorded under this internal channel, so incidents are tracked even with no recipients.
_TRACKING_CHANNEL = ""
# A change of 1 emits a notification, and a change of -1 retracts it.
_OUTBOX_MERGE_RULE = MergeRule(
    keys=("window_no", "condition", *_TRANSITION_COLUMNS, "channel"),
    merges={"change": "sum"},
    published=f"SELECT * EXCEPT (window_no, change) FROM merged WHERE change > 0 AND channel <> '{_TRACKING_CHANNEL}'",
    clustered_by="window_no",
)


def maintain_outbox(
    samples_df: DataFrame,
    policy: AlertPolicy,
    channels: Sequence[str],
    table: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that maintains one row per incident transition and channel in ``table``.

    The outbox reflects the samples received so far, assuming no more arrive. An open incident therefore has its
    auto-close recorded in advance, and a row is retracted when a new or late sample invalidates it. This suits
    displaying the output of ``get_due_notifications``. Senders cannot retract messages and need a ``DeliveryLog``.

    All state is stored in the outbox and its rate tables, so open incidents survive a restart. A disabled policy
    still tracks incidents but emits no notifications, and starting with one retracts pending auto-close
    notifications. Channels may change between runs; changing the conditions requires a new outbox.
    """
    outbox = _Outbox(samples_df.sparkSession, table, policy, channels)
    if not policy.enabled:
        outbox.withdraw_pending()
    return start_stream(
        select_metric_samples(samples_df, policy.metrics),
        table,
        lambda batch_df, _: outbox.update(batch_df),
        trigger_interval,
    )


def get_due_notifications(
    outbox_df: DataFrame, now: datetime, grace_period: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Return the notifications due at ``now``, allowing ``grace_period`` for late-arriving samples."""
    return outbox_df.filter(col("event_time") <= lit(now - grace_period))


class _Outbox:
    def __init__(
        self,
        spark: SparkSession,
        name: str,
        policy: AlertPolicy,
        channels: Sequence[str],
    ) -> None:
        self._table = MergeTable(spark, name, _OUTBOX_MERGE_RULE)
        self._rates = PolicyRateTables(spark, name, policy)
        self._recipients = lit(
            sorted({_TRACKING_CHANNEL, *(channels if policy.enabled else ())})
        )

    def update(self, samples_df: DataFrame) -> None:
        """Merge only the differences from the current outbox rows, so reprocessing a batch is idempotent."""
        is_first_batch = not self._table.batch_count()
        change_dfs = []
        for replay in self._rates.update(samples_df, replay_all=is_first_batch):
            if is_first_batch:
                diff_df = filter_state_changes(replay.signals).withColumn(
                    "channels", lit(None)
                )
            else:
                diff_df = self._differences(replay)
            outbox_columns = {
                "window_no": replay.window_no("event_time"),
                "condition": lit(replay.condition.name),
                "channel": explode(coalesce("channels", self._recipients)),
                "change": when(isnull("channels"), 1).otherwise(-1).cast("long"),
            }
            change_dfs.append(diff_df.withColumns(outbox_columns))
        self._table.merge(reduce(DataFrame.unionByName, change_dfs))

    def withdraw_pending(self) -> None:
        """Retract auto-close notifications scheduled after the latest sample's window, keeping their tracking rows."""
        if self._table.batch_count():
            rates_df = reduce(
                DataFrame.unionByName,
                [table.read() for table in self._rates.tables.values()],
            )
            is_future_window = col("window_no") > lit(
                rates_df.agg(F.max("window_no")).first()[0]
            )
            is_active_notification = (col("change") > 0) & (
                col("channel") != _TRACKING_CHANNEL
            )
            pending_df = self._table.merged().filter(
                is_future_window
                & is_active_notification
                & (col("transition") == AUTO_CLOSED)
            )
            self._table.merge(pending_df.withColumn("change", -col("change")))

    def _differences(self, replay: SignalReplay) -> DataFrame:
        """Return new transitions (null ``channels``) and stale transitions (with the ``channels`` to retract from)."""
        active_df = self._table.merged().filter(
            (col("condition") == replay.condition.name) & (col("change") > 0)
        )
        existing_df = (
            replay.revised(active_df)
            .groupBy(*_TRANSITION_COLUMNS)
            .agg(collect_set("channel").alias("channels"))
        )
        existing_df = materialize(existing_df)
        # Every close is recorded, so a series whose first revised transition is a close already has an open incident.
        first_transitions_df = existing_df.groupBy(SERIES_KEY).agg(
            min_by("transition", "event_time").alias("first")
        )
        already_open_df = first_transitions_df.filter(col("first") != OPENED).select(
            SERIES_KEY, lit(OPENED).alias("transition")
        )
        replayed_df = filter_state_changes(
            replay.signals.unionByName(already_open_df, allowMissingColumns=True)
        )
        combined_df = replayed_df.filter(isnotnull("event_time")).unionByName(
            existing_df, allowMissingColumns=True
        )
        comparison_df = combined_df.groupBy(*_TRANSITION_COLUMNS).agg(
            count("*").alias("sides"), F.max("channels").alias("channels")
        )
        return comparison_df.filter(col("sides") == 1).drop("sides")
