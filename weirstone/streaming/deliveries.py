"""Append-only delivery log for sending alerts on incidents that late-arriving samples can still revise."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    sha2,
    struct,
    substring,
    unix_micros,
    when,
)

from weirstone.operators.alerts import SERIES_KEY, AlertPolicy
from weirstone.sources.batch_table import BatchTable
from weirstone.streaming.incidents import INCIDENT_COLUMNS, IncidentTable
from weirstone.streaming.rates import select_metric_samples
from weirstone.streaming.runner import start_stream
from weirstone.workspace import literal_frame, materialize, scratch_scope

NEW = "new"
CLOSED = "closed"
CORRECTED = "corrected"
WITHDRAWN = "withdrawn"
# An as-of time late enough that every incident has closed.
MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)

_SERIES_KEYS = ("condition", SERIES_KEY)
_RUN_SCHEMA = "run_no int, clock timestamp"


@dataclass(frozen=True)
class DeliveryLog:
    """Append-only table ``name``, with one row per run, changed incident and channel.

    An incident's ``incident_id`` is stable across runs. Its ``action`` is 'new' when first logged, 'closed' when the
    only change is that it closed, 'corrected' when a late sample revised it, and 'withdrawn' when one invalidated it.
    A sender delivers the rows of each ``run_no`` once. Each run's as-of time is stored as ``clock`` in ``<name>_runs``.
    """

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self._log.read()

    def incidents(self, policy: AlertPolicy) -> IncidentTable:
        """Return the underlying incident table, which tracks incidents even while the policy is disabled."""
        return IncidentTable(
            self.spark, f"{self.name}_incidents", replace(policy, enabled=True)
        )

    @scratch_scope()
    def deliver(
        self,
        samples: DataFrame,
        as_of: datetime,
        policy: AlertPolicy,
        channels: Sequence[str],
    ) -> None:
        """Ingest new samples and log the changes with ``announce``. Idempotent across retries and restarts."""
        self.incidents(policy).update(samples)
        self.announce(as_of, policy, channels)

    def catch_up(
        self,
        stream: DataFrame,
        as_of: datetime,
        policy: AlertPolicy,
        channels: Sequence[str],
    ) -> None:
        """Streaming version of ``deliver``: ingest any samples received since the last call, then log the changes."""
        incident_table = self.incidents(policy)
        samples = select_metric_samples(stream, policy.metrics)
        start_stream(
            samples, self.name, lambda batch_df, _: incident_table.update(batch_df)
        ).awaitTermination()
        if not self.spark.catalog.tableExists(f"{self.name}_incidents"):
            incident_table.update(literal_frame(self.spark, [], samples.schema))
        self.announce(as_of, policy, channels)

    @scratch_scope()
    def announce(
        self, as_of: datetime, policy: AlertPolicy, channels: Sequence[str]
    ) -> None:
        """Diff the incidents at ``as_of`` against the log and append the changes, unless the policy is disabled.

        Incidents that open after ``as_of`` are excluded, and those that close after it are reported as still open.
        """
        last_run_no = self._log.batch_count()
        is_closed = col("closed_at") <= lit(as_of)
        current = self.incidents(policy).read().filter(col("opened_at") <= lit(as_of))
        current = current.withColumns(
            {name: when(is_closed, col(name)) for name in ("closed_at", "close_reason")}
        )
        versions = _select_incident_versions(
            current.withColumn("incident_id", lit(None).cast("string")), as_of
        )
        last_as_of = self._clock_of(last_run_no) if last_run_no else None
        if last_run_no:
            versions = versions.unionByName(
                _select_incident_versions(self._announced(), last_as_of)
            )
        channel_array = lit(sorted(set(channels))).cast("array<string>")
        entries = _changes(versions, last_run_no + 1).withColumn(
            "channel", explode(channel_array)
        )
        self._log.create(entries.schema)
        if not policy.enabled:
            return
        entries = materialize(entries)
        if as_of != last_as_of or not entries.isEmpty():
            # Write the as-of time first. If the run then fails, the retry's as-of time supersedes this one.
            run_df = literal_frame(self.spark, [(last_run_no + 1, as_of)], _RUN_SCHEMA)
            self._runs.append(run_df, str(self._runs.batch_count() + 1))
            self._log.append(entries, str(last_run_no + 1))

    @property
    def _log(self) -> BatchTable:
        return BatchTable(self.spark, self.name)

    @property
    def _runs(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.name}_runs")

    def _clock_of(self, run_no: int) -> datetime:
        attempts = (
            self._runs.read([str(n)]).toArrow().to_pylist()[0]
            for n in range(self._runs.batch_count(), 0, -1)
        )
        return next(
            attempt["clock"] for attempt in attempts if attempt["run_no"] == run_no
        )

    def _announced(self) -> DataFrame:
        """Return the latest logged version of each incident, excluding withdrawn incidents."""
        latest = F.max(
            struct("run_no", "action", *_SERIES_KEYS, *INCIDENT_COLUMNS)
        ).alias("latest")
        latest_entries = (
            self.read()
            .groupBy("incident_id")
            .agg(latest)
            .select("incident_id", "latest.*")
        )
        return latest_entries.filter(col("action") != WITHDRAWN)


def _select_incident_versions(incidents: DataFrame, as_of: datetime) -> DataFrame:
    return incidents.select(
        *_SERIES_KEYS,
        *INCIDENT_COLUMNS,
        "incident_id",
        coalesce("closed_at", lit(as_of)).alias("end"),
    )


def _changes(versions: DataFrame, run_no: int) -> DataFrame:
    """Match logged incidents (non-null ``incident_id``) to current incidents and return those that differ.

    Two incidents match if each is the earliest one overlapping the other. Incidents on the same side never overlap,
    so a match is always the first two rows in a chain of overlapping intervals, and no pairwise join is needed.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy(
        "opened_at", "incident_id"
    )
    max_prior_end = F.max("end").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_overlaps = versions.withColumn(
        "overlaps", (col("opened_at") <= max_prior_end).eqNullSafe(True)
    )
    is_second_in_chain = col("overlaps") & ~lag("overlaps", default=True).over(
        series_window
    )
    matched = with_overlaps.withColumn(
        "match", row_number().over(series_window) - is_second_in_chain.cast("int")
    )

    def select_version(predicate: Column) -> Column:
        return F.max(when(predicate, struct(*INCIDENT_COLUMNS)))

    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), NEW)
        .when(after.isNull(), WITHDRAWN)
        .when(
            before["closed_at"].isNull() & (before["opened_at"] == after["opened_at"]),
            CLOSED,
        )
        .otherwise(CORRECTED)
    )
    hash_input = concat_ws(
        "\n",
        lit(str(run_no)),
        unix_micros(after["opened_at"]).cast("string"),
        *_SERIES_KEYS,
    )
    return (
        matched.groupBy(*_SERIES_KEYS, "match")
        .agg(
            select_version(isnotnull("incident_id")).alias("before"),
            select_version(isnull("incident_id")).alias("after"),
            F.max("incident_id").alias("incident_id"),
        )
        .filter(~before.eqNullSafe(after))
        .select(
            lit(run_no).alias("run_no"),
            coalesce("incident_id", substring(sha2(hash_input, 256), 1, 32)).alias(
                "incident_id"
            ),
            *_SERIES_KEYS,
            *[coalesce(after, before)[name].alias(name) for name in INCIDENT_COLUMNS],
            action.alias("action"),
        )
    )
