"""Incremental rate computation that handles out-of-order and arbitrarily late samples."""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from weirstone.functions.numbers import is_finite
from weirstone.functions.times import window_index
from weirstone.operators.alerts import SERIES_KEY, Metric
from weirstone.operators.joins import join_summary
from weirstone.sources.merge_table import MergeRule, MergeTable
from weirstone.streaming.runner import start_stream
from weirstone.workspace import run_concurrently, materialize, persisted

# History is recomputed in spans of this many windows. A span is identified by the index of its first window.
WINDOWS_PER_SPAN = 60

_READINGS_MERGE_RULE = MergeRule(
    (SERIES_KEY, "span", "ts"), {"value": "max"}, clustered_by="span"
)
_LAST_READING_MERGE_RULE = MergeRule(
    (SERIES_KEY, "span"), {"last_reading": "max"}, clustered_by="span"
)
_FIRST_SPAN_MERGE_RULE = MergeRule((SERIES_KEY,), {"first_span": "min"})
_MAX_TIME_OFFSET = timedelta(days=2_900_000)


@dataclass(frozen=True)
class Revision:
    """The range a batch may have changed: for each row of ``series``, all windows from ``since`` onward.

    ``earliest`` is the minimum ``since``, used as a literal predicate so that scans can skip older files. If
    ``series`` is None, every series is affected from ``earliest`` onward.
    """

    series: DataFrame | None
    earliest: int

    def onward(self, df: DataFrame, window_col: str, lookback: int = 0) -> DataFrame:
        """Filter to the revised series, starting ``lookback`` windows before each one's ``since``."""
        recent_df = df.filter(col(window_col) >= self.earliest - lookback)
        if self.series is None:
            return recent_df
        return (
            self.with_since(recent_df)
            .filter(col(window_col) >= col("since") - lookback)
            .drop("since")
        )

    def with_since(self, df: DataFrame) -> DataFrame:
        """Inner join to the revised series, adding their ``since`` column."""
        return join_summary(df, self.series, [SERIES_KEY], "inner")


class RateTable:
    """Rate table ``name``, with ``resource_labels``, ``window_no``, ``window_start``, ``sample_count`` and ``rate``.

    A late sample changes both its own window and the next sample's delta, so raw readings are stored in
    ``<name>_readings``. A batch recomputes only the affected series, starting from the span of its oldest sample.
    Counters also need the preceding reading from ``<name>_span_ends``, unless ``<name>_beginnings`` shows that none
    exists. The tables are clustered by time, so a batch scans only as far back as its late data requires.
    """

    def __init__(self, spark: SparkSession, name: str, metric: Metric) -> None:
        start_expr = f"timestamp_seconds(window_no * {metric.period.total_seconds():.0f}) AS window_start"
        view_sql = f"SELECT {SERIES_KEY}, window_no, {start_expr}, latest.sample_count, latest.rate FROM merged"
        self._metric = metric
        self._readings = MergeTable(spark, f"{name}_readings", _READINGS_MERGE_RULE)
        self._span_ends = MergeTable(
            spark, f"{name}_span_ends", _LAST_READING_MERGE_RULE
        )
        self._beginnings = MergeTable(
            spark, f"{name}_beginnings", _FIRST_SPAN_MERGE_RULE
        )
        rule = MergeRule(
            (SERIES_KEY, "window_no"),
            {"latest": "max"},
            view_sql,
            clustered_by="window_no",
        )
        self._rates = MergeTable(spark, name, rule)

    def read(self) -> DataFrame:
        return self._rates.read()

    def update(self, samples: DataFrame) -> Revision | None:
        """Ingest samples and recompute the affected rates, ignoring samples of other metrics. Idempotent.

        Returns the affected range, or None for the first batch, when everything is computed.
        """
        span = (
            window_index(col("ts"), self._metric.period * WINDOWS_PER_SPAN)
            * WINDOWS_PER_SPAN
        )
        valid_samples = samples.filter(self._metric.selects() & is_finite(col("value")))
        version = self._rates.batch_count()
        with persisted(
            valid_samples.select(SERIES_KEY, span.alias("span"), "ts", "value")
        ) as new_readings:
            updates = new_readings.withColumns(
                {"last_reading": struct("ts", "value"), "first_span": col("span")}
            )
            tables = [
                self._readings,
                *(
                    [self._span_ends, self._beginnings]
                    if self._metric.is_cumulative
                    else []
                ),
            ]
            run_concurrently(
                samples.sparkSession, lambda table: table.merge(updates), tables
            )
            revision = self._revision(new_readings) if version else None
        readings = (
            self._readings_behind(revision) if revision else self._readings.read()
        )
        latest = struct(
            lit(version).cast("long").alias("batch_id"), "sample_count", "rate"
        )
        self._rates.merge(self._metric.rates_of(readings).withColumn("latest", latest))
        return revision

    def _revision(self, new_readings: DataFrame) -> Revision:
        series = materialize(
            new_readings.groupBy(SERIES_KEY).agg(F.min("span").alias("since"))
        )
        max_window_no = lit(_MAX_TIME_OFFSET // self._metric.period)
        return Revision(
            series, series.agg(coalesce(F.min("since"), max_window_no)).first()[0]
        )

    def _readings_behind(self, revision: Revision) -> DataFrame:
        """Return the readings in the revised windows, plus each counter's preceding reading as a baseline.

        The baseline produces no rate itself and is almost always in the previous span. For series with gaps, the
        lookback grows exponentially until it is found.
        """
        readings = revision.onward(self._readings.read(), "span").drop("span")
        if not self._metric.is_cumulative:
            return readings
        pending = revision.with_since(self._beginnings.read()).filter(
            col("first_span") < col("since")
        )
        lookback, (min_since, min_first_span) = (
            WINDOWS_PER_SPAN,
            pending.agg(F.min("since"), F.min("first_span")).first(),
        )
        while min_since is not None:
            span_ends = join_summary(
                self._span_ends.read().filter(col("span") >= min_since - lookback),
                pending,
                [SERIES_KEY],
            )
            preceding = (
                span_ends.filter(col("span") < col("since"))
                .groupBy(SERIES_KEY)
                .agg(F.max("last_reading").alias("last"))
            )
            baselines = materialize(preceding.select(SERIES_KEY, "last.*"))
            readings = readings.unionByName(baselines)
            pending = join_summary(pending, baselines, [SERIES_KEY], "left_anti")
            if min_since - lookback <= min_first_span:
                break
            lookback, (min_since, min_first_span) = (
                16 * lookback,
                pending.agg(F.min("since"), F.min("first_span")).first(),
            )
        return readings


def maintain_rates(
    samples: DataFrame, metric: Metric, table_name: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that maintains the rates of one metric in ``table_name``."""
    rate_table = RateTable(samples.sparkSession, table_name, metric)
    return start_stream(
        select_metric_samples(samples, [metric]),
        table_name,
        lambda batch_df, _: rate_table.update(batch_df),
        every,
    )


def select_metric_samples(samples: DataFrame, metrics: list[Metric]) -> DataFrame:
    """Select only the rows and columns needed to compute rates for ``metrics``."""
    matches_any_metric = reduce(or_, [metric.selects() for metric in metrics])
    return samples.filter(matches_any_metric).select(
        "resource_type", "metric_type", SERIES_KEY, "ts", "value"
    )
