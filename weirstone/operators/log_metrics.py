"""Log-based metrics whose values are extracted from the text of log entries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from weirstone.functions.text import extract_integer

# At this sketch size the rank error is below 0.05%, and results are exact for groups of up to this many values.
_SKETCH_SIZE = 8192


@dataclass(frozen=True)
class LogMetric:
    """A log entry filter and a regex whose first capture group is the metric value."""

    resource_type: str
    log_name: str
    contains: str
    pattern: str

    def observations(self, logs_df: DataFrame) -> DataFrame:
        """Return each matching entry's resource labels, ``ts`` and ``value`` (null if none can be extracted)."""
        matched_df = logs_df.filter(
            (col("resource.type") == self.resource_type)
            & (col("log_name") == self.log_name)
            & col("text_payload").contains(self.contains)
        )
        return matched_df.select("resource.labels.*", "ts", self.value().alias("value"))

    def value(self) -> Column:
        return extract_integer(col("text_payload"), self.pattern)


def compute_histogram(
    observations: DataFrame, group_cols: Sequence[str], bounds: Sequence[int]
) -> DataFrame:
    """Return ``bucket_low``, ``bucket_high``, ``entry_count`` and in-group ``share`` per group and non-empty bucket.

    Lower bounds are inclusive and upper bounds exclusive. The unbounded side of the outermost buckets is null.
    """
    value = col("value")
    sorted_bounds = sorted(bounds)
    low = coalesce(*[when(value >= bound, bound) for bound in reversed(sorted_bounds)])
    high = coalesce(*[when(value < bound, bound) for bound in sorted_bounds])
    counts = (
        observations.groupBy(
            *group_cols,
            low.cast("long").alias("bucket_low"),
            high.cast("long").alias("bucket_high"),
        )
        .agg(count(value).alias("entry_count"))
        .filter(col("entry_count") > 0)
    )
    return counts.withColumn(
        "share",
        col("entry_count") / F.sum("entry_count").over(Window.partitionBy(*group_cols)),
    )


def estimate_percentiles(
    observations: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``value_count`` and approximate ``p<percentile>`` columns for each group with a non-null value.

    Each estimate is an actual value from its group. A KLL sketch keeps the values as integers, whereas
    ``percentile_approx`` would lose precision beyond 53 bits.
    """
    sketches = observations.groupBy(*group_cols).agg(
        count("value").alias("value_count"),
        kll_sketch_agg_bigint("value", _SKETCH_SIZE).alias("sketch"),
    )
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(pct / 100)).alias(f"p{pct}")
        for pct in percentiles
    ]
    return sketches.filter(col("value_count") > 0).select(
        *group_cols, "value_count", *estimates
    )
