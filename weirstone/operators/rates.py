"""Per-second rates of metric time series over tumbling windows.

Input samples have ``ts``, ``value`` and the series key columns. The output has the series key columns, ``window_no``
(the window index since the epoch), ``sample_count`` and ``rate``. Windows with no computable increase are omitted.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from weirstone.functions.numbers import is_finite
from weirstone.functions.times import MINUTE, window_index


def deduplicate_samples(samples: DataFrame, series: Sequence[str]) -> DataFrame:
    """Keep the maximum finite value per series and timestamp, dropping duplicate and invalid samples."""
    return (
        samples.filter(is_finite(col("value")))
        .groupBy(*series, "ts")
        .agg(F.max("value").alias("value"))
    )


def delta_rates(
    readings: DataFrame, series: Sequence[str], period: timedelta = MINUTE
) -> DataFrame:
    """Compute rates from deduplicated readings that each hold the delta since the previous reading."""
    return readings.groupBy(
        *series, window_index(col("ts"), period).alias("window_no")
    ).agg(
        count("*").alias("sample_count"),
        (F.sum("value") / period.total_seconds()).alias("rate"),
    )


def counter_rates(
    readings: DataFrame, series: Sequence[str], period: timedelta = MINUTE
) -> DataFrame:
    """Compute rates from deduplicated readings of a cumulative counter.

    Each increase is measured from the previous reading, regardless of the gap, and assigned to the later reading's
    window. A decrease is treated as a counter reset to zero. The first reading in a series has no increase.

    Readings are compared within each window first, which spreads a skewed series across up to one task per window.
    Only one summary row per window is then shuffled by series, so that step scales with time range, not volume.
    """
    reading_window = Window.partitionBy(*series, "window_no").orderBy("ts")
    summaries = (
        readings.withColumn("window_no", window_index(col("ts"), period))
        .withColumn("previous", lag("value").over(reading_window))
        .groupBy(*series, "window_no")
        .agg(
            count("previous").alias("inner_count"),
            F.sum(_counter_increase(col("previous"), col("value"))).alias(
                "inner_increase"
            ),
            min_by("value", "ts").alias("first_value"),
            max_by("value", "ts").alias("last_value"),
        )
    )
    series_window = Window.partitionBy(*series).orderBy("window_no")
    lagged_df = summaries.withColumn("previous", lag("last_value").over(series_window))
    boundary_increase = _counter_increase(col("previous"), col("first_value"))
    rates = lagged_df.select(
        *series,
        "window_no",
        (col("inner_count") + isnotnull("previous").cast("int")).alias("sample_count"),
        (
            (zeroifnull(boundary_increase) + zeroifnull("inner_increase"))
            / period.total_seconds()
        ).alias("rate"),
    )
    return rates.filter(col("sample_count") > 0)


def _counter_increase(previous: Column, value: Column) -> Column:
    return when(value < previous, value).otherwise(value - previous)
