"""Exact area under the ROC curve (AUC), computed without a global sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnan,
    lit,
    log2,
    rint,
    signum,
    try_divide,
    when,
)

# An AUC gets the first grade whose threshold it exceeds.
GRADES = {"good": 0.9, "fair": 0.8, "decent": 0.7, "not great": 0.6}
LOWEST_GRADE = "poor"


def grade_auc(area: Column) -> Column:
    """Map an AUC to a quality grade. A null AUC gets the lowest grade."""
    return coalesce(
        *[when(area > threshold, grade) for grade, threshold in GRADES.items()],
        lit(LOWEST_GRADE),
    )


def roc_auc(
    df: DataFrame,
    score: Column,
    is_positive: Column,
    by: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``roc_auc`` and the sum of each ``totals`` column per ``by`` group.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as
    half. It is null if either class is absent. Rows with a null or NaN score, or a null label, are excluded.

    Rows are first counted per distinct score. Adjacent scores are then merged into progressively coarser buckets,
    and each level counts the pairs that share a bucket for the first time. Buckets follow the floating-point
    representation, so their size is bounded even when the score distribution is skewed.
    """
    totals = totals or {}
    sum_exprs = [
        F.sum(name).alias(name) for name in ("positives", "negatives", *totals)
    ]
    score = score.cast("double")
    counts = (
        df.filter(score.isNotNull() & ~isnan(score) & is_positive.isNotNull())
        .groupBy(*by, score.alias("rank"))
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            *[F.sum(value).alias(name) for name, value in totals.items()],
        )
        .withColumn("wins", _count_pairs(col("positives"), col("negatives")) / 2)
    )
    for bucket_fn in (_single_precision, _log_bucket, _is_above_zero):
        bucket_window = (
            Window.partitionBy(*by, "band")
            .orderBy("rank")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        counts = (
            counts.withColumn("band", bucket_fn(col("rank")))
            .withColumn(
                "beaten", F.sum("negatives").over(bucket_window) - col("negatives")
            )
            .groupBy(*by, col("band").alias("rank"))
            .agg(
                *sum_exprs,
                F.sum(
                    col("wins") + _count_pairs(col("positives"), col("beaten"))
                ).alias("wins"),
            )
        )
    is_upper = col("rank")
    wins = F.sum("wins") + _count_pairs(
        F.sum(col("positives") * is_upper), F.sum(col("negatives") * (1 - is_upper))
    )
    return counts.groupBy(*by).agg(
        coalesce(F.sum("positives"), lit(0)).alias("positives"),
        coalesce(F.sum("negatives"), lit(0)).alias("negatives"),
        try_divide(wins, _count_pairs(F.sum("positives"), F.sum("negatives"))).alias(
            "roc_auc"
        ),
        *[F.sum(name).alias(name) for name in totals],
    )


def _count_pairs(positives: Column, negatives: Column) -> Column:
    """Count pairs as a double, since a few billion rows per class would overflow a 64-bit integer."""
    return positives.cast("double") * negatives


def _single_precision(rank: Column) -> Column:
    return rank.cast("float")


def _log_bucket(rank: Column) -> Column:
    """Assign 128 buckets per power of two. Non-zero floats exceed 2^-150 in magnitude, so the sign is preserved."""
    return coalesce(signum(rank) * rint((log2(F.abs(rank)) + 150) * 128), lit(0.0))


def _is_above_zero(rank: Column) -> Column:
    return (rank > 0).cast("int")
