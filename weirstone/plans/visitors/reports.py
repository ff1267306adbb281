"""Reports on checkout funnels, audience size and the features that predict return purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    substring,
    when,
    xxhash64,
)

from weirstone.operators.roc import grade_auc, roc_auc
from weirstone.plans.visitors.features import (
    LABEL,
    SPLITS,
    VISITOR_ID_COL,
    counter,
    first_visits,
    furthest_step,
    hit_count,
    is_first_visit,
    is_return_purchase,
    return_buyers,
    with_label,
)
from weirstone.workspace import literal_frame

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and are nearly exact for small groups.
_SKETCH_BITS = 14


def checkout_funnel(sessions: DataFrame) -> DataFrame:
    """Count visits by the furthest checkout step reached, per channel and device."""
    segment_cols = ["channel_grouping", "device_category"]
    visits = (
        sessions.filter(hit_count() > 0)
        .withColumn("device_category", col("device.device_category"))
        .groupBy(VISITOR_ID_COL, "visit_id", *segment_cols)
        .agg(
            F.max(furthest_step()).alias("furthest_step"),
            F.sum(hit_count()).alias("hit_count"),
        )
    )
    step_counts = visits.groupBy(*segment_cols, "furthest_step").agg(
        count("*").alias("visit_count"), F.sum("hit_count").alias("hit_count")
    )
    segment_visits = F.sum("visit_count").over(Window.partitionBy(segment_cols))
    return step_counts.withColumn("visit_share", col("visit_count") / segment_visits)


def evaluate_feature_auc(
    sessions: DataFrame, date_range: tuple[str, str] = SPLITS["evaluate"]
) -> DataFrame:
    """Compute each raw feature's univariate ROC AUC for return purchases. A model should beat the best of them."""
    features = {
        "time_on_site": counter("time_on_site"),
        "pageviews": counter("pageviews"),
        "hit_count": hit_count(),
    }
    visits = (
        first_visits(sessions, {"evaluate": date_range})
        .withColumns(features)
        .select(VISITOR_ID_COL, *features)
    )
    scores = with_label(visits, return_buyers(sessions)).unpivot(
        LABEL, list(features), "score_name", "score"
    )
    auc_by_feature = roc_auc(scores, col("score"), col(LABEL) == 1, by=["score_name"])
    feature_names = literal_frame(
        sessions.sparkSession, [(name,) for name in features], "score_name string"
    )
    metrics = feature_names.join(auc_by_feature, "score_name", "left").fillna(
        {"positives": 0, "negatives": 0}
    )
    return metrics.withColumn("model_quality", grade_auc(col("roc_auc")))


def dwell_time_auc(sessions: DataFrame) -> DataFrame:
    """Compute the ROC AUC of first-visit duration as a predictor of return purchases, per channel and month.

    Partial aggregation reduces visits to a few thousand distinct durations before the shuffle, so the exact AUC
    costs no more than an approximation.
    """
    visits = sessions.filter(is_first_visit()).select(
        VISITOR_ID_COL, "channel_grouping", _month(), counter("time_on_site")
    )
    labelled = with_label(visits, return_buyers(sessions))
    return roc_auc(
        labelled,
        col("time_on_site"),
        col(LABEL) == 1,
        by=["channel_grouping", "visit_month"],
    )


def estimate_audience(sessions: DataFrame) -> DataFrame:
    """Estimate distinct visitors and return buyers per channel and month. A null month marks the all-time total."""
    visitor_hash = xxhash64(VISITOR_ID_COL)
    monthly_sketches = sessions.groupBy("channel_grouping", _month()).agg(
        count("*").alias("session_rows"),
        hll_sketch_agg(visitor_hash, _SKETCH_BITS).alias("visitors"),
        hll_sketch_agg(when(is_return_purchase(), visitor_hash), _SKETCH_BITS).alias(
            "return_buyers"
        ),
    )
    period_sketches = monthly_sketches.withColumn(
        "visit_month", explode(array("visit_month", lit(None)))
    )
    return period_sketches.groupBy("channel_grouping", "visit_month").agg(
        F.sum("session_rows").alias("session_rows"),
        *[
            _stable_estimate(hll_union_agg(name)).alias(name)
            for name in ("visitors", "return_buyers")
        ],
    )


def _stable_estimate(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, because an unmerged sketch's estimate depends on input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _month() -> Column:
    return substring("visit_date", 1, 6).alias("visit_month")
