"""Incremental updates to visitor labels from a stream of sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from weirstone.plans.visitors.features import (
    LABEL,
    VISITOR_ID_COL,
    is_first_visit,
    is_return_purchase,
)
from weirstone.sources.merge_table import MergeRule
from weirstone.streaming.runner import merge_stream

_VISITOR_LABELS_MERGE_RULE = MergeRule(
    keys=(VISITOR_ID_COL,),
    merges={
        LABEL: "max",
        "first_visit_date": "min",
        "first_return_purchase_date": "min",
        "session_rows": "sum",
    },
)


def maintain_visitor_labels(
    sessions: DataFrame, table: str, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the visitors in each micro-batch into ``table``. A positive label never reverts to 0."""
    updates = sessions.select(
        VISITOR_ID_COL,
        when(is_return_purchase(), 1).otherwise(0).cast("long").alias(LABEL),
        when(is_first_visit(), col("visit_date")).alias("first_visit_date"),
        when(is_return_purchase(), col("visit_date")).alias(
            "first_return_purchase_date"
        ),
        lit(1).cast("long").alias("session_rows"),
    )
    return merge_stream(updates, table, _VISITOR_LABELS_MERGE_RULE, every=every)
