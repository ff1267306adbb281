"""Streaming jobs that incrementally update aggregate tables from match events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from weirstone.functions.numbers import sigmoid
from weirstone.functions.pitch import Pitch
from weirstone.operators.joins import filter_new_rows
from weirstone.operators.logistic import LOG_ODDS, LogisticModel
from weirstone.plans.soccer.reports import MIN_PENALTIES, count_penalties
from weirstone.plans.soccer.shots import (
    STANDARD_PITCH,
    select_penalties,
    select_shots,
    with_player_name,
)
from weirstone.sources.merge_table import MergeRule, MergeTable
from weirstone.streaming.runner import merge_stream, start_stream
from weirstone.workspace import persisted

_COUNTED_EVENTS_MERGE_RULE = MergeRule(
    ("id",), {"first_batch": "min"}, clustered_by="id"
)
_TEAM_TOTALS_MERGE_RULE = MergeRule(
    ("match_id", "team_id"),
    {"num_shots": "sum", "num_goals": "sum", "expected_goals": "sum"},
)


def maintain_penalty_ranking(
    events: DataFrame,
    players: DataFrame,
    table: str,
    min_attempts: int = MIN_PENALTIES,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the penalty ranking in ``table``, deduplicating redelivered events however late they arrive.

    Processed penalty IDs are tracked in ``<table>_counted``, and only new penalties are added to the totals.
    That table is clustered by ID, so each micro-batch reads only the range between its minimum and maximum ID.
    """
    rule = MergeRule(
        keys=("player_id",),
        merges={"player_name": "max", "num_pk_att": "sum", "num_pk_goals": "sum"},
        published="SELECT *, num_pk_goals / num_pk_att AS pk_success_rate FROM merged "
        f"WHERE num_pk_att >= {min_attempts:d}",
    )
    ranking_table = MergeTable(events.sparkSession, table, rule)
    counted_table = MergeTable(
        events.sparkSession, f"{table}_counted", _COUNTED_EVENTS_MERGE_RULE
    )

    def merge_new_penalties(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            new_penalties = batch.distinct()
            if batch_id:
                min_id, max_id = batch.agg(F.min("id"), F.max("id")).first()
                counted_in_range = counted_table.read().filter(
                    col("id").between(min_id, max_id)
                )
                new_penalties = filter_new_rows(
                    new_penalties, "id", counted_in_range.select("id")
                )
            # Merge totals before IDs. Otherwise, a replay after a failure between the writes would skip these events.
            ranking_table.merge(
                with_player_name(count_penalties(new_penalties), players), batch_id
            )
            counted_table.merge(
                batch.withColumn("first_batch", lit(batch_id).cast("long")), batch_id
            )

    return start_stream(
        select_penalties(events), table, merge_new_penalties, trigger_interval
    )


def maintain_expected_goals(
    events: DataFrame,
    model_name: str,
    table: str,
    pitch: Pitch = STANDARD_PITCH,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Score incoming shots with the saved model and maintain shot, goal and expected goal totals per match and team."""
    model = LogisticModel.load(events.sparkSession, model_name)
    predictions = model.with_log_odds(select_shots(events, pitch)).select(
        "match_id",
        "team_id",
        lit(1).cast("long").alias("num_shots"),
        col("is_goal").cast("long").alias("num_goals"),
        sigmoid(col(LOG_ODDS)).alias("expected_goals"),
    )
    return merge_stream(
        predictions, table, _TEAM_TOTALS_MERGE_RULE, every=trigger_interval
    )
