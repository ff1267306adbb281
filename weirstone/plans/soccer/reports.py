"""Descriptive reports on penalties, shots and tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    try_divide,
)

from weirstone.functions.pitch import Pitch
from weirstone.plans.soccer.shots import (
    GOAL_TAG,
    SHOT,
    STANDARD_PITCH,
    shot_counts,
    with_player_name,
)

MIN_PENALTIES = 5
MAX_SHOT_DISTANCE = 50


def rank_penalty_takers(
    penalties: DataFrame, players: DataFrame, min_attempts: int = MIN_PENALTIES
) -> DataFrame:
    """Rank players with at least ``min_attempts`` penalties by success rate, then by number of attempts.

    Names are joined after aggregation, so the feed's placeholder player is a single row and cannot skew the join.
    """
    player_counts = with_player_name(
        count_penalties(penalties).filter(col("num_pk_att") >= min_attempts), players
    )
    success_rate = try_divide("num_pk_goals", "num_pk_att").alias("pk_success_rate")
    player_stats = player_counts.select(
        "player_id", "player_name", "num_pk_att", "num_pk_goals", success_rate
    )
    return player_stats.orderBy(
        desc("pk_success_rate"), desc("num_pk_att"), "player_id"
    )


def count_penalties(penalties: DataFrame) -> DataFrame:
    counts = [count("*").alias("num_pk_att"), count_if("is_goal").alias("num_pk_goals")]
    return penalties.groupBy("player_id").agg(*counts)


def goals_by_distance(
    shots: DataFrame, max_distance: float = MAX_SHOT_DISTANCE
) -> DataFrame:
    """Compute shots, goals and goal rate by distance to the nearest metre. ``max_distance`` applies before rounding."""
    distance_bin = F.round("shot_distance").cast("long").alias("shot_dist_round0")
    return _compute_goal_rates(
        shots.filter(col("shot_distance") <= max_distance), distance_bin
    ).orderBy("shot_dist_round0")


def goals_by_minute(shots: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Compute shots, goals and goal rate by competition and match minute, including groups with null keys."""
    return _compute_goal_rates(
        shots.join(fixtures, "match_id", "left"), "competition_name", "match_minute"
    )


def count_clear_chances(
    events: DataFrame, min_angle: float = 30, pitch: Pitch = STANDARD_PITCH
) -> DataFrame:
    """Compute shots, goals and mean distance per team for open-play shots with an angle >= ``min_angle`` degrees.

    Uses analyst-style parameterized SQL with the registered pitch functions.
    """
    pitch.register(events.sparkSession)
    return events.sparkSession.sql(
        """
        WITH attempts AS (
            SELECT team_id, get(positions, 0) AS origin, array_contains(tags.id, :goal_tag) AS is_goal
            FROM {events} WHERE event_name = :shot
        ),
        chances AS (
            SELECT * EXCEPT (origin), shot_distance(origin.x, origin.y) AS distance
            FROM attempts WHERE shot_angle(origin.x, origin.y) >= :min_angle
        )
        SELECT team_id, count(*) AS num_shots, count_if(is_goal) AS num_goals, avg(distance) AS mean_distance
        FROM chances GROUP BY team_id
        """,
        {"goal_tag": GOAL_TAG, "shot": SHOT, "min_angle": min_angle},
        events=events,
    )


def count_tags(events: DataFrame, tag_names: DataFrame) -> DataFrame:
    """Count tag occurrences and distinct events by event type and tag."""
    tags = events.select("id", "event_name", explode("tags.id").alias("tag_id"))
    counts = tags.groupBy("event_name", "tag_id").agg(
        count("*").alias("tag_count"), count_distinct("id").alias("event_count")
    )
    tag_lookup = tag_names.groupBy("tag_id").agg(F.min("tag_name").alias("tag_name"))
    return counts.join(tag_lookup, "tag_id", "left").select(
        "event_name", "tag_id", "tag_name", "tag_count", "event_count"
    )


def _compute_goal_rates(shots: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        shots.groupBy(*keys)
        .agg(*shot_counts())
        .withColumn("goal_pct", col("num_goals") / col("num_shots"))
    )
