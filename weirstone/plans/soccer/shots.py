"""Extract shots from the event feed and enrich them with match, player and team data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, count_if, get, lit, when

from weirstone.functions.pitch import Pitch, has_tag, match_minute
from weirstone.functions.times import utc_date

# Tag IDs and names used by the event feed.
GOAL_TAG = 101
SHOT = "Shot"
FREE_KICK = "Free Kick"
FREE_KICK_SHOT = "Free kick shot"
PENALTY = "Penalty"
HOLDOUT_COMPETITION = "World Cup"

STANDARD_PITCH = Pitch()


def select_shots(
    events: DataFrame,
    pitch: Pitch = STANDARD_PITCH,
    free_kick_types: Sequence[str] = (FREE_KICK_SHOT, PENALTY),
) -> DataFrame:
    """Select open-play shots and the given free kick types. Distance and angle are null without a start position."""
    event_name = col("event_name")
    sub_event_name = col("sub_event_name")
    shots = events.filter(
        (event_name == SHOT)
        | ((event_name == FREE_KICK) & sub_event_name.isin(*free_kick_types))
    )
    return shots.withColumn("origin", get("positions", 0)).select(
        "id",
        "player_id",
        "team_id",
        "match_id",
        sub_event_name.alias("shot_type"),
        has_tag(col("tags"), GOAL_TAG).alias("is_goal"),
        pitch.shot_distance("origin.x", "origin.y").alias("shot_distance"),
        pitch.shot_angle("origin.x", "origin.y").alias("shot_angle"),
        match_minute(col("match_period"), col("event_sec")).alias("match_minute"),
    )


def select_penalties(events: DataFrame) -> DataFrame:
    """Select ``id``, ``player_id`` and ``is_goal`` for every penalty kick."""
    penalties = events.filter(
        (col("event_name") == FREE_KICK) & (col("sub_event_name") == PENALTY)
    )
    return penalties.select(
        "id", "player_id", has_tag(col("tags"), GOAL_TAG).alias("is_goal")
    )


def describe_fixtures(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Return one row per ``match_id`` with its teams, competition and train/holdout ``split``.

    ``split`` is null if the competition is unknown or unnamed, since the match might belong to the holdout set.
    """
    competition_names = competitions.select(
        col("wy_id").alias("competition_id"), col("name").alias("competition_name")
    )
    is_holdout = col("competition_name") == HOLDOUT_COMPETITION
    return matches.join(competition_names, "competition_id", "left").select(
        col("wy_id").alias("match_id"),
        "competition_name",
        when(is_holdout, "holdout").when(~is_holdout, "train").alias("split"),
        utc_date(col("date_utc")).alias("match_date"),
        col("label").alias("match_label"),
        "home_team_id",
        "home_team_name",
        "away_team_id",
        "away_team_name",
    )


def filter_by_split(shots: DataFrame, fixtures: DataFrame, split: str) -> DataFrame:
    """Return the shots in the 'train' or 'holdout' split, joined to their fixtures."""
    return shots.join(fixtures.filter(col("split") == split), "match_id")


def with_player_name(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``player_name``, which is null for an unknown player or if either part of the name is missing."""
    full_name = concat("first_name", lit(" "), "last_name")
    player_names = players.select(
        col("wy_id").alias("player_id"), full_name.alias("player_name")
    )
    return df.join(player_names, "player_id", "left")


def with_team_name(shots: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Add ``team_name`` from ``teams`` if provided, otherwise from the fixture columns already joined to ``shots``."""
    if teams is not None:
        return shots.join(
            teams.select("wy_id", "name").toDF("team_id", "team_name"),
            "team_id",
            "left",
        )
    is_home, is_away = (
        col("team_id") == col(f"{side}_team_id") for side in ("home", "away")
    )
    team_name = when(is_home, col("home_team_name")).when(
        is_away, col("away_team_name")
    )
    return shots.withColumn("team_name", team_name)


def shot_counts() -> list[Column]:
    return [count("*").alias("num_shots"), count_if("is_goal").alias("num_goals")]
