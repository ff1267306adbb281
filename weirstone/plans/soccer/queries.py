"""Soccer query entry points that run against the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_from_arrays
from pyspark.sql.types import LongType

from weirstone.functions.records import parse_as
from weirstone.operators.logistic import LogisticModel, deduplicate_examples
from weirstone.plans.soccer import expected_goals, reports, streams
from weirstone.plans.soccer.shots import (
    STANDARD_PITCH,
    describe_fixtures,
    select_penalties,
    select_shots,
)
from weirstone.sources.bucket import read_bucket
from weirstone.sources.datasets import read_dataset, stream_dataset
from weirstone.sources.lines import object_lines
from weirstone.sources.loads import csv_records
from weirstone.workspace import scratch_database

TAG_NAMES_OBJECT = "soccer/tag_names.csv"


def penalty_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players with at least five penalty attempts by success rate."""
    penalties = select_penalties(read_dataset(spark, data_dir, "match_events"))
    return reports.rank_penalty_takers(penalties, _read_players(spark, data_dir))


def shot_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the goal rate by shot distance, in one-metre bins."""
    return reports.goals_by_distance(_read_shots(spark, data_dir))


def shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goal model features per shot, and register the ``shot_distance`` and ``shot_angle`` SQL functions."""
    STANDARD_PITCH.register(spark)
    shots = _read_shots(spark, data_dir).join(
        _read_fixtures(spark, data_dir), "match_id", "left"
    )
    return shots.select(
        "id",
        "split",
        "shot_type",
        "is_goal",
        "shot_distance",
        "shot_angle",
        "match_minute",
    )


def clear_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's clear chances (open-play shots with a large shot angle) and the resulting goals."""
    return reports.count_clear_chances(read_dataset(spark, data_dir, "match_events"))


def goals_by_match_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shots and goals by competition and match minute."""
    return reports.goals_by_minute(
        _read_shots(spark, data_dir), _read_fixtures(spark, data_dir)
    )


def event_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags by event type, with tag names from the bucket's lookup file."""
    tag_records = csv_records(
        object_lines(
            read_bucket(spark, data_dir).filter(col("name") == TAG_NAMES_OBJECT)
        )
    )
    record = map_from_arrays("names", "fields")
    tag_names = tag_records.select(
        parse_as(record["tag_id"], LongType()).alias("tag_id"),
        record["tag_name"].alias("tag_name"),
    )
    return reports.count_tags(read_dataset(spark, data_dir, "match_events"), tag_names)


def expected_goals_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the goal model, then evaluate it on the training set by shot type."""
    examples = deduplicate_examples(_read_labelled_shots(spark, data_dir, "train"))
    model_name = _scratch_model_name(spark)
    expected_goals.train_goal_model(examples, model_name)
    return expected_goals.evaluate_by_shot_type(
        LogisticModel.load(spark, model_name), examples
    )


def expected_goals_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of distance, angle and penalties on the odds of a goal."""
    return expected_goals.fit_goal_coefficients(
        _read_labelled_shots(spark, data_dir, "train")
    )


def expected_goals_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the goal model on the holdout competition."""
    model = LogisticModel.load(spark, _train_goal_model(spark, data_dir))
    return expected_goals.evaluate_goal_model(
        model, _read_labelled_shots(spark, data_dir, "holdout")
    )


def expected_goals_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted goal probabilities with observed goal rates on the holdout set."""
    model = LogisticModel.load(spark, _train_goal_model(spark, data_dir))
    return expected_goals.compute_calibration(
        model, _read_labelled_shots(spark, data_dir, "holdout")
    )


def unlikely_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goals with the lowest predicted probability in the holdout competition."""
    model = LogisticModel.load(spark, _train_goal_model(spark, data_dir))
    events = read_dataset(spark, data_dir, "match_events")
    return expected_goals.rank_unlikely_goals(
        model, events, _read_fixtures(spark, data_dir), _read_players(spark, data_dir)
    )


def player_goals_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by goals scored relative to expected goals."""
    model = LogisticModel.load(spark, _train_goal_model(spark, data_dir))
    return expected_goals.rank_finishers(
        model, _read_shots(spark, data_dir), _read_players(spark, data_dir)
    )


def penalty_success_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events, deduplicating redeliveries, and return the final penalty ranking."""
    table = f"{scratch_database(spark, 'soccer')}.penalty_ranking"
    events = stream_dataset(spark, data_dir, "match_events")
    streams.maintain_penalty_ranking(
        events, _read_players(spark, data_dir), table
    ).awaitTermination()
    return spark.table(table)


def shot_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming inference on all shots and return expected goals per match and team."""
    model_name = _train_goal_model(spark, data_dir)
    table = f"{scratch_database(spark, 'soccer')}.team_expected_goals"
    events = stream_dataset(spark, data_dir, "match_events")
    streams.maintain_expected_goals(events, model_name, table).awaitTermination()
    return spark.table(table)


def _read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "soccer_players")


def _read_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_shots(read_dataset(spark, data_dir, "match_events"))


def _read_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = read_dataset(spark, data_dir, "soccer_matches")
    return describe_fixtures(
        matches, read_dataset(spark, data_dir, "soccer_competitions")
    )


def _read_labelled_shots(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return expected_goals.select_labelled_shots(
        _read_shots(spark, data_dir), _read_fixtures(spark, data_dir), split
    )


def _scratch_model_name(spark: SparkSession) -> str:
    return f"{scratch_database(spark, 'models')}.expected_goals_model"


def _train_goal_model(spark: SparkSession, data_dir: str) -> str:
    """Train the model, save it to a scratch database and return the model name."""
    model_name = _scratch_model_name(spark)
    expected_goals.train_goal_model(
        _read_labelled_shots(spark, data_dir, "train"), model_name
    )
    return model_name
