"""Expected-goals (xG) model that predicts goal probability from shot type, distance and angle."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, isnotnull, least, lit

from weirstone.functions.numbers import log_loss, sigmoid
from weirstone.functions.pitch import Pitch
from weirstone.operators.logistic import (
    EXAMPLE_COUNT,
    LOG_ODDS,
    LogisticModel,
    fit_logistic,
)
from weirstone.plans.soccer.shots import (
    FREE_KICK_SHOT,
    PENALTY,
    STANDARD_PITCH,
    filter_by_split,
    select_shots,
    shot_counts,
    with_player_name,
    with_team_name,
)
from weirstone.sources.catalog import TableExistsError
from weirstone.workspace import literal_frame

logger = logging.getLogger(__name__)

LABEL = "is_goal"


def select_labelled_shots(
    shots: DataFrame, fixtures: DataFrame, split: str
) -> DataFrame:
    """Select the label and feature columns for shots in ``split`` that have a position."""
    shots_with_position = filter_by_split(shots, fixtures, split).filter(
        isnotnull("shot_angle")
    )
    return shots_with_position.select(LABEL, "shot_type", "shot_distance", "shot_angle")


def train_goal_model(training_shots: DataFrame, name: str) -> None:
    """Fit the model and save it as ``name``. An existing model of that name is never overwritten."""
    spark = training_shots.sparkSession
    if spark.catalog.tableExists(name):
        raise TableExistsError(f"The model {name} already exists")
    fit_logistic(training_shots, LABEL).model.save(spark, name)


def evaluate_by_shot_type(model: LogisticModel, examples: DataFrame) -> DataFrame:
    """Compute actual goals, expected goals and mean log loss by shot type from deduplicated, weighted examples."""
    example_count = col(EXAMPLE_COUNT)
    log_odds = col(LOG_ODDS)
    return (
        model.with_log_odds(examples)
        .groupBy("shot_type")
        .agg(
            F.sum(example_count).alias("num_shots"),
            F.sum(example_count * col(LABEL).cast("int")).alias("num_goals"),
            F.sum(example_count * sigmoid(log_odds)).alias("expected_goals"),
            (
                F.sum(example_count * log_loss(log_odds, col(LABEL)))
                / F.sum(example_count)
            ).alias("log_loss"),
        )
    )


def compute_calibration(
    model: LogisticModel, shots: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute actual and expected goals per predicted probability bin. They agree if the model is well calibrated."""
    bin_index = least(floor(sigmoid(col(LOG_ODDS)) * num_bins), lit(num_bins - 1))
    binned_shots = model.with_log_odds(shots).groupBy(
        (bin_index / num_bins).alias("probability_from")
    )
    return binned_shots.agg(*shot_counts(), _expected_goals()).orderBy(
        "probability_from"
    )


def evaluate_goal_model(model: LogisticModel, shots: DataFrame) -> DataFrame:
    """Return one row with actual and expected goals, mean log loss, ROC AUC and the AUC grade."""
    column_mapping = {
        "examples": "num_shots",
        "positives": "num_goals",
        "expected_positives": "expected_goals",
    }
    return model.evaluate(shots).withColumnsRenamed(column_mapping)


def rank_unlikely_goals(
    model: LogisticModel,
    events: DataFrame,
    fixtures: DataFrame,
    players: DataFrame,
    teams: DataFrame | None = None,
    pitch: Pitch = STANDARD_PITCH,
) -> DataFrame:
    """Rank non-penalty goals in the holdout competition by ascending predicted probability."""
    goals = filter_by_split(
        select_shots(events, pitch, [FREE_KICK_SHOT]).filter(LABEL), fixtures, "holdout"
    )
    predictions = model.predict(
        with_player_name(with_team_name(goals, teams), players)
    ).select(
        col(f"predicted_{LABEL}_probs")[0]["prob"].alias("predicted_goal_prob"),
        "player_id",
        "player_name",
        "team_name",
        "match_date",
        "match_label",
        "match_minute",
        "shot_type",
        LABEL,
        "shot_distance",
        "shot_angle",
    )
    return predictions.orderBy("predicted_goal_prob", "player_id")


def rank_finishers(
    model: LogisticModel, shots: DataFrame, players: DataFrame
) -> DataFrame:
    """Rank players by actual minus expected goals, highest first."""
    totals = (
        model.with_log_odds(shots)
        .groupBy("player_id")
        .agg(*shot_counts(), _expected_goals())
    )
    goals_over_expected = (col("num_goals") - col("expected_goals")).alias(
        "goals_over_expected"
    )
    player_stats = with_player_name(totals, players).select(
        "player_id",
        "player_name",
        "num_shots",
        "num_goals",
        "expected_goals",
        goals_over_expected,
    )
    return player_stats.orderBy(desc("goals_over_expected"), "player_id")


def fit_goal_coefficients(training_shots: DataFrame) -> DataFrame:
    """Fit a logistic regression on distance (metres), angle (degrees) and a penalty flag, and return its coefficients.

    Convergence status is logged and stored as ``converged`` in the metadata of the ``weight`` column.
    """
    is_penalty = col("shot_type").eqNullSafe(PENALTY).cast("int").alias("is_penalty")
    examples = training_shots.select(LABEL, "shot_distance", "shot_angle", is_penalty)
    fit = fit_logistic(examples, LABEL)
    model = fit.model
    logger.info(
        "The fit on %d shots %s",
        fit.examples,
        "converged" if model.converged else "did not converge",
    )
    terms = [(slot.feature, model.weights[slot.slot]) for slot in model.encoding.slots]
    coefficients = literal_frame(
        examples.sparkSession,
        [("intercept", model.intercept), *terms],
        "term string, weight double",
    )
    return coefficients.withMetadata("weight", {"converged": model.converged})


def _expected_goals() -> Column:
    return F.sum(sigmoid(col(LOG_ODDS))).alias("expected_goals")
