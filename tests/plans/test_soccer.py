import json
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    at,
    case_id,
    make_dataset_df,
    logistic,
    fit_logistic_regression,
    pairwise_auc,
    collect_records,
    collect_sorted_rows,
    run_sql,
)
from weirstone.functions.pitch import Pitch
from weirstone.operators.encoding import Encoding, Slot
from weirstone.operators.logistic import LogisticModel, deduplicate_examples
from weirstone.plans.soccer import expected_goals, queries, reports, sql
from weirstone.plans.soccer.analysis import MatchFiles, run_match_analysis
from weirstone.plans.soccer.shots import describe_fixtures, select_penalties
from weirstone.sources.catalog import TableExistsError
from weirstone.workspace import literal_frame

GOAL_TAGS = [{"id": 101}]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.penalty_success, sql.PENALTY_SUCCESS),
        (queries.penalty_success_stream, sql.PENALTY_SUCCESS_OF_DISTINCT_EVENTS),
        (queries.shot_distance_histogram, sql.SHOT_DISTANCE_HISTOGRAM),
        (queries.shot_features, sql.SHOT_FEATURES),
        (queries.goals_by_match_minute, sql.GOALS_BY_MATCH_MINUTE),
        (queries.clear_chances, sql.CLEAR_CHANCES),
        (queries.event_tag_counts, sql.EVENT_TAG_COUNTS),
    ],
    ids=case_id,
)
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_penalty_ranking_requires_five_attempts_and_sorts_by_rate_then_attempts(spark):
    attempts_by_player = {
        1: [GOAL_TAGS] * 4,
        2: [GOAL_TAGS * 2] * 5,
        3: [GOAL_TAGS] * 6,
        None: [GOAL_TAGS, None, [], [{"id": None}], [{"id": 7}]],
    }
    events = [
        {
            "id": 1,
            "player_id": player_id,
            "event_name": "Free Kick",
            "sub_event_name": "Penalty",
            "tags": tags,
        }
        for player_id, attempts in attempts_by_player.items()
        for tags in attempts
    ]
    players = [
        {"wy_id": 2, "last_name": "Solo"},
        {"wy_id": 3, "first_name": "Ana", "last_name": "Lee"},
    ]
    ranking_df = reports.rank_penalty_takers(
        select_penalties(make_dataset_df(spark, "match_events", events)),
        make_dataset_df(spark, "soccer_players", players),
    )
    assert ranking_df.collect() == [
        (3, "Ana Lee", 6, 6, 1.0),
        (2, None, 5, 5, 1.0),
        (None, None, 5, 1, 0.2),
    ]


def test_distance_bins_round_half_up_and_filter_on_unrounded_distance(spark):
    rows = [(50.0, False), (50.4, True), (2.5, True), (3.49, False), (None, True)]
    shots_df = literal_frame(spark, rows, "shot_distance double, is_goal boolean")
    assert reports.goals_by_distance(shots_df).collect() == [
        (3, 2, 1, 0.5),
        (50, 1, 0, 0.0),
    ]


def test_unlikely_goals_resolves_team_name_and_excludes_penalty_kicks(spark):
    def make_goal(team_id, event_name="Shot", sub_event_name="Shot", match_id=1, x=90):
        positions = [{"x": x, "y": 60}]
        return {
            "team_id": team_id,
            "match_id": match_id,
            "event_name": event_name,
            "sub_event_name": sub_event_name,
            "tags": GOAL_TAGS,
            "positions": positions,
        }

    events = [
        make_goal(1),
        make_goal(2, x=80),
        make_goal(9, x=None),
        make_goal(1, "Free Kick", "Penalty"),
        make_goal(1, match_id=2),
    ]
    teams = {
        "home_team_id": 1,
        "home_team_name": "Home",
        "away_team_id": 2,
        "away_team_name": "Away",
    }
    matches = [
        {"wy_id": n, "competition_id": n, "date_utc": at(-1), **teams} for n in (1, 2)
    ]
    competitions = [
        {"wy_id": 1, "name": "World Cup"},
        {"wy_id": 2, "name": "world cup"},
    ]
    model = LogisticModel(
        "is_goal",
        Encoding((Slot("shot_distance", None, 0, fill_value=15.0),)),
        0.0,
        (-0.1,),
    )
    ranking_df = expected_goals.rank_unlikely_goals(
        model,
        make_dataset_df(spark, "match_events", events),
        describe_fixtures(
            make_dataset_df(spark, "soccer_matches", matches),
            make_dataset_df(spark, "soccer_competitions", competitions),
        ),
        make_dataset_df(spark, "soccer_players", []),
    )
    assert ranking_df.select(
        "team_name", "shot_distance", col("match_date").cast("string")
    ).collect() == [
        ("Away", 21.0, "2024-03-03"),
        (None, None, "2024-03-03"),
        ("Home", 10.5, "2024-03-03"),
    ]


def test_match_analysis_reads_camel_case_feed_with_teams_file(
    spark, database, tmp_path
):
    shot = {
        "playerId": 1,
        "teamId": 2,
        "eventName": "Shot",
        "subEventName": "Shot",
        "positions": [{"y": 60, "x": 90}],
    }
    feed = {
        "match_events": [
            {
                **shot,
                "matchId": match_id,
                "matchPeriod": "2H",
                "eventSec": 61,
                "tags": tags,
            }
            for match_id, tags in [
                (1, GOAL_TAGS),
                (2, GOAL_TAGS),
                (2, []),
                (2, []),
                (2, []),
            ]
        ],
        "soccer_matches": [
            {"wyId": n, "competitionId": n, "dateutc": "2018-07-15 01:00:00"}
            for n in (1, 2)
        ],
        "soccer_competitions": [
            {"wyId": 1, "name": "World Cup"},
            {"wyId": 2, "name": "League"},
        ],
        "soccer_players": [{"wyId": 1, "firstName": "Ana", "lastName": "Lee"}],
        "soccer_teams": [{"wyId": 2, "name": "Rovers"}],
    }
    for name, records in feed.items():
        (tmp_path / name).write_text("\n".join(map(json.dumps, records)))
    (tmp_path / "tag_names").write_text("tag_id,tag_name\n101,goal")
    files = MatchFiles(**{path.name: str(path) for path in tmp_path.iterdir()})
    run_match_analysis(
        spark,
        files,
        database,
        pitch=Pitch(length=120),
        table_names={"unlikely_goals": "surprises"},
    )
    assert collect_sorted_rows(
        spark.table(f"{database}.surprises").drop("shot_angle")
    ) == [
        (
            pytest.approx(0.25),
            1,
            "Ana Lee",
            "Rovers",
            date(2018, 7, 15),
            None,
            47,
            "Shot",
            True,
            12.0,
        )
    ]


def test_model_encodes_null_shot_type_as_category_and_scores_shots_without_position(
    spark, database
):
    schema = (
        "is_goal boolean, shot_type string, shot_distance double, shot_angle double"
    )
    train_rows = [
        (i < num_goals, shot_type, 9.0, 40.0)
        for shot_type, num_goals in [("Shot", 1), (None, 3)]
        for i in range(4)
    ]
    examples = deduplicate_examples(literal_frame(spark, train_rows, schema))
    expected_goals.train_goal_model(examples, f"{database}.model")
    model = LogisticModel.load(spark, f"{database}.model")
    metrics = collect_sorted_rows(
        expected_goals.evaluate_by_shot_type(model, examples).drop("log_loss")
    )
    assert metrics == [(None, 4, 3, pytest.approx(3)), ("Shot", 4, 1, pytest.approx(1))]

    scoring_rows = [(True, "Shot", None, None, None), (False, None, 9.0, None, 7)]
    shots_df = literal_frame(spark, scoring_rows, f"{schema}, player_id bigint")
    finishers_df = expected_goals.rank_finishers(
        model, shots_df, make_dataset_df(spark, "soccer_players", [])
    )
    goals_over_expected = finishers_df.select(
        "player_id", "goals_over_expected"
    ).collect()
    assert goals_over_expected == [
        (None, pytest.approx(0.75)),
        (7, pytest.approx(-0.75)),
    ]


def test_training_does_not_overwrite_existing_model(spark, database):
    shots_df = literal_frame(
        spark, [(True, 5.0), (False, 5.0)], "is_goal boolean, shot_distance double"
    )
    expected_goals.train_goal_model(shots_df, f"{database}.model")
    with pytest.raises(TableExistsError):
        expected_goals.train_goal_model(shots_df, f"{database}.model")


@pytest.fixture(scope="module")
def shots(large_data_dir) -> pd.DataFrame:
    """Return all shots with goal probability (``chance``) and log loss (``loss``) from a reference model.

    The reference model is an independent maximum-likelihood fit.
    """
    shots_pdf = pd.DataFrame(run_sql(sql.SHOTS_WITH_CONTEXT, large_data_dir))
    shots_pdf["is_training"] = (
        shots_pdf.split == "train"
    ) & shots_pdf.shot_angle.notna()
    geometry_pdf = shots_pdf[["shot_distance", "shot_angle"]]
    shot_type_dummies = pd.get_dummies(shots_pdf.shot_type, dummy_na=True)
    design_matrix = np.column_stack(
        [
            geometry_pdf.fillna(geometry_pdf[shots_pdf.is_training].mean()),
            shot_type_dummies,
        ]
    ).astype(float)
    weights = fit_logistic_regression(
        design_matrix[shots_pdf.is_training],
        shots_pdf.is_goal[shots_pdf.is_training].to_numpy(float),
    )
    shots_pdf["chance"] = logistic(design_matrix @ weights)
    shots_pdf["loss"] = -np.log(
        np.where(shots_pdf.is_goal, shots_pdf.chance, 1 - shots_pdf.chance)
    )
    return shots_pdf


def assert_totals_match(result, shots_pdf, group_keys):
    aggregations = {
        "num_shots": ("id", "size"),
        "num_goals": ("is_goal", "sum"),
        "expected_goals": ("chance", "sum"),
    }
    expected = (
        shots_pdf.groupby(group_keys, dropna=False)
        .agg(**aggregations)
        .reset_index()
        .sort_values(group_keys)
    )
    actual = pd.DataFrame(result).sort_values(group_keys)
    assert (
        actual[["num_shots", "num_goals"]].values.tolist()
        == expected[["num_shots", "num_goals"]].values.tolist()
    )
    error_per_shot = (
        np.abs(actual.expected_goals.values - expected.expected_goals.values)
        / expected.num_shots.values
    )
    assert error_per_shot.max() < 0.002


def test_training_converges_to_maximum_likelihood(spark, large_data_dir, shots):
    metrics = collect_records(queries.expected_goals_train(spark, large_data_dir))
    train_pdf = shots[shots.is_training]
    assert_totals_match(metrics, train_pdf, ["shot_type"])
    assert sum(row["log_loss"] * row["num_shots"] for row in metrics) == pytest.approx(
        train_pdf.loss.sum(), rel=1e-5
    )


def test_coefficients_match_reference_model(spark, large_data_dir, shots):
    train_pdf = shots[shots.is_training].assign(
        intercept=1, is_penalty=lambda pdf: pdf.shot_type == "Penalty"
    )
    terms = ["intercept", "shot_distance", "shot_angle", "is_penalty"]
    weights = fit_logistic_regression(
        train_pdf[terms].to_numpy(float), train_pdf.is_goal.to_numpy(float)
    )
    coefficients_df = queries.expected_goals_coefficients(spark, large_data_dir)
    assert coefficients_df.schema["weight"].metadata == {"converged": True}
    assert dict(coefficients_df.collect()) == pytest.approx(
        dict(zip(terms, weights, strict=True)), rel=1e-6
    )


def test_evaluation_uses_only_held_out_shots(spark, large_data_dir, shots):
    holdout_pdf = shots[(shots.split == "holdout") & shots.shot_angle.notna()]
    [result] = queries.expected_goals_evaluate(spark, large_data_dir).collect()
    assert result[:2] == (len(holdout_pdf), holdout_pdf.is_goal.sum())
    expected = (
        holdout_pdf.chance.sum(),
        holdout_pdf.loss.mean(),
        pairwise_auc(holdout_pdf.chance, holdout_pdf.is_goal),
    )
    assert result[2:5] == pytest.approx(expected, rel=1e-3)


def test_calibration_bins_match_reference_model(spark, large_data_dir, shots):
    holdout_pdf = shots[(shots.split == "holdout") & shots.shot_angle.notna()]
    binned_pdf = holdout_pdf.assign(
        probability_from=np.floor(holdout_pdf.chance * 10) / 10
    )
    result = collect_records(queries.expected_goals_calibration(spark, large_data_dir))
    assert_totals_match(result, binned_pdf, ["probability_from"])


def test_unlikely_goals_are_scored_and_sorted(spark, large_data_dir, shots):
    is_penalty_kick = (shots.event_name == "Free Kick") & (shots.shot_type == "Penalty")
    goals_pdf = shots[(shots.split == "holdout") & shots.is_goal & ~is_penalty_kick]
    result = collect_records(queries.unlikely_goals(spark, large_data_dir))
    probabilities = [row["predicted_goal_prob"] for row in result]
    assert probabilities == sorted(probabilities)
    assert probabilities == pytest.approx(sorted(goals_pdf.chance), abs=0.002)
    assert Counter(row["shot_type"] for row in result) == Counter(goals_pdf.shot_type)


def test_finishers_are_ranked_by_goals_over_expected(spark, large_data_dir, shots):
    result = collect_records(queries.player_goals_over_expected(spark, large_data_dir))
    assert_totals_match(result, shots, ["player_id"])
    goals_over_expected = [row["goals_over_expected"] for row in result]
    assert goals_over_expected == sorted(
        (row["num_goals"] - row["expected_goals"] for row in result), reverse=True
    )


def test_streaming_expected_goals_match_reference_model(spark, large_data_dir, shots):
    assert_totals_match(
        collect_records(queries.shot_scoring_stream(spark, large_data_dir)),
        shots,
        ["match_id", "team_id"],
    )
