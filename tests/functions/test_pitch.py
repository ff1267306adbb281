import math

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    evaluate,
    get_physical_plan,
    collect_sorted_rows,
)
from weirstone.functions import numbers
from weirstone.functions.pitch import Pitch, has_tag, match_minute
from weirstone.workspace import literal_frame

PITCH_POSITIONS = [(90, 60), (100, 60), (100, 0), (110, 60), (80, 35), (None, 60)]


def test_shot_distance_and_angle_match_reference_geometry(spark):
    def compute_distance_and_angle(x, y):
        if x is None:
            return None, None
        dx, dy = (100 - x) * 1.05, (60 - y) * 0.68
        angle_between_posts = math.degrees(
            math.atan2(dy + 3.66, abs(dx)) - math.atan2(dy - 3.66, abs(dx))
        )
        return math.hypot(dx, dy), math.copysign(angle_between_posts, dx)

    positions = literal_frame(spark, PITCH_POSITIONS, "x bigint, y bigint")
    actual = positions.select(
        Pitch().shot_distance("x", "y"), Pitch().shot_angle("x", "y")
    )
    assert_same_rows(
        collect_sorted_rows(actual),
        [compute_distance_and_angle(*position) for position in PITCH_POSITIONS],
    )


def test_registered_functions_use_custom_dimensions_and_are_inlined(spark):
    Pitch(length=120, x_units=60).register(spark, distance="yards", angle="view")
    positions = spark.range(80, 101, 10).selectExpr("id AS x", "60 AS y")
    close_shots = spark.sql(
        "SELECT yards(x, y) FROM {positions} WHERE view(x, y) > 15", positions=positions
    )
    assert collect_sorted_rows(close_shots) == [(0.0,), (20.0,)]
    assert "SQRT" in get_physical_plan(
        close_shots
    ) and "Python" not in get_physical_plan(close_shots)


def test_match_minute_rounds_up(spark):
    cases = {
        ("1H", 0.0): 0,
        ("1H", 60.0): 1,
        ("2H", 60.1): 47,
        ("E2", 1.0): 106,
        (None, 1.0): 121,
        ("1h", 1.0): 121,
    }
    cases |= {("1H", math.nan): None, ("1H", math.inf): None, ("1H", None): None}
    match_times = literal_frame(spark, cases, "period string, seconds double")
    minutes = match_times.select(match_minute(col("period"), col("seconds"))).collect()
    assert [minute for (minute,) in minutes] == list(cases.values())


def test_has_tag_returns_false_instead_of_null_for_missing_tag(spark):
    tags = [None, [], [None], [{"id": None}], [{"id": None}, {"id": 101}]]
    assert evaluate(
        spark, lambda column: has_tag(column, 101), tags, "array<struct<id: bigint>>"
    ) == [False] * 4 + [True]


def test_sigmoid_and_log_loss_are_stable_for_extreme_log_odds(spark):
    log_odds = [-1e6, 0.0, 1e6]
    assert evaluate(spark, numbers.sigmoid, log_odds, "double") == [0.0, 0.5, 1.0]
    losses = evaluate(
        spark, lambda column: numbers.log_loss(column, lit(True)), log_odds, "double"
    )
    assert losses == pytest.approx([1e6, math.log(2), 0.0])
