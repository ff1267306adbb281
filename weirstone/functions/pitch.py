"""Pitch geometry, match clock and tag expressions for soccer match events."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    create_map,
    expr,
    lit,
    try_add,
    try_element_at,
    when,
)

from weirstone.functions.numbers import is_finite

# The match minute at which each period starts. Any other period is treated as the shoot-out.
PERIOD_START_MINUTES = {"1H": 0, "2H": 45, "E1": 90, "E2": 105}
SHOOT_OUT_MINUTE = 120


@dataclass(frozen=True)
class Pitch:
    """Mapping from feed coordinates to metres: ``x_units`` span ``length`` metres and ``y_units`` span ``width``."""

    length: float = 105
    x_units: float = 100
    width: float = 68
    y_units: float = 100
    goal_x: float = 100
    goal_y: float = 60
    goal_width: float = 7.32

    def shot_distance(self, x: str, y: str) -> Column:
        """Return the distance in metres from the position in columns ``x`` and ``y`` to the centre of the goal."""
        return expr(self._distance_sql(x, y))

    def shot_angle(self, x: str, y: str) -> Column:
        """Return the angle in degrees that the goal mouth spans from the position; negative behind the goal line."""
        return expr(self._angle_sql(x, y))

    def register(
        self,
        spark: SparkSession,
        distance: str = "shot_distance",
        angle: str = "shot_angle",
    ) -> None:
        """Register both metrics as temporary SQL UDFs, e.g. ``WHERE shot_angle(x, y) > 30``. Spark inlines them."""
        for name, body in (
            (distance, self._distance_sql("x", "y")),
            (angle, self._angle_sql("x", "y")),
        ):
            signature = "IDENTIFIER(:name)(x DOUBLE, y DOUBLE) RETURNS DOUBLE"
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}",
                {"name": name},
            )

    def _legs_sql(self, x: str, y: str) -> tuple[str, str]:
        return (
            f"(({self.goal_x}D - {x}) * {self.length}D / {self.x_units}D)",
            f"(({self.goal_y}D - {y}) * {self.width}D / {self.y_units}D)",
        )

    def _distance_sql(self, x: str, y: str) -> str:
        dx, dy = self._legs_sql(x, y)
        return f"sqrt({dx} * {dx} + {dy} * {dy})"

    def _angle_sql(self, x: str, y: str) -> str:
        dx, dy = self._legs_sql(x, y)
        half_width_squared = (self.goal_width / 2) ** 2
        return f"degrees(atan2({self.goal_width}D * {dx}, {dx} * {dx} + {dy} * {dy} - {half_width_squared}D))"


def has_tag(tags: Column, tag_id: int) -> Column:
    """Check whether an array of ``struct<id>`` contains ``tag_id``. Never null, so it can be used as a label."""
    return coalesce(array_contains(tags["id"], tag_id), lit(False))


def match_minute(period: Column, seconds: Column) -> Column:
    """Return the match clock minute, including added time, or null if ``seconds`` is null or not finite."""
    period_starts = create_map(
        *[lit(item) for pair in PERIOD_START_MINUTES.items() for item in pair]
    )
    start_minute = coalesce(
        try_element_at(period_starts, period), lit(SHOOT_OUT_MINUTE)
    )
    return when(is_finite(seconds), try_add(ceil(seconds / 60), start_minute))
