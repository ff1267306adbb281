"""The event explore, which joins site events to sessions and users. Events are sessionized by user and calendar day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    dayofmonth,
    isnotnull,
    lit,
    lpad,
    month,
    to_date,
    when,
    year,
)

from weirstone.functions.times import seconds_between
from weirstone.operators.explore import Explore
from weirstone.operators.fields import Dimension, DistinctCount, Join, Measure, View

FUNNEL_STEPS = ("view", "click", "signup", "purchase")


def build_session_table(events: DataFrame) -> DataFrame:
    """Compute each session's start, end, event count and first timestamp for each funnel step."""
    first_step_times = [
        F.min(when(col("event_type") == step, col("ts"))).alias(f"first_{step}")
        for step in FUNNEL_STEPS
    ]
    sessions = (
        events.filter(isnotnull("user_id") & isnotnull("ts"))
        .groupBy("user_id", to_date("ts").alias("day"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("event_count"),
            *first_step_times,
        )
    )
    return sessions.select(
        _session_id(col("user_id"), col("day")).alias("session_id"), "*"
    ).drop("day")


def build_event_explore(events: DataFrame, customers: DataFrame) -> Explore:
    """Build the explore joining events to sessions and users. Session facts and funnel share one view and one join."""
    events_view = View(
        "events",
        events,
        dimensions={
            "session_id": Dimension(
                _session_id(col("events.user_id"), to_date("events.ts"))
            )
        },
        measures={
            "event_count": Measure("count", lit(1)),
            "user_count": DistinctCount("events.user_id"),
        },
    )
    duration_seconds = seconds_between(
        col("sessions.session_start"), col("sessions.session_end")
    )
    sessions_view = View(
        "sessions",
        build_session_table(events),
        measures={
            "session_count": Measure("count", lit(1)),
            "purchasing_sessions": Measure("count", col("sessions.first_purchase")),
            "avg_session_seconds": Measure("average", duration_seconds),
        },
    )
    users_view = View(
        "users", customers, dimensions={"segment": Dimension(col("users.c_mktsegment"))}
    )
    joins = (
        Join(sessions_view, "events.session_id", "session_id"),
        Join(users_view, "events.user_id", "c_custkey"),
    )
    return Explore(events_view, joins)


def _session_id(user_id: Column, event_date: Column) -> Column:
    """Build a session id in the format ``<user_id>-<yyyyMMdd>``."""
    date_key = (
        year(event_date) * 10_000 + month(event_date) * 100 + dayofmonth(event_date)
    )
    return concat(
        user_id.cast("string"), lit("-"), lpad(date_key.cast("string"), 8, "0")
    )
