"""Feature tables of first visits, labelled by whether the visitor buys on a later visit.

The label looks at visits of every date, also those after the end of a split. That is what it means, but it lets
later data into training; ``summarise_splits`` shows how many labels depend on it.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import LongType

from weirstone.functions.records import parse_as
from weirstone.operators.joins import join_summary

DateRanges = Mapping[str, tuple[str, str]]

LABEL = "will_buy_on_return_visit"
VISITOR_ID_COL = "full_visitor_id"
# The first and last day of each split, as yyyyMMdd.
SPLITS: DateRanges = {
    "train": ("20160801", "20170430"),
    "evaluate": ("20170501", "20170630"),
    "predict": ("20170701", "20170801"),
}


def is_first_visit() -> Column:
    return col("totals.new_visits") == 1


def is_return_purchase() -> Column:
    """A visit with a transaction that is not the visitor's first, which the feed marks with a null."""
    return isnull("totals.new_visits") & (col("totals.transactions") > 0)


def counter(name: str) -> Column:
    """One of a visit's totals. The feed writes null for zero."""
    return coalesce(col("totals")[name], lit(0)).alias(name)


def hit_count() -> Column:
    """The number of hits, counted on one small field so that the rest of the array is not read."""
    return coalesce(array_size("hits.ecommerce_action.action_type"), lit(0))


def furthest_step() -> Column:
    """The highest checkout step among a row's hits, found without exploding them. Null if none has a step."""
    actions = array_distinct("hits.ecommerce_action.action_type")
    return array_max(transform(actions, lambda action: parse_as(action, LongType())))


def categorical_features() -> list[Column]:
    """The text features: how the visitor came, on what device and from which country."""
    copied = [
        "traffic_source.source",
        "traffic_source.medium",
        "channel_grouping",
        "device.device_category",
    ]
    return [
        *map(col, copied),
        coalesce("geo_network.country", lit("")).alias("country"),
    ]


def first_visits(sessions: DataFrame, splits: DateRanges = SPLITS) -> DataFrame:
    """The first visits dated within one of the ranges, with its name as ``split``."""
    within = {name: col("visit_date").between(*days) for name, days in splits.items()}
    split = coalesce(*[when(is_within, name) for name, is_within in within.items()])
    return sessions.filter(is_first_visit() & reduce(or_, within.values())).withColumn(
        "split", split
    )


def return_buyers(sessions: DataFrame) -> DataFrame:
    """The distinct visitors who bought on a return visit, on any date."""
    return sessions.filter(is_return_purchase()).select(VISITOR_ID_COL).distinct()


def with_label(visits: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add the 0/1 label. Only the buyers are joined, who are a small share of all visitors."""
    return join_summary(
        visits, buyers.withColumn(LABEL, lit(1).cast("long")), [VISITOR_ID_COL]
    ).fillna({LABEL: 0})


def baseline_features(visits: DataFrame, buyers: DataFrame) -> DataFrame:
    """Whether each of the first visits bounced and how long it lasted."""
    behaviour = [counter("bounces"), counter("time_on_site")]
    return with_label(
        visits.select(VISITOR_ID_COL, "visit_id", "split", *behaviour), buyers
    )


def rich_features(
    visits: DataFrame, buyers: DataFrame, id_separator: str = "-"
) -> DataFrame:
    """Checkout progress, behaviour, origin, device and country of each first visit that has a hit.

    Rows of a visit that agree on everything but their hits merge into one. Missing page views count as zero in
    training only; elsewhere they stay null and the model fills in its mean.
    """
    described = visits.filter(hit_count() > 0).select(
        VISITOR_ID_COL,
        concat(VISITOR_ID_COL, lit(id_separator), col("visit_id").cast("string")).alias(
            "unique_session_id"
        ),
        "split",
        furthest_step().alias("step"),
        counter("bounces"),
        counter("time_on_site"),
        "totals.pageviews",
        *categorical_features(),
    )
    identity = ["unique_session_id", "split", LABEL]
    traits = described.drop(VISITOR_ID_COL, "step", *identity).columns
    merged = (
        with_label(described, buyers)
        .groupBy(*identity, *traits)
        .agg(F.max("step").alias("step"))
    )
    pageviews = coalesce("pageviews", when(col("split") == "train", 0))
    return merged.withColumn("pageviews", pageviews).select(
        *identity, col("step").alias("latest_ecommerce_progress"), *traits
    )


def summarise_splits(sessions: DataFrame, splits: DateRanges = SPLITS) -> DataFrame:
    """Per split: its size, its class balance, labels that rest on later purchases, and visitors shared with others."""
    dated_within = {
        name: col("visit_date").between(*days) for name, days in splits.items()
    }
    visits_by_split = [
        struct(
            lit(name).alias("split"),
            lit(splits[name][1]).alias("last_day"),
            count_if(is_first_visit() & is_within).alias("visits"),
        )
        for name, is_within in dated_within.items()
    ]
    visitors = (
        sessions.filter(is_first_visit() | is_return_purchase())
        .groupBy(VISITOR_ID_COL)
        .agg(
            F.min(when(is_return_purchase(), col("visit_date"))).alias(
                "first_purchase"
            ),
            F.filter(array(*visits_by_split), lambda entry: entry["visits"] > 0).alias(
                "splits"
            ),
        )
    )

    def visits_where(condition: Column) -> Column:
        return F.sum(when(condition, col("visits")).otherwise(0))

    positives = visits_where(isnotnull("first_purchase"))
    memberships = visitors.select(
        "first_purchase",
        (array_size("splits") > 1).alias("is_shared"),
        inline("splits"),
    )
    return memberships.groupBy("split").agg(
        F.sum("visits").alias("first_visits"),
        count("*").alias("visitors"),
        positives.alias("positives"),
        (positives / F.sum("visits")).alias("positive_rate"),
        visits_where(col("first_purchase") > col("last_day")).alias("future_positives"),
        count_if("is_shared").alias("shared_visitors"),
    )
