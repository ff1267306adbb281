"""Test queries against a brute-force Python join that aggregates each view's rows once per group."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows, at, make_failing_df, collect_sorted_rows
from weirstone.operators.explore import Explore
from weirstone.operators.fields import (
    DistinctCount,
    Join,
    Measure,
    Policies,
    RequestError,
    View,
)
from weirstone.operators.result_cache import FreshnessPolicy, ResultCache
from weirstone.workspace import literal_frame

# Maps each joined view to (source field, join key, whether the join is to-many).
JOINS = {
    "units": ("sales.link", "id", False),
    "products": ("units.link", "id", False),
    "basket": ("sales.group", "group", True),
    "reviews": ("products.group", "group", True),
}
AGGREGATES = {
    "count": len,
    "sum": lambda values: sum(values) if values else None,
    "average": lambda values: sum(values) / len(values) if values else None,
    "max": lambda values: max(values, default=None),
    "kinds": lambda values: len(set(values)),
}


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)

    def make_row(row_id):
        values = {
            "link": range(14),
            "group": range(4),
            "kind": "xy",
            "amount": (1, 1, 5),
        }
        return {"id": row_id} | {
            name: rng.choice([*choices, None]) for name, choices in values.items()
        }

    return {
        name: [make_row(row_id) for row_id in range(60 if name == "sales" else 12)]
        for name in ("sales", *JOINS)
    }


@pytest.fixture(scope="module")
def explore(spark, tables):
    def make_view(name):
        rows = [list(row.values()) for row in tables[name]]
        measures = {
            function: Measure(function, col(f"{name}.amount"))
            for function in AGGREGATES
        }
        df = literal_frame(
            spark, rows, "id int, link int, group int, kind string, amount int"
        )
        return View(
            name, df, measures=measures | {"kinds": DistinctCount(f"{name}.kind")}
        )

    joins = [
        Join(make_view(name), *join_spec, group_fields=("kind", "group"))
        for name, join_spec in JOINS.items()
    ]
    return Explore(make_view("sales"), tuple(joins))


def brute_force_query(tables, dimensions, measures, filters):
    def get_value(joined_row, field):
        view, column = field.split(".")
        return joined_row[view] and joined_row[view][column]

    def find_matches(name, key, key_value):
        return [
            row
            for row in tables[name]
            if key_value is not None and row[key] == key_value
        ] or [None]

    joined_rows = [{"sales": row} for row in tables["sales"]]
    for name, (source, key, _) in JOINS.items():
        joined_rows = [
            joined_row | {name: row}
            for joined_row in joined_rows
            for row in find_matches(name, key, get_value(joined_row, source))
        ]
    groups = defaultdict(list) if dimensions else {(): []}
    for joined_row in joined_rows:
        if all(
            get_value(joined_row, field)
            == (None if isinstance(condition, dict) else condition)
            for field, condition in filters.items()
        ):
            groups[tuple(get_value(joined_row, field) for field in dimensions)].append(
                joined_row
            )

    def aggregate(group_rows, measure):
        view, function = measure.split(".")
        distinct_rows = {
            joined_row[view]["id"]: joined_row[view]
            for joined_row in group_rows
            if joined_row[view]
        }.values()
        values = [
            row["kind" if function == "kinds" else "amount"] for row in distinct_rows
        ]
        return AGGREGATES[function]([value for value in values if value is not None])

    return [
        (*key, *[aggregate(group_rows, measure) for measure in measures])
        for key, group_rows in groups.items()
    ]


@pytest.mark.parametrize(
    ("dimensions", "measures", "filters"),
    [
        ([], ["sales.sum", "basket.sum", "products.count"], {}),
        (
            [],
            ["sales.count", "sales.kinds", "basket.average"],
            {"sales.kind": "absent"},
        ),
        (["products.kind"], [], {}),
        (
            ["products.kind"],
            ["sales.average", "units.sum", "reviews.max", "units.kinds"],
            {"sales.kind": "x"},
        ),
        (
            ["basket.kind"],
            ["sales.sum", "sales.kinds", "basket.sum", "units.count"],
            {},
        ),
        (["sales.kind"], ["sales.sum", "basket.count"], {"basket.kind": "x"}),
        (
            ["sales.kind"],
            ["sales.count", "reviews.sum"],
            {"reviews.kind": {"is_null": True}},
        ),
        (
            ["basket.kind", "reviews.kind"],
            ["sales.sum", "basket.average", "reviews.count"],
            {"basket.amount": 1},
        ),
        (["sales.group", "basket.group"], ["basket.sum"], {}),
    ],
)
def test_aggregates_match_brute_force_for_all_join_cardinalities(
    explore, tables, dimensions, measures, filters
):
    expected = brute_force_query(tables, dimensions, measures, filters)
    assert_same_rows(
        collect_sorted_rows(explore.query(dimensions, measures, filters)), expected
    )


def test_drill_down_on_null_dimension_returns_underlying_rows(explore):
    cell = explore.query(["products.kind"], ["sales.sum"]).filter("kind IS NULL")
    detail_df = explore.drill(cell, ["products.kind"], ["sales.id", "sales.amount"])
    assert detail_df.agg(F.sum("amount")).first()[0] == cell.first()["sum"]


def test_to_many_view_cannot_be_listed_or_joined_through(explore):
    with pytest.raises(RequestError, match="only be grouped"):
        explore.rows(["sales.id", "basket.id"])
    units, _, basket, _ = explore.joins
    with pytest.raises(ValueError, match="to-one"):
        Explore(explore.base, (basket, Join(units.view, "basket.link", "id")))


def test_rejects_grouping_by_undeclared_field_of_to_many_view(explore):
    with pytest.raises(RequestError, match="Cannot group by"):
        explore.query(["sales.id", "basket.id"], ["sales.sum"])


def test_result_cache_is_keyed_by_request_and_policies(spark, explore, tmp_path):
    def serve(source, filters):
        response = source.serve(
            ResultCache(spark.newSession(), str(tmp_path)),
            ["sales.kind"],
            ["sales.sum"],
            filters,
        )
        assert collect_sorted_rows(response.rows) == collect_sorted_rows(
            source.query(["sales.kind"], ["sales.sum"], filters)
        )
        return response.action

    restricted_explore = replace(
        explore, policies=Policies(always_where={"sales.amount": 5})
    )
    filters = {"sales.group": 1, "sales.link": {">": 2}}
    assert [
        serve(explore, filters),
        serve(explore, None),
        serve(restricted_explore, filters),
    ] == ["built"] * 3
    assert serve(explore, dict(reversed(filters.items()))) == "reused"


def test_cached_result_is_served_until_stale(spark, tmp_path):
    def serve(minute, trigger_row_count, result_df):
        freshness = FreshnessPolicy(spark.range(trigger_row_count).agg(F.max("id")))
        response = ResultCache(spark, str(tmp_path)).serve(
            {}, lambda: result_df, freshness, at(minute)
        )
        return response.action, response.rows.count()

    assert serve(0, 0, spark.range(1)) == ("built", 1)
    assert serve(60, 0, None) == ("reused", 1)
    assert serve(61, 0, spark.range(2)) == ("expired", 2)
    with pytest.raises(Exception, match="planned"):
        serve(62, 5, make_failing_df(spark.range(3)))
    assert serve(63, 0, None) == ("reused", 2)
    assert serve(500, 5, spark.range(3)) == ("trigger_changed", 3)
